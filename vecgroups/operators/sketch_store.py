"""Persisted count-min sketches that can be searched without the original vectors."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecgroups.functions.countmin import ROW_HASH_PARAMS, CountMin
from vecgroups.functions.moments import EXACT
from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import count_matches_per_clause, find_matching_triples
from vecgroups.kernels.weights import Weights
from vecgroups.operators.counting import sum_counts
from vecgroups.operators.search import TRIPLE_COLUMNS, Search
from vecgroups.operators.sketches import sparse_counters
from vecgroups.operators.tiling import Kernel, Tiling
from vecgroups.operators.vectors import sparse_from_cells
from vecgroups.sources import filesystem
from vecgroups.sources.workspace import settle

METADATA_FILE = "_sketch.json"


@dataclass(frozen=True)
class SketchStore:
    """A sparse table of ``counters`` and the ``sketch`` configuration that produced them.

    The columns are ``set_id, id, n, hash_row, bucket, counter``. Missing counters are 0, but
    every vector has at least one row.
    """

    counters: DataFrame
    sketch: CountMin

    @classmethod
    def build(cls, vectors: DataFrame, sketch: CountMin, path: str) -> "SketchStore":
        """Write sketches of valid vectors to a new Parquet directory, with the width and hash parameters as metadata."""
        sparse_counters(vectors, ["set_id", "id"], sketch).write.parquet(path)
        metadata = {
            "epsilon": sketch.epsilon,
            "family": sketch.family,
            "width": sketch.width,
        }
        filesystem.write_json(
            vectors.sparkSession,
            f"{path}/{METADATA_FILE}",
            {**metadata, "hash_rows": ROW_HASH_PARAMS},
        )
        return cls.open(vectors.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SketchStore":
        """Open an existing sketch store."""
        if not filesystem.glob_paths(spark, f"{path}/{METADATA_FILE}"):
            raise FileNotFoundError(f"{path} holds no complete sketch store")
        metadata = filesystem.read_json(spark, f"{path}/{METADATA_FILE}")
        return cls(
            spark.read.parquet(path), CountMin(metadata["epsilon"], metadata["family"])
        )

    def find_triples(
        self, tau: float, side: str, block_size: int | None = None
    ) -> DataFrame:
        """Return the triples that a sketch search of the original vectors matches, with ``estimate`` and ``cutoff``."""
        search = Search(tau, side, self.sketch)
        tiling = self._tiling(block_size)

        def kernel(tile: Tile) -> Iterator[Columns]:
            weights = _weights(tile)
            cutoff = search.cutoff(_true_length(tile), tile.context)
            for triples in find_matching_triples(
                tile, search.condition(weights, cutoff)
            ):
                estimate = weights.values(weights.scores(triples))
                yield {
                    **tile.named(triples),
                    "estimate": estimate,
                    "cutoff": float(cutoff),
                }

        return _map_sketches(
            tiling,
            kernel,
            f"{tiling.id_fields(*TRIPLE_COLUMNS)}, estimate double, cutoff double",
        )

    def count_triples(
        self, thresholds: Mapping[str, tuple[float, str]], block_size: int | None = None
    ) -> DataFrame:
        """Count the matching triples per set, with one column for each named ``(tau, side)`` threshold."""
        searches = {
            name: Search(tau, side, self.sketch)
            for name, (tau, side) in thresholds.items()
        }
        tiling = self._tiling(block_size)

        def kernel(tile: Tile) -> Iterator[Columns]:
            weights, n = _weights(tile), _true_length(tile)
            clauses = [
                [search.condition(weights, search.cutoff(n, tile.context))]
                for search in searches.values()
            ]
            yield dict(zip(searches, count_matches_per_clause(tile, clauses).tolist()))

        tile_counts = _map_sketches(
            tiling, kernel, ", ".join(f"{name} bigint" for name in searches)
        )
        return sum_counts(tile_counts, ["set_id"], list(searches), tiling.groups)

    def _tiling(self, block_size: int | None) -> Tiling:
        """Build a tiling in which each vector is replaced by its concatenated sketch rows."""
        keys = ["set_id", "length"]
        width = self.sketch.width
        cells = self.counters.selectExpr(
            "set_id",
            "id",
            "n AS length",
            f"{len(ROW_HASH_PARAMS) * width} AS n",
            f"hash_row * {width} + bucket AS pos",
            "counter AS amount",
        )
        return Tiling(
            settle(sparse_from_cells(cells, [*keys, "id"])),
            keys,
            weigh=True,
            block_size=block_size,
        )


def _map_sketches(tiling: Tiling, kernel: Kernel, schema: str) -> DataFrame:
    """Run ``kernel`` on each tile, with the original vector length and the set's mass as context.

    Each sketch row sums to the full mass of its vector, so the total is divided by the number of rows.
    """
    masses = tiling.groups.groupBy("set_id").agg(
        F.sum("n_vectors").alias("n_vectors"),
        (F.sum("mass") / len(ROW_HASH_PARAMS)).cast(EXACT).alias("mass"),
    )
    context = tiling.groups.selectExpr(*tiling.keys, "length AS true_length").join(
        masses, "set_id"
    )
    return tiling.map(kernel, schema, context=context).drop("length", "n")


def _true_length(tile: Tile) -> int:
    return tile.context["true_length"].as_py()


def _weights(tile: Tile) -> Weights:
    return Weights.of(np.hsplit(tile.matrix, len(ROW_HASH_PARAMS)), _true_length(tile))
