"""An exact search that checkpoints its progress so it can be interrupted and resumed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vecgroups.operators.search import Search, triple_kernel
from vecgroups.operators.tiling import Tiling, map_tiles
from vecgroups.sources.parts import PartStore, read_folders

MIN_UNITS = 3
WAVES_PER_UNIT = 32

_GROUP_KEYS = ("set_id", "n")

logger = logging.getLogger(__name__)


class ResumableSearch:
    """Finds triples with a variance of at most ``tau``, checkpointing each work unit to ``folder``.

    The first run snapshots the input, partitioned into tiles and work units, so later runs process
    the same vectors even if the source has changed. The tiles of a large set are distributed across
    all units. A unit is complete, and its triples become visible, once its part is committed.
    """

    def __init__(self, spark: SparkSession, folder: str, tau: float):
        self.spark = spark
        self.tau = tau
        self._work = PartStore(spark, f"{folder}/work")
        self._triples = PartStore(spark, f"{folder}/triples")

    def run(
        self,
        vectors: DataFrame,
        *,
        max_units: int | None = None,
        block_size: int | None = None,
    ) -> int:
        """Process pending work units, up to ``max_units`` if given, and return the number remaining."""
        work_path = self._work.latest() or self._divide(
            Tiling(vectors, block_size=block_size)
        )
        plan = self._work.notes(work_path)
        if plan["tau"] != self.tau:
            raise ValueError(
                f"this folder holds a search with tau {plan['tau']}, not {self.tau}"
            )
        completed_units = self._triples.folders()
        pending_units = [
            unit for unit in range(plan["units"]) if unit not in completed_units
        ]
        tiles = self.spark.read.schema(plan["tile_schema"]).parquet(work_path)
        kernel, schema = triple_kernel(Search(self.tau), plan["id_type"])
        for unit in pending_units[:max_units]:
            unit_tiles = tiles.filter(col("unit") == unit)
            triples = map_tiles(
                unit_tiles, _GROUP_KEYS, kernel, schema, arity=3, tasks=plan["tasks"]
            )
            self._triples.commit(unit, triples.drop("n").write.parquet)
            logger.info("saved unit %d of %d", unit + 1, plan["units"])
        return len(pending_units) - len(pending_units[:max_units])

    def triples(self) -> DataFrame:
        """Return ``set_id, id1, id2, id3, variance`` from all completed work units."""
        work_path = self._work.latest()
        if work_path is None:
            raise FileNotFoundError(f"no search has been started in {self._work.path}")
        _, schema = triple_kernel(
            Search(self.tau), self._work.notes(work_path)["id_type"]
        )
        return read_folders(
            self.spark, f"set_id bigint, {schema}", self._triples.folders().values()
        )

    def _divide(self, tiling: Tiling) -> str:
        cores = self.spark.sparkContext.defaultParallelism
        n_units = max(MIN_UNITS, tiling.tasks() // (cores * WAVES_PER_UNIT))
        tiles = tiling.tiles().withColumns(
            {
                "unit": expr(f"int(tile % {n_units})"),
                "tile": expr(f"tile DIV {n_units}"),
            }
        )
        return self._work.commit(
            0,
            tiles.write.partitionBy("unit").parquet,
            tau=self.tau,
            units=n_units,
            tasks=max(cores, tiling.tasks() // n_units),
            id_type=tiling.id_type,
            tile_schema=tiles.schema.toDDL(),
        )
