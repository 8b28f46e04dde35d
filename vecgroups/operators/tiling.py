"""Partition each set's pairs or triples across tasks without materialising them as rows.

Vectors with the same set and length form a *group*. A large group is hash-partitioned by id into
*blocks* of bounded size. A *tile* is a combination of one, two or three distinct blocks, and a triple
belongs to the tile formed by its members' blocks. A single shuffle sends each tile its vectors, so
a small group is not replicated and a hot group is spread across many tasks.

Each vector belongs to about ``blocks^2 / 2`` tiles. To limit replication, groups with many blocks are shuffled
in *bundles* of blocks: a task receives one copy of up to three bundles for all the tiles that span them.
When replication is high, each vector is also downcast to the narrowest integer type that fits its elements.
"""

import copy
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from vecgroups.functions.moments import combinations
from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.tile import Tile
from vecgroups.operators.batches import Key, map_parts, map_vectors, shape_columns
from vecgroups.operators.moments import aggregate_masses
from vecgroups.operators.skew import broadcast_if_few_rows
from vecgroups.sources.workspace import checkpoint_with_metrics

# Block size scales with group size within these bounds, because larger blocks need less replication.
MIN_BLOCK_VECTORS = 256
MAX_BLOCK_VECTORS = 1024
PREFERRED_BLOCKS = 8
MAX_BLOCK_ELEMENTS = 4_000_000
MAX_BUNDLE_ELEMENTS = 8_000_000

# Per-task workload targets; each corresponds to a few seconds of work.
TASK_COMBINATIONS = 2e9
TASK_ELEMENTS = 5e7
TASK_GROUPS = 1e4
MAX_TASKS = 500_000

# Narrow element types and their exclusive upper bounds.
_NARROW_TYPES = {"tinyint": 2**7, "smallint": 2**15}

Kernel = Callable[[Tile], Iterable[Columns]]


class Tiling:
    """Block layout for a table of valid vectors. Group sizes are computed once, on construction.

    ``vectors`` must contain the ``keys`` that identify a set, an ``id`` unique within the set, and ``vec``.
    Sparse vectors also have their length ``n`` and the ``positions`` of the elements in ``vec``.
    Every operation rereads the table, so checkpoint it first if it is expensive to compute.

    ``fresh`` names a boolean column that flags new vectors, limiting coverage to triples with a new member:
    new vectors get separate blocks, and tiles without such a block are skipped.
    ``weigh`` sums the elements during the counting pass, which saves sketch searches a scan.
    ``block_size``, where not null, overrides the automatically chosen number of vectors per block.
    """

    def __init__(
        self,
        vectors: DataFrame,
        keys: Sequence[str] = ("set_id",),
        *,
        fresh: str | None = None,
        weigh: bool = False,
        block_size: int | Column | None = None,
    ):
        if not isinstance(vectors.schema["vec"].dataType.elementType, IntegralType):
            raise TypeError(
                "the searches need integer vectors; quantise float vectors first"
            )
        self.keys = list(keys)
        self.group = [*keys, "n"]
        self.block_size = block_size
        self.id_type = vectors.schema["id"].dataType.simpleString()
        shape = shape_columns(vectors)
        self.vectors = vectors.selectExpr(
            *keys, "id", "vec", *shape, f"{fresh or 'true'} AS fresh"
        )
        self._unsplit_blocks = 2 if fresh else 1
        self._is_split = expr("fresh_blocks > 1 OR blocks > fresh_blocks + 1")
        self._measure(
            self._with_blocks(
                self._weighed_groups() if weigh else self._counted_groups()
            )
        )

    @property
    def most_blocks(self) -> int:
        """The maximum number of blocks in any group."""
        return self._figures["most_blocks"]

    def restricted_to(self, included_keys: DataFrame) -> "Tiling":
        """Return the same layout filtered to the sets or groups in ``included_keys``."""
        return self._with_vectors(
            self.vectors.join(included_keys, included_keys.columns, "left_semi")
        )

    def without(self, excluded_keys: DataFrame) -> "Tiling":
        """Return the same layout without the sets or groups in ``excluded_keys``."""
        return self._with_vectors(
            self.vectors.join(excluded_keys, excluded_keys.columns, "left_anti")
        )

    def rest(self, excluded_keys: DataFrame) -> "Tiling":
        """Apply :meth:`without` and recompute task counts for the remaining groups. No vectors are scanned."""
        remaining = self.without(excluded_keys)
        remaining._measure(
            self.groups.join(excluded_keys, excluded_keys.columns, "left_anti")
        )
        return remaining

    def condensed(
        self, length: int, reduce_dims: Callable[[np.ndarray], np.ndarray]
    ) -> "Tiling":
        """Return the same layout, using ``reduce_dims`` to shorten longer vectors to ``length`` before replication.

        Groups and tiles keep the original ``n``. Sparse vectors are already compact and are left unchanged.
        """
        if self._figures["longest"] <= length or "positions" in self.vectors.columns:
            return self
        is_long = col("n") > length
        passthrough_cols = [*self.keys, "id", "fresh"]
        long_vectors = self.vectors.filter(is_long)
        short_vectors = self.vectors.filter(~is_long)
        reduced = map_vectors(
            long_vectors,
            passthrough_cols,
            lambda matrix: [{"vec": reduce_dims(matrix)}],
            "vec array<bigint>",
        )
        return self._with_vectors(short_vectors.unionByName(reduced))

    def map(
        self,
        kernel: Kernel,
        schema: str,
        *,
        arity: int = 3,
        context: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to each tile, prefixing its output rows with the group's keys and ``n``.

        Tiles have up to ``arity`` blocks: 3 for triples, 2 for pairs, 1 for single vectors.
        ``context`` holds one row of parameters per set or group, which is passed to each of its tiles.
        """
        tile_rows = self.tiles(arity)
        if context is not None:
            tile_rows = tile_rows.unionByName(
                self._context_rows(context, arity), allowMissingColumns=True
            )
        tasks = self.tasks(arity)
        if arity == 3:
            # Each bundle combination goes to one task, so any additional tasks would be empty.
            tasks = min(tasks, self._in_waves(self._figures["bundle_choices"]))
        return map_tiles(
            tile_rows, self.group, kernel, schema, arity=arity, tasks=tasks
        )

    def members(self) -> DataFrame:
        """Return the vectors with their ``block`` index and ``blocks`` count. Only split groups are looked up."""
        split_groups = self.groups.filter(self._is_split).select(
            *self.group, "fresh_blocks", "blocks"
        )
        split_groups = broadcast_if_few_rows(
            split_groups, self._figures["split_groups"]
        )
        block = expr(
            "int(if(fresh, pmod(xxhash64(id), fresh_blocks),"
            " fresh_blocks + pmod(xxhash64(id), blocks - fresh_blocks)))"
        )
        return (
            self.vectors.join(split_groups, self.group, "left")
            .fillna({"fresh_blocks": 1, "blocks": self._unsplit_blocks})
            .withColumn("block", block)
            .drop("fresh")
        )

    def tiles(self, arity: int = 3) -> DataFrame:
        """Replicate each vector once per tile, or bundle combination, that needs it."""
        members = self.members()
        if arity > 1 and self._figures["most_copied"] > TASK_ELEMENTS:
            members = _narrow_vectors(members)
            # Repartition hot groups first so that the tasks reading them do not write every replica.
            hot_members = members.filter(self._is_split).repartition(
                self.tasks(2), *self.group, "id"
            )
            members = members.filter(~self._is_split).unionByName(hot_members)
        return self._deal(members, arity).drop("lowest")

    def tasks(self, arity: int = 3) -> int:
        """Return the task count for the estimated workload, rounded up to a multiple of the core count."""
        return self._in_waves(min(self._figures[f"load_{arity}"], MAX_TASKS))

    def set_sizes(self) -> DataFrame:
        """Return each set's triple count, ``n_all``; all but ``n_scattered`` of them are in a single tile."""
        return (
            self.groups.filter("n_vectors >= 3")
            .withColumn("n_triples", combinations(col("n_vectors"), 3))
            .groupBy(self.keys)
            .agg(
                expr("sum(n_triples) AS n_all"),
                expr(
                    "sum(n_triples) - max(if(blocks = 1, n_triples, 0)) AS n_scattered"
                ),
            )
        )

    def set_masses(self) -> DataFrame:
        """Return each set's ``n_vectors`` and ``mass`` (the sum of all elements) across all vector lengths."""
        groups = (
            self.groups if "mass" in self.groups.columns else self._weighed_groups()
        )
        return groups.groupBy(self.keys).agg(
            *(F.sum(name).alias(name) for name in ("n_vectors", "mass"))
        )

    def id_fields(self, *names: str) -> str:
        """Return the DDL schema string for output columns that hold vector ids."""
        return ", ".join(f"{name} {self.id_type}" for name in names)

    def _measure(self, groups: DataFrame) -> None:
        self.groups, self._figures = checkpoint_with_metrics(
            groups,
            split_groups=count_if(self._is_split),
            longest=F.max("n"),
            most_blocks=F.max("blocks"),
            most_copied=F.max(expr(_shuffled_elements_sql(3))),
            bundle_choices=F.sum(expr(_bundle_combinations_sql())),
            **{
                f"load_{arity}": F.sum(expr(_estimated_tasks_sql(arity)))
                for arity in (1, 2, 3)
            },
        )

    def _in_waves(self, tasks: float) -> int:
        cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        return cores * max(1, math.ceil(tasks / cores))

    def _with_vectors(self, vectors: DataFrame) -> "Tiling":
        clone = copy.copy(self)
        clone.vectors = vectors
        return clone

    def _counted_groups(self) -> DataFrame:
        return self.vectors.groupBy(self.group).agg(
            expr("count(*) AS n_vectors"), expr("count_if(fresh) AS n_fresh")
        )

    def _weighed_groups(self) -> DataFrame:
        return aggregate_masses(self.vectors, self.group, n_fresh=col("fresh"))

    def _with_blocks(self, groups: DataFrame) -> DataFrame:
        default_size = expr(
            f"least(greatest(ceil(n_vectors / {PREFERRED_BLOCKS}), {MIN_BLOCK_VECTORS}),"
            f" {MAX_BLOCK_VECTORS}, ceil({MAX_BLOCK_ELEMENTS} / n))"
        )
        sized_groups = groups.withColumn(
            "size", coalesce(lit(self.block_size), default_size)
        )
        return sized_groups.selectExpr(
            *groups.columns,
            "int(ceil(n_fresh / size)) AS fresh_blocks",
            "int(ceil(n_fresh / size) + ceil((n_vectors - n_fresh) / size)) AS blocks",
        )

    def _context_rows(self, context: DataFrame, arity: int) -> DataFrame:
        keys = [column for column in self.group if column in context.columns]
        parameters = [column for column in context.columns if column not in keys]
        blocks = (
            self.groups.filter(col("n_vectors") >= arity)
            .join(context.select(*keys, struct(*parameters).alias("context")), keys)
            .select(*self.group, "fresh_blocks", "blocks", "context")
            .withColumn("block", expr("explode(sequence(0, blocks - 1))"))
        )
        return (
            self._deal(blocks, arity).filter("block = lowest * bundled").drop("lowest")
        )

    def _deal(self, df: DataFrame, arity: int) -> DataFrame:
        """Replicate each row to every combination of ``span`` bundles that includes its own, indexed by ``tile``.

        A row's bundle is combined with every pair of other bundles ``second <= third``. An equal pair
        encodes a two-bundle combination, or a single bundle if both are the row's own.
        """
        last_bundle = "(blocks - 1) DIV bundled"
        second = f"explode(sequence(0, {last_bundle}))" if arity >= 2 else "own"
        third = f"explode(sequence(second, {last_bundle}))" if arity == 3 else "second"
        return (
            df.selectExpr(
                "*",
                f"{_blocks_per_bundle_sql(arity)} AS bundled",
                "block DIV bundled AS own",
            )
            .selectExpr("*", f"{second} AS second")
            .selectExpr("*", f"{third} AS third")
            .filter("second = third OR own NOT IN (second, third)")
            .selectExpr(
                "*",
                "CASE WHEN second < third THEN 3 WHEN second != own THEN 2 ELSE 1 END AS span",
                "least(own, second, third) AS lowest",
                "greatest(own, second, third) AS highest",
                "if(span = 3, own + second + third - lowest - highest, highest) AS middle",
                f"{_tile_number_sql(self.group)} AS tile",
            )
            .filter("lowest * bundled < fresh_blocks")
            .drop("own", "second", "third", "middle", "highest")
        )


def map_tiles(
    tile_rows: DataFrame,
    group_cols: Sequence[str],
    kernel: Kernel,
    schema: str,
    *,
    arity: int,
    tasks: int,
) -> DataFrame:
    """Apply ``kernel`` to the output of :meth:`Tiling.tiles`, assigning tiles to tasks round-robin."""

    def run_kernel(key: Key, batch: pa.RecordBatch) -> Iterator[Columns]:
        for members in _split_bundles_into_tiles(key, _widen_vectors(batch), arity):
            tile = Tile(members, key["n"], key["blocks"])
            if len(tile) >= arity and len(tile.blocks) >= key["span"]:
                yield from kernel(tile)

    def repartition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartitionById(tasks, expr(f"int(tile % {tasks})"))

    part_cols = ["tile", "span", "blocks", "fresh_blocks", "bundled"]
    return map_parts(
        tile_rows,
        group_cols,
        run_kernel,
        schema,
        part=part_cols,
        order=["id"],
        shuffle=repartition_by_tile,
    )


def _narrow_vectors(df: DataFrame) -> DataFrame:
    """Downcast each ``vec`` to the narrowest type that fits, if any, and move it to that type's column."""
    magnitude_sql = "greatest(bigint(array_max(vec)), -1 - bigint(array_min(vec)))"
    when_clauses = " ".join(
        f"WHEN reach < {limit} THEN '{dtype}'" for dtype, limit in _NARROW_TYPES.items()
    )
    narrow_cols = {
        f"vec_{dtype}": when(col("fits") == dtype, expr(f"vec::array<{dtype}>"))
        for dtype in _NARROW_TYPES
    }
    typed_df = df.selectExpr(
        "*", f"{magnitude_sql} AS reach", f"CASE {when_clauses} END AS fits"
    )
    return typed_df.withColumns(
        {**narrow_cols, "vec": when(isnull("fits"), col("vec"))}
    ).drop("reach", "fits")


def _widen_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Restore any vectors downcast by :func:`_narrow_vectors` to the ``vec`` column."""
    narrow_cols = [f"vec_{dtype}" for dtype in _NARROW_TYPES]
    if batch.schema.get_field_index(narrow_cols[0]) < 0:
        return batch
    vectors = pc.coalesce(
        batch["vec"], *(batch[name].cast(batch["vec"].type) for name in narrow_cols)
    )
    return batch.drop_columns(["vec", *narrow_cols]).append_column("vec", vectors)


def _blocks_per_bundle_sql(arity: int) -> str:
    """Return SQL for the number of blocks per bundle. Bundle and task counts still grow with group size."""
    max_blocks = f"{MAX_BUNDLE_ELEMENTS} DIV least({MAX_BLOCK_VECTORS}L * n, {MAX_BLOCK_ELEMENTS})"
    return (
        f"int(least(ceil(sqrt(blocks / {PREFERRED_BLOCKS})), {max_blocks}))"
        if arity > 1
        else "1"
    )


def _bundle_combinations_sql() -> str:
    """Return SQL for the number of combinations of one, two or three of a group's bundles."""
    bundles = f"ceil(blocks / {_blocks_per_bundle_sql(3)})"
    return f"{bundles} * (pow({bundles}, 2) + 5) / 6"


def _split_bundles_into_tiles(
    key: Key, batch: pa.RecordBatch, arity: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows, including the context row, of each tile that has a block in every bundle of the batch."""
    if key["bundled"] == 1:
        yield batch
        return
    block_ids = batch["block"].to_numpy()
    is_context = batch["id"].is_null().to_numpy(False)
    for size in range(1, arity + 1):
        for tile_blocks in itertools.combinations(
            np.unique(block_ids[~is_context]).tolist(), size
        ):
            if (
                tile_blocks[0] < key["fresh_blocks"]
                and len({block // key["bundled"] for block in tile_blocks})
                == key["span"]
            ):
                yield batch.filter(np.isin(block_ids, tile_blocks) | is_context)


def _tile_number_sql(group_cols: Sequence[str]) -> str:
    """Return SQL that numbers a group's tiles consecutively, so round-robin assignment is balanced.

    A tile is ordered after all tiles of the blocks below its ``highest``; ``h`` blocks form
    ``C(h, 1) + C(h, 2) + C(h, 3) = h (h^2 + 5) / 6`` tiles. Each group is offset by a hash of its keys.
    """
    offset = f"shiftrightunsigned(xxhash64({', '.join(group_cols)}), 2)"
    return f"{offset} + highest * (highest * highest + 5) DIV 6 + middle * (middle - 1) DIV 2 + lowest"


def _shuffled_elements_sql(arity: int) -> str:
    """Return SQL that estimates the number of elements shuffled for a group."""
    return f"n_vectors * greatest(pow(blocks / {_blocks_per_bundle_sql(arity)}, {arity - 1}) / {math.factorial(arity - 1)}, 1) * n"


def _estimated_tasks_sql(arity: int) -> str:
    """Return SQL that estimates the number of tasks a group needs."""
    n_combinations = f"n_fresh * pow(n_vectors, {arity - 1}) / {math.factorial(arity)}"
    return (
        f"{n_combinations} / {TASK_COMBINATIONS} + {_shuffled_elements_sql(arity)} / {TASK_ELEMENTS}"
        f" + 1 / {TASK_GROUPS}"
    )
