"""Feed vector statistics, maintained incrementally from a stream of increments.

All statistics derive from running sums, to which each batch adds a delta. A batch writes complete result
rows for the keys it affects, so the latest row for a key is its current result.
"""

from abc import abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit

from vecgroups import defaults
from vecgroups.functions.countmin import CountMin
from vecgroups.functions.moments import EXACT, mean_from_sum, variance_from_sums
from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.exact import dot_products
from vecgroups.operators.batches import Key, map_parts
from vecgroups.operators.increments import (
    SHARD_KEYS,
    VECTOR_KEYS,
    validate_increments,
    aggregate_cells,
    shard_valid_increments,
)
from vecgroups.operators.listed import MEMBER_COLUMNS, has_three_distinct_ids
from vecgroups.operators.sketch_store import SketchStore
from vecgroups.operators.sketches import counters_from_cells, merge_counters
from vecgroups.operators.skew import (
    repartition_by_row_count,
    lookup_join,
    range_pruned_semi_join,
    salted_join,
    with_shards,
)
from vecgroups.sources.parts import ChangeLogTable
from vecgroups.sources.tables import SCHEMAS
from vecgroups.sources.workspace import settle
from vecgroups.streaming.job import StreamJob, sum_by_key, latest_by_key

# Per-task limits for the dot products: the number of tracked pairs, and of positions within one day.
PAIRS_PER_SHARD = 2048
POSITIONS_PER_STRETCH = 2048

_CELL_SCHEMA = (
    "set_id bigint, id string, n int, pos int, amount bigint, n_increments bigint"
)
_ENTRY_DAY = ("entry_id", "event_day")
_PAIR = (*VECTOR_KEYS, "other")
_RESULT_FIELDS = (
    f"n int, total bigint, sum_squares {EXACT}, variance double, batch bigint"
)


class FeedJob(StreamJob):
    """Base job that deduplicates increments and validates them against the ``catalogue`` of sets.

    Duplicates can arrive arbitrarily late, so ids cannot be expired with a watermark. They are stored
    in a table instead, which is much smaller and faster than an unbounded state store.
    """

    def __init__(self, spark: SparkSession, folder: str, catalogue: DataFrame):
        super().__init__(spark, folder)
        self.catalogue = catalogue
        self.seen = self.table(
            "seen", "increment_id bigint", lambda ids: ids.orderBy("increment_id")
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        # Ids tend to increase over time, so filtering on the batch's id range lets the scan skip older files.
        min_id, max_id, n_rows = batch_df.agg(
            F.min("increment_id"), F.max("increment_id"), count("*")
        ).first()
        seen_ids = self.seen.log(before=number).filter(
            col("increment_id").between(min_id, max_id)
        )
        deduplicated = repartition_by_row_count(
            batch_df, ["increment_id"], n_rows
        ).dropDuplicates(["increment_id"])
        new_increments = settle(
            deduplicated.join(seen_ids, "increment_id", "left_anti")
        )
        self.seen.append(number, new_increments.select("increment_id"))
        self.add(validate_increments(new_increments, self.catalogue), number)

    @abstractmethod
    def add(self, increments: DataFrame, number: int) -> None:
        """Update the job's tables with the increments first seen in batch ``number``."""


class SketchTracker(FeedJob):
    """Maintains the count-min counters of each feed vector without storing the vectors."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogue: DataFrame,
        epsilon: float = defaults.EPSILON,
    ):
        super().__init__(spark, folder, catalogue)
        self.sketch = CountMin(epsilon)
        self.counters = self.table(
            "counters",
            "set_id bigint, id string, n int, hash_row int, bucket int, counter bigint",
            lambda counters: merge_counters(
                repartition_by_row_count(counters, VECTOR_KEYS, counters.count()),
                [*VECTOR_KEYS, "n"],
            ),
        )

    def add(self, increments: DataFrame, number: int) -> None:
        counter_deltas = counters_from_cells(
            shard_valid_increments(increments), [*SHARD_KEYS, "n"], self.sketch
        )
        self.counters.append(number, counter_deltas.drop("shard"))

    def current(self) -> DataFrame:
        return self.counters.read().filter("counter != 0").drop("n")

    def store(self) -> SketchStore:
        """Return the current sketches as a searchable store."""
        return SketchStore(self.counters.read(), self.sketch)


class MomentTracker(FeedJob):
    """Maintains the exact sum, mean and variance of each feed vector."""

    def __init__(self, spark: SparkSession, folder: str, catalogue: DataFrame):
        super().__init__(spark, folder, catalogue)
        self.cells = self.table(
            "cells", _CELL_SCHEMA, sum_by_key([*VECTOR_KEYS, "n", "pos"])
        )
        self.moments = self.table(
            "moments",
            f"set_id bigint, id string, mean double, {_RESULT_FIELDS}",
            latest_by_key(VECTOR_KEYS),
        )

    def add(self, increments: DataFrame, number: int) -> None:
        deltas = self.cells.append(
            number, aggregate_cells(increments.filter("fault IS NULL"))
        )
        cells = _with_old_plus_new(
            deltas,
            range_pruned_semi_join(self.cells.log(before=number), deltas, ["set_id"]),
        )
        by_vector = cells.filter("amount IS NOT NULL").groupBy(*VECTOR_KEYS, "n")
        sum_squares_delta = expr(
            f"sum(cast(amount AS {EXACT}) * old_plus_new) AS sum_squares"
        )
        moments = _apply_deltas(
            self.moments,
            by_vector.agg(F.sum("amount").alias("total"), sum_squares_delta),
            VECTOR_KEYS,
            number,
        )
        self.moments.append(
            number, moments.withColumn("mean", mean_from_sum(col("total"), col("n")))
        )

    def current(self) -> DataFrame:
        return self.moments.read().select(
            *VECTOR_KEYS, "n", "total", "mean", "variance"
        )


class DailyTripleWatch(FeedJob):
    """Maintains the variance of each listed triple's summed member increments, per event day.

    Increments are quarantined if they are invalid, have no ``event_time`` or arrive more than
    ``max_delay_hours`` after it. ``entries`` must not change between batches.

    The sum of squares of a triple's sum vector equals the sum of the dot products of its nine ordered
    member pairs. Each pair's dot product is computed once, regardless of how many entries share it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogue: DataFrame,
        entries: DataFrame,
        max_delay_hours: int = 24,
    ):
        super().__init__(spark, folder, catalogue)
        self.entries = entries.filter(has_three_distinct_ids())
        self.max_delay_hours = max_delay_hours
        self.set_aside = self.table(
            "set_aside", f"{SCHEMAS['vector_increments']}, fault string"
        )
        self.cells = self.table(
            "cells",
            f"{_CELL_SCHEMA}, event_day date",
            sum_by_key([*VECTOR_KEYS, "n", "pos", "event_day"]),
        )
        self.days = self.table(
            "days",
            f"entry_id bigint, event_day date, n_increments bigint, {_RESULT_FIELDS}",
            latest_by_key(_ENTRY_DAY),
        )

    def add(self, increments: DataFrame, number: int) -> None:
        fault_sql = f"""
            CASE
                WHEN fault IS NOT NULL THEN fault
                WHEN event_time IS NULL THEN 'no_event_time'
                WHEN received_at - event_time > INTERVAL {self.max_delay_hours:d} HOURS THEN 'late'
            END"""
        validated = increments.withColumn("fault", expr(fault_sql))
        self.set_aside.append(number, validated.filter("fault IS NOT NULL").drop("n"))
        valid_increments = validated.filter("fault IS NULL").withColumn(
            "event_day", col("event_time").cast("date")
        )
        affected_buckets = settle(
            valid_increments.select(
                "set_id", "event_day", "n", _position_bucket()
            ).distinct()
        )
        old_cells = range_pruned_semi_join(
            self.cells.log(before=number), affected_buckets, ["set_id", "event_day"]
        )
        cells = settle(
            _with_old_plus_new(valid_increments, old_cells, [*VECTOR_KEYS, "event_day"])
        )
        self.cells.append(
            number, cells.filter("amount IS NOT NULL").drop("old_plus_new")
        )

        members_sql = "explode(array(id_a, id_b, id_c))"
        entry_pairs = (
            settle(
                range_pruned_semi_join(
                    self.entries, affected_buckets, ["set_id"]
                ).select("entry_id", "set_id", *MEMBER_COLUMNS)
            )
            .selectExpr("*", f"{members_sql} AS id")
            .selectExpr("entry_id", *VECTOR_KEYS, f"{members_sql} AS other")
        )
        pair_counts = settle(entry_pairs.groupBy(*_PAIR).count())
        pair_deltas = _compute_pair_deltas(
            cells, pair_counts.drop("count"), affected_buckets
        )
        entry_deltas = salted_join(
            entry_pairs, pair_deltas, _PAIR, identity=["entry_id"], counts=pair_counts
        ).drop(*_PAIR)
        self.days.append(
            number,
            _apply_deltas(
                self.days,
                sum_by_key([*_ENTRY_DAY, "n"])(entry_deltas),
                _ENTRY_DAY,
                number,
            ),
        )

    def current(self) -> DataFrame:
        return self.days.read().select(*_ENTRY_DAY, "n_increments", "variance")


def _apply_deltas(
    table: ChangeLogTable, deltas: DataFrame, keys: Sequence[str], number: int
) -> DataFrame:
    """Add the ``deltas`` of batch ``number`` to the previous sums and return result rows for the affected keys."""
    deltas = settle(deltas)
    previous = table.merge(
        range_pruned_semi_join(
            table.log(before=number), deltas, [key for key in keys if key != "id"]
        )
    )
    batch_deltas = deltas.withColumn("batch", lit(number))
    combined = batch_deltas.unionByName(
        previous.select(deltas.columns), allowMissingColumns=True
    )
    sums = sum_by_key([*keys, "n"])(combined).filter("batch IS NOT NULL")
    return sums.withColumn(
        "variance", variance_from_sums(col("total"), col("sum_squares"), col("n"))
    )


def _compute_pair_deltas(
    cells: DataFrame, pairs: DataFrame, affected_buckets: DataFrame
) -> DataFrame:
    """Compute the batch's deltas per tracked pair and day. A vector's totals are stored on its self-pair.

    Pairs are sharded within each set, and positions are bucketed within each day. A cell is replicated once per
    shard that references its vector, rather than once per pair. A pair is replicated to its set's ``affected_buckets``.
    """
    shard_keys = ["set_id", "shard"]
    pairs = settle(
        with_shards(pairs, ["set_id"], ["id", "other"], PAIRS_PER_SHARD).drop("shards")
    )
    shard_members = pairs.select(
        *shard_keys, explode(array("id", "other")).alias("id")
    ).distinct()
    bucketed_pairs = salted_join(
        pairs, affected_buckets, ["set_id"], identity=["shard"]
    )
    sharded_cells = lookup_join(
        cells.select("*", _position_bucket()), shard_members, VECTOR_KEYS
    ).fillna(0, ["amount", "n_increments"])
    rows = sharded_cells.unionByName(bucketed_pairs, allowMissingColumns=True)
    schema = f"id string, other string, n_increments bigint, total bigint, sum_squares {EXACT}"
    partial_deltas = map_parts(
        rows,
        ["set_id", "event_day", "n"],
        _compute_pair_products,
        schema,
        part=["shard", "stretch"],
        order=["pos"],
    )
    return sum_by_key([*_PAIR, "event_day", "n"])(partial_deltas)


def _position_bucket() -> Column:
    return expr(f"pos DIV {POSITIONS_PER_STRETCH} AS stretch")


def _compute_pair_products(_: Key, rows: pa.RecordBatch) -> Iterator[Columns]:
    cells = rows[: rows["other"].null_count]
    pairs = rows[rows["other"].null_count :]
    ids, (positions, col_idx) = cells["id"].dictionary_encode(), np.unique(
        cells["pos"].to_numpy(), return_inverse=True
    )
    # The last row is an all-zero sentinel for vectors with no cells in this bucket.
    deltas, old_plus_new, counts = matrices = np.zeros(
        (3, len(ids.dictionary) + 1, len(positions)), np.int64
    )
    matrices[:, ids.indices, col_idx] = [
        cells[name].to_numpy() for name in ("amount", "old_plus_new", "n_increments")
    ]
    left_idx, right_idx = (
        pc.index_in(pairs[id_col], ids.dictionary).fill_null(-1).to_numpy()
        for id_col in ("id", "other")
    )
    affected_idx = np.flatnonzero(counts.any(axis=1)[left_idx] & (right_idx >= 0))
    left_idx = left_idx[affected_idx]
    right_idx = right_idx[affected_idx]
    yield {
        "id": pairs["id"].take(affected_idx),
        "other": pairs["other"].take(affected_idx),
        "n_increments": counts.sum(axis=1)[left_idx] * (left_idx == right_idx),
        "total": deltas.sum(axis=1)[left_idx] * (left_idx == right_idx),
        "sum_squares": dot_products(deltas, old_plus_new)[left_idx, right_idx],
    }


def _with_old_plus_new(
    deltas: DataFrame, old_cells: DataFrame, keys: Sequence[str] = VECTOR_KEYS
) -> DataFrame:
    """Return each cell with the sum of its pre- and post-batch values, and its delta (``amount``), if any.

    The change in a cell's square is the delta times that sum: ``new^2 - old^2 = (new - old) (old + new)``.
    ``deltas`` may contain unaggregated increments; ``n_increments`` counts its rows per cell.
    """
    cell_keys = [*keys, "n", "pos"]
    combined = deltas.selectExpr(
        *cell_keys, "amount", "amount AS old_plus_new"
    ).unionByName(
        old_cells.selectExpr(*cell_keys, "2 * amount AS old_plus_new"),
        allowMissingColumns=True,
    )
    return aggregate_cells(combined, keys, F.sum("old_plus_new").alias("old_plus_new"))
