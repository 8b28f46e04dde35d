"""Build vectors from increment feeds. Vectors start at zero, and each increment adds to a single position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    isnotnull,
    posexplode,
    rank,
    row_number,
    when,
)

from vecgroups.operators.skew import (
    ROWS_PER_TASK,
    repartition_by_row_count,
    lookup_join,
    with_shards,
)
from vecgroups.operators.vectors import sparse_from_cells
from vecgroups.sources.workspace import defaulting, settle, checkpoint_with_metrics

VECTOR_KEYS = ("set_id", "id")
SHARD_KEYS = (*VECTOR_KEYS, "shard")
INCREMENTS_PER_SHARD = 25_000
# By default, Spark builds separate hash tables for every aggregation, even if its input is already sorted.
SORT_AGGREGATE_CONF = {
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    "spark.sql.execution.useObjectHashAggregateExec": "false",
}


def validate_increments(increments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the set's declared length ``n`` and the validation error ``fault`` (null if valid) to each increment."""
    fault_expr = """
        CASE
            WHEN id IS NULL OR pos IS NULL OR amount IS NULL THEN 'incomplete'
            WHEN n IS NULL THEN 'no_length'
            WHEN pos < 0 OR pos >= n THEN 'out_of_range'
        END"""
    lengths = catalogue.select("set_id", col("declared_length").alias("n"))
    return lookup_join(increments, lengths, ["set_id"], "left").withColumn(
        "fault", expr(fault_expr)
    )


class IncrementStats:
    """Pre-aggregation statistics for the output of :func:`validate_increments`, collected in a single scan.

    ``n_rows`` is the total row count, ``by_vector`` holds each vector's ``count`` of valid increments including
    duplicates, and ``most_copies`` estimates the row count of the most duplicated valid increment.
    If ``detailed`` is set, ``invalid`` holds the distinct invalid increments.
    """

    def __init__(self, increments: DataFrame, *, detailed: bool = False):
        group_columns = base_columns = [*VECTOR_KEYS, "fault"]
        if detailed:
            # Null out the detail columns of valid increments so they reduce to one row per vector before the shuffle.
            group_columns = [
                (
                    column
                    if column in base_columns
                    else when(isnotnull("fault"), col(column)).alias(column)
                )
                for column in increments.columns
            ]
        # Hash each id to 1 or -1, so distinct ids tend to cancel out while duplicates accumulate.
        estimated_copies = expr(
            "abs(sum(if(hash(increment_id) < 0, -1, 1)) FILTER (WHERE fault IS NULL)) AS copies"
        )
        counts = increments.groupBy(*group_columns).agg(
            count("*").alias("count"), estimated_copies
        )
        counts, metrics = checkpoint_with_metrics(
            counts, n_rows=F.sum("count"), most_copies=F.max("copies")
        )
        self.n_rows = metrics["n_rows"]
        self.most_copies = metrics["most_copies"]
        self.by_vector = counts.filter("fault IS NULL").select(*VECTOR_KEYS, "count")
        self.invalid = (
            counts.filter("fault IS NOT NULL").select(*increments.columns)
            if detailed
            else None
        )


def aggregate_cells(
    increments: DataFrame, keys: Sequence[str] = VECTOR_KEYS, *aggregates: Column
) -> DataFrame:
    """Compute the total ``amount`` and ``n_increments`` per position from valid, deduplicated increments.

    Rows with a null amount contribute only to the additional ``aggregates``.
    """
    return increments.groupBy(*keys, "n", "pos").agg(
        F.sum("amount").alias("amount"),
        count("amount").alias("n_increments"),
        *aggregates,
    )


def shard_valid_increments(
    increments: DataFrame, stats: IncrementStats | None = None
) -> DataFrame:
    """Repartition the valid rows from :func:`validate_increments` by shard into partitions of bounded size.

    A vector's increments all go to ``shard`` 0, unless there are enough to split into shards numbered from 1.
    Grouping the result by ``SHARD_KEYS`` needs no further shuffle. ``stats`` is computed if not provided.
    """
    stats = stats or IncrementStats(increments)
    valid = increments.filter("fault IS NULL").select(
        "increment_id", *VECTOR_KEYS, "n", "pos", "amount"
    )
    sharded = with_shards(
        valid, VECTOR_KEYS, ["increment_id"], INCREMENTS_PER_SHARD, stats.by_vector
    )
    renumbered = sharded.withColumn("shard", expr("shard + int(shards > 1)")).drop(
        "shards"
    )
    return repartition_by_row_count(renumbered, SHARD_KEYS, stats.n_rows)


def deduplicate_valid_increments(
    increments: DataFrame,
    stats: IncrementStats | None = None,
    *,
    in_order: bool = False,
) -> DataFrame:
    """Apply :func:`shard_valid_increments` and drop duplicates, sorting by shard and position if ``in_order``."""
    valid = shard_valid_increments(increments, stats)
    if not in_order:
        return valid.distinct()
    shard_window = Window.partitionBy(*SHARD_KEYS, "n").orderBy(
        "pos", "increment_id", "amount"
    )
    duplicate_index = row_number().over(shard_window) - rank().over(shard_window)
    return (
        valid.withColumn("copy_no", duplicate_index)
        .filter("copy_no = 0")
        .drop("copy_no")
    )


def build_vectors_from_increments(
    increments: DataFrame, stats: IncrementStats | None = None
) -> DataFrame:
    """Build sparse vectors with their ``n_increments`` from validated increments, ignoring duplicates.

    Each shard is deduplicated, summed by position and collected in one task using a single sort.
    Only vectors that span multiple shards are shuffled again.
    """
    stats = stats or IncrementStats(increments)
    n_increments = F.sum("n_increments").alias("n_increments")
    if stats.most_copies > ROWS_PER_TASK:
        # Duplicates of an increment go to the same task. A sort would buffer them all; hash aggregation keeps one.
        return sparse_from_cells(
            aggregate_cells(deduplicate_valid_increments(increments, stats)),
            VECTOR_KEYS,
            n_increments,
        )
    cells = aggregate_cells(
        deduplicate_valid_increments(increments, stats, in_order=True), SHARD_KEYS
    )
    with defaulting(increments.sparkSession, SORT_AGGREGATE_CONF):
        shards = settle(sparse_from_cells(cells, SHARD_KEYS, n_increments))
    merged = sparse_from_cells(
        _merge_shard_cells(shards.filter("shard > 0")), VECTOR_KEYS, n_increments
    )
    return shards.filter("shard = 0").drop("shard").unionByName(merged)


def _merge_shard_cells(shards: DataFrame) -> DataFrame:
    """Sum each vector's cells across its sparse ``shards``, assigning a shard's ``n_increments`` to its first cell."""
    exploded_cells = posexplode(
        arrays_zip(col("positions").alias("pos"), col("vec").alias("amount"))
    )
    return (
        shards.select(
            *VECTOR_KEYS, "n", "n_increments", exploded_cells.alias("place", "cell")
        )
        .groupBy(*VECTOR_KEYS, "n", "cell.pos")
        .agg(
            F.sum("cell.amount").alias("amount"),
            expr("sum(if(place = 0, n_increments, 0)) AS n_increments"),
        )
    )
