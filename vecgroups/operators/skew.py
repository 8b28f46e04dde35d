"""Skew-aware joins and sharding that distribute hot keys across tasks.

Adaptive query execution (AQE) does not split a skewed join if one side is an aggregate, or if a later step
reuses the join's partitioning. Both usually apply to lookups by set, so hot keys are split explicitly here.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from vecgroups.functions.columns import unique_column_name
from vecgroups.sources.workspace import checkpoint_with_metrics

# Roughly 25 MB for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000
# Bytes of string data in a row that count as one extra row towards the broadcast limit.
TEXT_BYTES_PER_ROW = 50
ROWS_PER_SALT = 100_000
# A hash aggregation over this many narrow rows needs tens of MB for its hash table.
ROWS_PER_TASK = 250_000
# The session under-reports its cores while executors are still registering.
MIN_TASKS = 8


def broadcast_if_few_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Choose the join strategy for a DataFrame with a few numeric columns and at most ``n_rows`` rows.

    It is broadcast if small and shuffled otherwise. If it is empty, Spark eliminates the join.
    """
    if n_rows == 0:
        return df.filter(lit(False))
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a DataFrame with a few numeric and string columns, then apply :func:`broadcast_if_few_rows`."""
    return broadcast_if_few_rows(*materialise_and_measure(df))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key and a few numeric and string columns.

    Measures ``lookup_df`` and broadcasts it if it is small; otherwise falls back to :func:`salted_join`.
    """
    return sized_lookup(df, *materialise_and_measure(lookup_df), keys, how)


def materialise_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed DataFrame and its row count, weighted by the size of its strings."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    weight = 1 + floor(octet_length(concat_ws("", *string_cols)) / TEXT_BYTES_PER_ROW)
    checkpointed, metrics = checkpoint_with_metrics(df, n_rows=F.sum(weight))
    return checkpointed, metrics["n_rows"]


def sized_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    how: str = "inner",
    identity: Sequence[str] = (),
) -> DataFrame:
    """Perform a :func:`lookup_join` against a table that is already checkpointed and measured."""
    if n_rows > MAX_BROADCAST_ROWS:
        return salted_join(df, lookup_df, keys, how, identity)
    return df.join(broadcast_if_few_rows(lookup_df, n_rows), list(keys), how)


def range_pruned_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left semi join ``df`` to ``other_df`` on numeric or date ``keys``.

    Each key's min/max range is pushed down to the scan. For keys that increase over time, this skips older files.
    """
    ranges = {key: array(F.min(key), F.max(key)) for key in keys}
    distinct_keys, metrics = checkpoint_with_metrics(
        other_df.select(*keys).distinct(), n_keys=count("*"), **ranges
    )
    for key in keys:
        df = df.filter(col(key).between(*metrics[key]))
    return sized_lookup(df, distinct_keys, metrics["n_keys"], keys, "left_semi")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    identity: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys and replicating their lookup rows for each salt.

    Unless ``counts`` supplies a ``count`` per key, ``df`` is counted first, so checkpoint it if it is expensive.
    The salt uses any ``identity`` columns and the partition id, which spreads even exact duplicates.
    The lookup table is never broadcast: vectors compress so well that on-disk size does not bound memory use.
    """
    salt = unique_column_name()
    n_salts = unique_column_name()
    counts = df.groupBy(*keys).count() if counts is None else counts
    hot_keys = _find_hot_keys(counts, keys, ROWS_PER_SALT, n_salts)
    row_salt = pmod(
        F.hash(*keys, *identity).cast("bigint") + spark_partition_id(), col(n_salts)
    ).cast("int")
    salted = _with_shard_count(df, hot_keys, keys).withColumn(salt, row_salt)
    replicated = _with_shard_count(lookup_df, hot_keys, keys).withColumn(
        salt, expr(f"explode(sequence(0, {n_salts} - 1))")
    )
    return (
        salted.drop(n_salts)
        .join(replicated.drop(n_salts).hint("merge"), [*keys, salt], how)
        .drop(salt)
    )


def with_shards(
    df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    size: int | Column,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Split each key into shards of about ``size`` rows, adding the ``shards`` count and ``shard`` index.

    The ``identity`` columns must be unique within a key so that rows hash evenly.
    Rows are counted first unless ``counts`` supplies a ``count`` per key.
    """
    counts = df.groupBy(*keys).count() if counts is None else counts
    shard = pmod(xxhash64(*identity), col("shards")).cast("int")
    return _with_shard_count(
        df, _find_hot_keys(counts, keys, size, "shards"), keys
    ).withColumn("shard", shard)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for about ``n_rows``, rounded up to a multiple of the core count.

    AQE sizes tasks by compressed bytes and never exceeds the session's shuffle partition count, so narrow
    rows can build gigabyte-sized hash tables. Aggregations whose grouping includes the keys reuse this partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * math.ceil(max(n_rows / ROWS_PER_TASK, MIN_TASKS) / cores), *keys
    )


def _find_hot_keys(
    counts: DataFrame, keys: Sequence[str], size: int | Column, shard_count_col: str
) -> DataFrame:
    """Return keys whose ``count`` exceeds ``size``, with the required shard count as the last column."""
    shard_counts = counts.select(
        *keys, ceil(col("count") / size).cast("int").alias(shard_count_col)
    )
    return broadcast_if_small(shard_counts.filter(col(shard_count_col) > 1))


def _with_shard_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    shard_count_col = hot_keys.columns[-1]
    return df.join(hot_keys, list(keys), "left").withColumn(
        shard_count_col, coalesce(shard_count_col, lit(1))
    )
