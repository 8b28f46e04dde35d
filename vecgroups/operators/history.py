"""Variance history of listed triples as their member vectors are inserted, updated and deleted."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    expr,
    lag,
    last,
    lead,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rank,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.exact import (
    to_decimal_fraction,
    order_keys,
    divide_to_float,
    sums_of_squares,
)
from vecgroups.operators.listed import (
    MEMBER_COLUMNS,
    map_listed_sums,
    has_three_distinct_ids,
)
from vecgroups.operators.skew import lookup_join, salted_join
from vecgroups.sources.workspace import settle, settle_as_table

# Approximate number of vector elements in each block of a set's ids and in each epoch of its versions.
BLOCK_ELEMENTS = 2_000_000
STATES_PER_SHARD = 100_000

_TRIPLE_KEYS = ("set_id", "members")


def variance_history(entries: DataFrame, versions: DataFrame, tau: float) -> DataFrame:
    """Return one row for each entry and maximal period of constant variance.

    The output columns are ``entry_id, period_no, valid_from, valid_to, variance, is_low``.
    See :mod:`vecgroups.operators.revisions` for the format of ``versions``.

    Each triple's timeline is built once from its members' version ids, regardless of how many entries
    reference it. Vectors are joined only to compute each state's sum, and only once per shard.
    A shard groups states that are close in time and in their ids.
    """
    by_timestamp = versions.groupBy(
        "set_id", "id", col("revised_at").alias("valid_from")
    )
    latest_vec = max_by(when(~col("deleted"), col("vec")), struct("revision_id")).alias(
        "vec"
    )
    deduplicated = by_timestamp.agg(latest_vec).withColumn(
        "version", monotonically_increasing_id()
    )
    versions = settle_as_table(deduplicated.withColumn("n", array_size("vec")))
    entries = entries.filter(has_three_distinct_ids()).withColumn(
        "members", sort_array(array(*MEMBER_COLUMNS))
    )
    triples = settle(
        entries.select(*_TRIPLE_KEYS)
        .distinct()
        .withColumn("triple", monotonically_increasing_id())
    )
    states = settle_as_table(_states(triples, _assign_epochs(versions.drop("vec"))))

    def compute_variances(sums: np.ndarray) -> Iterator[Columns]:
        n = sums.shape[1]
        numerators = (
            n * sums_of_squares(sums).astype(object)
            - sums.sum(axis=1).astype(object) ** 2
        )
        is_low = numerators <= to_decimal_fraction(tau) * n**2 // 1
        yield {
            "variance": divide_to_float(numerators, n**2),
            "order_key": order_keys(numerators, n**2),
            "is_low": is_low,
        }

    vectors = versions.filter("vec IS NOT NULL").selectExpr(
        "set_id", "version AS id", "vec"
    )
    schema = "variance double, order_key binary, is_low boolean"
    state_keys = ["triple", "valid_from"]
    state_variances = map_listed_sums(
        states.filter("has_sum"),
        vectors,
        compute_variances,
        schema,
        STATES_PER_SHARD,
        within=["cell"],
        keep=state_keys,
    )
    timeline_window = Window.partitionBy("triple").orderBy("valid_from")
    periods = (
        state_variances.unionByName(
            states.filter("NOT has_sum").select(state_keys), allowMissingColumns=True
        )
        .withColumn(
            "is_same",
            col("order_key").eqNullSafe(lag("order_key").over(timeline_window)),
        )
        .filter("NOT is_same")
        .withColumn("valid_to", lead("valid_from").over(timeline_window))
        .filter("order_key IS NOT NULL")
        .withColumn("period_no", row_number().over(timeline_window))
    )
    columns = ["period_no", "valid_from", "valid_to", "variance", "is_low"]
    entry_triples = settle(
        salted_join(entries, triples, _TRIPLE_KEYS, identity=["entry_id"]).select(
            "entry_id", "triple"
        )
    )
    return salted_join(
        entry_triples,
        periods.select("triple", *columns),
        ["triple"],
        identity=["entry_id"],
    ).drop("triple")


def _assign_epochs(versions: DataFrame) -> DataFrame:
    """Add each version's ``epoch`` (a time bucket within its set) and ``blocks`` (the set's number of id blocks).

    Both are null for sets whose versions all fit in one task.
    """
    large_sets = (
        versions.groupBy("set_id")
        .agg(
            expr("count(*) AS n_versions"),
            expr("count(DISTINCT id) AS n_ids"),
            expr(f"ceil({BLOCK_ELEMENTS} / greatest(max(n), 1)) AS fitting"),
        )
        .filter("n_versions > 3 * fitting")
        .selectExpr(
            "set_id",
            "fitting",
            "if(n_ids > 3 * fitting, ceil(n_ids / fitting), 1) AS blocks",
        )
    )
    ordered = versions.orderBy("set_id", "valid_from", "id").withColumn(
        "turn", monotonically_increasing_id()
    )
    return lookup_join(settle(ordered), large_sets, ["set_id"], "left").withColumn(
        "epoch", expr("turn DIV fitting")
    )


def _states(triples: DataFrame, versions: DataFrame) -> DataFrame:
    """Return an entry with a triple's three current version ids for each timestamp at which a member changes.

    States in the same ``cell`` start in the same epoch and have their members in the same blocks. Regardless of
    their number, they reference only that epoch's versions and those current for the blocks' ids at its boundaries.
    """
    members = triples.select("*", posexplode("members").alias("seat", "id"))
    blocks = array(
        *(
            pmod(xxhash64(col("members")[i]), col("blocks"))
            for i in range(len(MEMBER_COLUMNS))
        )
    )
    changes = salted_join(members, versions, ["set_id", "id"], identity=["triple"])
    timeline_window = Window.partitionBy("triple").orderBy("valid_from")

    def forward_fill(column: str, member_index: int) -> Column:
        return last(
            when(col("seat") == member_index, col(column)), ignorenulls=True
        ).over(timeline_window)

    return (
        changes.withColumn("cell", xxhash64("epoch", sort_array(blocks)))
        .fillna({"n": 0})
        .withColumns(
            {name: forward_fill("version", i) for i, name in enumerate(MEMBER_COLUMNS)}
        )
        .withColumns(
            {name: forward_fill("n", i) for i, name in enumerate(("n_a", "n_b", "n_c"))}
        )
        .withColumn(
            "is_first",
            row_number().over(timeline_window) == rank().over(timeline_window),
        )
        .filter("is_first")
        .withColumn("has_sum", expr("(n_a > 0 AND n_a = n_b AND n_a = n_c) IS TRUE"))
        .select("set_id", "triple", "valid_from", "cell", *MEMBER_COLUMNS, "has_sum")
        .withColumn("entry_id", monotonically_increasing_id())
    )
