"""Tests that lookup joins match plain joins and spread hot keys across partitions, with or without a broadcast."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows, assert_same_table, run_statement
from vecgroups.cli import discover_jobs
from vecgroups.operators import components, skew
from vecgroups.operators.increments import (
    validate_increments,
    deduplicate_valid_increments,
)
from vecgroups.streaming import feeds

JOBS_WITH_LOOKUPS = [
    "best_third_for_pair",
    "learn_sketch_correction",
    "listed_triple_contributions",
    "listed_triple_estimates",
    "listed_triple_variance",
    "low_triple_components",
    "refresh_low_triples",
    "run_search_requests",
    "stream_daily_triple_variance",
    "stream_low_triples",
    "sum_repeated_ids",
    "validate_vector_files",
    "vectors_from_increments",
]


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that treats small tables as too large to broadcast or coalesce."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("n_keys", [0, 1, 30])
def test_lookup_joins_match_plain_joins(large, n_keys):
    df = large.range(0, 200, 1, 7).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id DIV 4 END AS key", "id"
    )
    lookup = large.range(n_keys).selectExpr("id AS key", "id * id AS value")
    for how in ("inner", "left"):
        assert_same_rows(
            skew.lookup_join(df, lookup, ["key"], how).collect(),
            df.join(lookup, "key", how).collect(),
        )
    assert_same_rows(
        skew.range_pruned_semi_join(df, lookup, ["key"]).collect(),
        df.join(lookup, "key", "left_semi").collect(),
    )


@pytest.mark.parametrize(
    ("length", "join"), [(4, "BroadcastHashJoin"), (4000, "SortMergeJoin")]
)
def test_string_length_counts_towards_broadcast_limit(large, capsys, length, join):
    lookup = large.range(1).selectExpr("id", f"repeat('x', {length}) AS name")
    skew.lookup_join(large.range(3), lookup, ["id"]).explain()
    assert join in capsys.readouterr().out


def test_duplicate_hot_key_rows_are_spread_across_partitions(large):
    df = large.range(0, 6000, 1, 40).selectExpr("if(id % 2 = 0, 0, id) AS key")
    assert (
        max_partition_share(
            skew.lookup_join(df, large.range(6000).toDF("key"), ["key"])
        )
        < 0.25
    )


def test_hot_key_in_single_partition_is_salted_by_identity_columns(large):
    df = large.range(0, 6000, 1, 1).selectExpr("id", "0L AS key")
    assert (
        max_partition_share(
            skew.salted_join(df, large.range(9).toDF("key"), ["key"], identity=["id"])
        )
        < 0.25
    )


def test_hot_feed_does_not_cause_partition_skew(large):
    increments = large.range(0, 6000, 1, 40).selectExpr(
        "id AS increment_id",
        "if(id % 3 = 0, 0, id % 500) AS set_id",
        "'a' AS id",
        "0 AS pos",
        "1 AS amount",
    )
    catalogue = large.range(500).selectExpr("id AS set_id", "4 AS declared_length")
    assert (
        max_partition_share(
            deduplicate_valid_increments(validate_increments(increments, catalogue))
        )
        < 0.25
    )


def test_hot_feed_pair_products_are_computed_in_bounded_shards(
    large, awkward_dir, monkeypatch
):
    sizes, original_map_parts = [], feeds.map_parts

    def map_parts_spy(df, keys, *args, part, **kwargs):
        sizes.extend(
            row["count"]
            for row in df.filter("set_id = 30").groupBy(*keys, *part).count().collect()
        )
        return original_map_parts(df, keys, *args, part=part, **kwargs)

    for name, value in {
        "map_parts": map_parts_spy,
        "PAIRS_PER_SHARD": 6,
        "POSITIONS_PER_STRETCH": 2,
    }.items():
        monkeypatch.setattr(feeds, name, value)
    name = "stream_daily_triple_variance"
    assert_same_table(
        discover_jobs()[name](large, awkward_dir).toArrow(),
        run_statement(name, awkward_dir),
    )
    assert max(sizes) < sum(sizes) / 10


def test_component_merge_spreads_hub_edges_across_partitions(large, monkeypatch):
    shares = []

    def sized_lookup_spy(*args, **kwargs):
        shares.append(max_partition_share(joined := skew.sized_lookup(*args, **kwargs)))
        return joined

    monkeypatch.setattr(components, "sized_lookup", sized_lookup_spy)
    star_graph = large.range(1, 3000, 1, 1).selectExpr("id", "0L AS root")
    assert (
        components.merge_components_by_joins(star_graph).filter("root = 0").count()
        == 2999
    )
    assert max(shares) < 0.25


def test_join_key_range_is_pushed_down_to_scan(spark, tmp_path, capsys):
    spark.range(100).write.parquet(f"{tmp_path}/history")
    skew.range_pruned_semi_join(
        spark.read.parquet(f"{tmp_path}/history"), spark.range(90, 95), ["id"]
    ).explain("formatted")
    assert (
        "GreaterThanOrEqual(id,90), LessThanOrEqual(id,94)" in capsys.readouterr().out
    )
