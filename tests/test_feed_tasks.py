"""Test that increments are aggregated in tasks whose size stays bounded as the feed grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows
from tests.datasets import as_table
from tests.test_scans import CATALOGUE, INCREMENTS
from vecgroups.operators import increments, skew


def feed(spark, n_rows):
    """Return skewed increments, half of which target the same vector, and their catalogue."""
    increments_df = spark.range(n_rows).selectExpr(
        "id AS increment_id",
        "1L AS set_id",
        "if(id % 2 = 0, 'hot', string(id % 500)) AS id",
        "int(id % 7) AS pos",
        "1 AS amount",
    )
    return increments_df, spark.sql("SELECT 1L AS set_id, 7 AS declared_length")


def get_partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_deduplication_keeps_partitions_bounded_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(increments, "INCREMENTS_PER_SHARD", 50)
    increments_df, catalogue_df = feed(spark, 6000)
    sizes = get_partition_sizes(
        increments.deduplicate_valid_increments(
            increments.validate_increments(
                increments_df.union(increments_df), catalogue_df
            )
        )
    )
    assert sum(sizes) == 6000
    assert max(sizes) < 700


@pytest.fixture
def gathering_plan(spark, monkeypatch, capsys):
    """Return a helper that captures the first physical plan aggregating cells into vectors, checkpointed or not."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def capture_plan(increments_df, catalogue_df):
        increments.build_vectors_from_increments(
            increments.validate_increments(increments_df, catalogue_df)
        ).explain()
        return next(
            text
            for text in capsys.readouterr().out.split("Physical Plan")
            if "collect_list" in text
        )

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return lambda increments_df, catalogue_df: capture_plan(
        increments_df.localCheckpoint(), catalogue_df
    )


@pytest.mark.parametrize("per_shard", [50, 25_000])
def test_shard_aggregation_uses_one_shuffle_and_one_sort(
    spark, monkeypatch, gathering_plan, per_shard
):
    monkeypatch.setattr(increments, "INCREMENTS_PER_SHARD", per_shard)
    plan = gathering_plan(*feed(spark, 1000))
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("Sort ["),
        plan.count("HashAggregate"),
    ) == (1, 1, 0)


def test_avoids_sort_when_duplicates_of_one_increment_exceed_task_size(
    spark, gathering_plan
):
    increments_df, catalogue_df = feed(spark, 1000)
    duplicates_df = increments_df.filter("increment_id = 0").crossJoin(
        spark.range(skew.ROWS_PER_TASK + 1000).select()
    )
    assert "Sort" not in gathering_plan(
        increments_df.union(duplicates_df), catalogue_df
    )
    with_duplicates_df, baseline_df = (
        increments.validate_increments(df, catalogue_df)
        for df in (increments_df.union(duplicates_df), increments_df)
    )
    assert_same_rows(
        increments.build_vectors_from_increments(with_duplicates_df).collect(),
        increments.build_vectors_from_increments(baseline_df).collect(),
    )


@pytest.mark.parametrize("per_shard", [1, 3, 25_000])
def test_edge_case_increments_produce_same_vectors_for_any_shard_size(
    spark, monkeypatch, per_shard
):
    monkeypatch.setattr(increments, "INCREMENTS_PER_SHARD", per_shard)
    null_id_rows = [(None, *INCREMENTS[0][1:])] * 2
    increments_df = spark.createDataFrame(
        as_table("vector_increments", INCREMENTS + null_id_rows)
    )
    validated_df = increments.validate_increments(
        increments_df, spark.createDataFrame(as_table("vector_sets", CATALOGUE * 2))
    )
    expected = [(1, "a", 3, 4, [0, 2], [10, 4]), (1, "", 3, 2, [1], [0])]
    assert_same_rows(
        increments.build_vectors_from_increments(validated_df).collect(), expected
    )
    assert (
        increments.build_vectors_from_increments(
            validated_df.filter("fault IS NOT NULL")
        ).collect()
        == []
    )
