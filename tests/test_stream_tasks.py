"""Tests that streaming sketch partitions stay bounded regardless of batch or table size."""

from pyspark.sql.functions import col

from tests.test_feed_tasks import feed, get_partition_sizes
from vecgroups.operators import increments, skew
from vecgroups.streaming import SketchTracker


def test_counters_merge_in_bounded_partitions_with_correct_hot_key_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(increments, "INCREMENTS_PER_SHARD", 100)
    batch, catalogue = feed(spark, 7000)
    job = SketchTracker(spark, str(tmp_path), catalogue)
    job.apply(batch, 1)
    sizes = get_partition_sizes(job.current())
    assert sum(sizes) == 251 * 21
    assert max(sizes) < 600
    assert [
        row.counter for row in job.current().filter(col("id") == "hot").collect()
    ] == [500] * 21
