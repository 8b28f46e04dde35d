"""Backfill by replaying an existing table through a streaming job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, lpad, pmod, xxhash64

from vecgroups.sources import filesystem
from vecgroups.sources.parts import PartStore
from vecgroups.sources.tables import ensure_min_partitions
from vecgroups.streaming.job import StreamJob

NUM_DELIVERIES = 3
# Small files let all cores read a delivery in parallel, even if its rows come from few input splits.
ROWS_PER_FILE = 250_000


def replay(
    source_df: DataFrame, job: StreamJob, n_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay ``source_df`` through ``job`` as a file stream and return the job's result.

    Rows are staged and then moved to the job's inbox in several deliveries, ordered by ``received_at`` if
    present. Like a scheduled job, the stream stops after each delivery and resumes from its checkpoint.
    An interrupted replay resumes when rerun with the same job directory.
    """
    spark = job.spark
    inbox_dir = f"{job.folder}/inbox"

    def stage_deliveries(path: str) -> None:
        deliveries = ensure_min_partitions(source_df).withColumn(
            "delivery", _delivery_index(source_df, n_deliveries)
        )
        deliveries.write.partitionBy("delivery").option(
            "maxRecordsPerFile", ROWS_PER_FILE
        ).parquet(path)

    def process_inbox() -> None:
        job.catch_up(
            spark.readStream.schema(source_df.schema).parquet(
                inbox_dir, recursiveFileLookup=True
            )
        )

    staging_store = PartStore(spark, f"{job.folder}/waiting")
    staging_dir = staging_store.latest() or staging_store.publish(stage_deliveries)
    if filesystem.glob_paths(spark, inbox_dir):
        process_inbox()
    for delivery_dir in filesystem.glob_paths(spark, f"{staging_dir}/delivery=*"):
        filesystem.move(
            spark, delivery_dir, f"{inbox_dir}/{delivery_dir.rpartition('=')[2]}"
        )
        process_inbox()
    return job.current()


def _delivery_index(source_df: DataFrame, n_deliveries: int) -> Column:
    """Bucket rows into equal-width ``received_at`` intervals, or by key hash if that column is absent."""
    if "received_at" in source_df.columns:
        arrival_seconds = expr(
            "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01', received_at)"
        )
        min_seconds, max_seconds = (
            source_df.agg(F.min(arrival_seconds), F.max(arrival_seconds))
            .fillna(0)
            .first()
        )
        bucket = floor(
            (arrival_seconds - min_seconds)
            / (max_seconds - min_seconds + 1)
            * n_deliveries
        )
    else:
        bucket = pmod(xxhash64("set_id", "id"), lit(n_deliveries))
    return lpad(bucket.cast("string"), len(str(n_deliveries)), "0")
