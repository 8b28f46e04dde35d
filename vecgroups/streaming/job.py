"""Base class for streaming jobs, each of which stores its checkpoint and tables in one directory."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from vecgroups.sources.parts import ChangeLogTable
from vecgroups.sources.workspace import tidy_step

MergeFunction = Callable[[DataFrame], DataFrame]


class StreamJob(ABC):
    """Writes each micro-batch as one numbered change to each of the job's tables.

    A change depends only on its batch and on lower-numbered changes, which makes retries idempotent:
    a batch that Spark reruns after a failure writes the same rows under the same number.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, number: int) -> None:
        """Apply a micro-batch to the job's tables. Batch numbers start at 1; 0 is reserved for the initial state."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result of all batches so far. Can be read from any session, even while the stream is running."""

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start or resume the query, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with tidy_step(self.spark):
                self.apply(batch_df, batch_id + 1)

        writer = stream_df.writeStream.foreachBatch(process_batch)
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def table(
        self, name: str, schema: str, merge: MergeFunction = lambda df: df
    ) -> ChangeLogTable:
        """Return one of the job's change log tables. The default identity ``merge`` still enables compaction."""
        return ChangeLogTable(self.spark, f"{self.folder}/{name}", schema, merge)


def sum_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(column).alias(column) for column in df.columns if column not in keys
        )
        return df.groupBy(*keys).agg(*sums)

    return merge


def latest_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that deduplicates on ``keys``, keeping the row with the highest ``batch``."""

    def merge(df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(column, "batch").alias(column)
            for column in df.columns
            if column not in keys
        )
        return df.groupBy(*keys).agg(*latest_values)

    return merge
