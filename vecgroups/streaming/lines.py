"""Streaming ingestion of vector file lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from vecgroups.operators.parsing import latest_vectors, rejected_lines
from vecgroups.streaming.job import StreamJob


class LineLoader(StreamJob):
    """Upserts each id's vector from its highest-numbered valid line and quarantines malformed lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.vectors = self.table(
            "vectors",
            "set_id bigint, id string, line_no bigint, vec array<int>, n_versions bigint",
            _keep_latest_vectors,
        )
        self.quarantine = self.table(
            "quarantine",
            "set_id bigint, line_no bigint, reason string, token_no int, line string",
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        self.quarantine.append(number, rejected_lines(batch_df))
        self.vectors.append(number, latest_vectors(batch_df))

    def current(self) -> DataFrame:
        return self.vectors.read()


def _keep_latest_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("set_id", "id").agg(
        F.max("line_no").alias("line_no"),
        max_by("vec", "line_no").alias("vec"),
        F.sum("n_versions").alias("n_versions"),
    )
