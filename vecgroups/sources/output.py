"""Writer for a job run's output tables and metrics report."""

import logging
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from vecgroups.sources import filesystem
from vecgroups.sources.workspace import Metrics, new_checkpoint_path, save_with_metrics

logger = logging.getLogger(__name__)


class OutputWriter:
    """Writes into ``folder``, or into a new folder under ``spark.checkpoint.dir`` if there is none.

    Nothing is ever overwritten: writing a table that already exists is an error.
    """

    def __init__(self, spark: SparkSession, job_name: str, folder: str | None = None):
        self.spark = spark
        self.job = job_name
        self.folder = folder or new_checkpoint_path(spark, job_name)
        self.figures: Metrics = {}
        logger.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        """Return the output path of the named table or file."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Write a Parquet table and return it as read back, recording ``aggregates`` as metrics in ``figures``."""
        path = self.path(name)
        if filesystem.glob_paths(self.spark, path):
            raise FileExistsError(
                f"{path} exists and is kept; choose another output folder"
            )

        def write_and_reload(output_df: DataFrame) -> DataFrame:
            output_df.write.parquet(path)
            return self.spark.read.schema(output_df.schema).parquet(path)

        saved_df, metrics = save_with_metrics(df, write_and_reload, aggregates)
        self.figures |= metrics
        return saved_df

    def report(self, **metrics: Any) -> None:
        """Merge ``metrics`` into the run's metrics, log them, and save them beside its tables as ``report-<time>.json``."""
        self.figures |= metrics
        logger.info("%s: %s", self.job, self.figures)
        filename = f"report-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
        filesystem.write_json(self.spark, self.path(filename), self.figures)
