"""Mutable tables stored as numbered, immutable Parquet directories."""

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vecgroups.sources import filesystem

COMMIT_FILE = "_committed.json"


class PartStore:
    """Numbered part directories under ``path``, each visible only after its commit file is written.

    Each write attempt uses a unique directory, so a failure never corrupts earlier parts and
    retries need no cleanup. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exist(self) -> bool:
        """Return whether any part directory exists, committed or not."""
        return bool(
            filesystem.glob_paths(
                self.spark, f"{self.path}/{'[0-9]' * 10}-{'[0-9a-f]' * 12}"
            )
        )

    def folders(self) -> dict[int, str]:
        """Return the paths of committed parts, keyed by part number in ascending order."""
        commit_files = filesystem.glob_paths(self.spark, f"{self.path}/*/{COMMIT_FILE}")
        part_dirs = (commit_file.rsplit("/", 1)[0] for commit_file in commit_files)
        return {
            int(part_dir.rsplit("/", 1)[1].split("-")[0]): part_dir
            for part_dir in part_dirs
        }

    def latest(self) -> str | None:
        """Return the path of the highest-numbered committed part, or None if there is none."""
        return next(reversed(self.folders().values()), None)

    def commit(
        self, part_number: int, write_fn: Callable[[str], None], **metadata: Any
    ) -> str:
        """Write a new directory with ``write_fn``, commit it as ``part_number`` and return its path."""
        part_dir = f"{self.path}/{part_number:010d}-{uuid.uuid4().hex[:12]}"
        write_fn(part_dir)
        filesystem.write_json(self.spark, f"{part_dir}/{COMMIT_FILE}", metadata)
        return part_dir

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Commit a part with the next number, making it the one returned by :meth:`latest`."""
        return self.commit(max(self.folders(), default=-1) + 1, write_fn)

    def notes(self, part_dir: str) -> dict[str, Any]:
        """Return a part's commit metadata."""
        return filesystem.read_json(self.spark, f"{part_dir}/{COMMIT_FILE}")


class VersionedTable:
    """A table that is overwritten atomically. Readers see the old version until the new one is committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = PartStore(spark, path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version and return it read back from storage."""
        return self.spark.read.schema(df.schema).parquet(
            self._versions.publish(df.write.parquet)
        )

    def read(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        version_dir = self._versions.latest()
        return self.spark.read.parquet(version_dir) if version_dir else None


class ChangeLogTable:
    """A table stored as a log of numbered changes, so each update writes only its delta.

    ``merge`` reduces the rows to one per key. Its result must not depend on earlier partial
    merges, as is true of sum and max. Without ``merge``, the table is append-only.

    Compaction is tiered: every ``compact_every`` changes are merged into a *run*, that many runs into a
    larger run, and so on. This keeps both read and write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = 16,
    ):
        if compact_every < 2:
            raise ValueError(f"compact_every must be at least 2, not {compact_every}")
        self.spark = spark
        self.schema = schema
        self.merge = merge
        self.compact_every = compact_every
        self._changes = PartStore(spark, f"{path}/changes")
        self._runs = PartStore(spark, f"{path}/runs")

    def append(self, number: int, df: DataFrame) -> DataFrame:
        """Commit change ``number`` and return it read back from storage. A repeated number is applied only once."""
        change_dir = self._changes.commit(number, df.write.parquet)
        if self.merge and (length := self._run_length(number)) > 1:
            self._runs.commit(
                number,
                self.merge(
                    self._between(number + 1 - length, number + 1)
                ).write.parquet,
            )
        return read_folders(self.spark, self.schema, [change_dir])

    def has_change(self, number: int) -> bool:
        """Return whether change ``number`` has been committed."""
        return number in self._changes.folders()

    def log(self, before: float = float("inf")) -> DataFrame:
        """Return the unmerged rows of all changes numbered below ``before``."""
        return self._between(0, before)

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self.merge(self.log()) if self.merge else self.log()

    def _between(self, start: int, end: float) -> DataFrame:
        """Read the changes in ``[start, end)``, walking back from the latest and using compacted runs if available."""
        run_dirs, paths = self._runs.folders(), []
        for number, change_dir in reversed(self._changes.folders().items()):
            if start <= number < end:
                paths.append(run_dirs.get(number, change_dir))
                end = (
                    number + 1 - (self._run_length(number) if number in run_dirs else 1)
                )
        return read_folders(self.spark, self.schema, paths)

    def _run_length(self, number: int) -> int:
        """Return how many changes are covered by the run ending at change ``number``."""
        length = 1
        while (number + 1) % (length * self.compact_every) == 0:
            length *= self.compact_every
        return length


def read_folders(spark: SparkSession, schema: str, paths: Iterable[str]) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    paths = list(paths)
    if not paths:
        return spark.createDataFrame([], schema).filter("false")
    return spark.read.schema(schema).parquet(*paths)
