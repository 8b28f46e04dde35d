"""Checkpoints and intermediate data, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from vecgroups.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Metrics = dict[str, Any]

_UNKNOWN_SIZE = 2**63 - 1
# The directory this process created for each checkpointed DataFrame. Only these are ever deleted.
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_checkpoints: ContextVar[list[DataFrame]] = ContextVar("settled_in_step")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = _get_local_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def defaulting(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session config, skipping keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def settle(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, materializing it for reuse and truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed = frame.checkpoint()
    plan = checkpointed._jdf.queryExecution().analyzed()
    spark = frame.sparkSession
    # A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop, the estimate
    # quickly reaches millions of digits and stalls the planner, so drop it once it is meaningless.
    if int(str(plan.stats().sizeInBytes())) > _UNKNOWN_SIZE:
        checkpointed = DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                plan.rdd(), plan.schema(), False
            ),
            spark,
        )
    return _register_checkpoint(checkpointed, plan.rdd().getCheckpointFile().get())


def settle_as_table(frame: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame as Parquet, which uses less space than :func:`settle` and allows column pruning."""
    path = new_checkpoint_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return _register_checkpoint(
        frame.sparkSession.read.schema(frame.schema).parquet(path), path
    )


def release_checkpoints(*frames: DataFrame) -> None:
    """Delete the checkpoint files of DataFrames that will not be read again. Untracked DataFrames are ignored."""
    for frame in frames:
        if path := _checkpoint_paths.pop(frame, None):
            fs, hadoop_path = filesystem.get_fs_and_path(frame.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def tidy_step(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that cleans up its checkpoints, except those passed to the yielded function.

    Checkpoints are released on exit, and shuffle files as soon as each query finishes.
    Ownership of retained checkpoints passes to the enclosing scope, if any.
    """
    checkpoints, retained = [], []

    def retain(frame: DataFrame) -> DataFrame:
        retained.append(frame)
        return frame

    token = _step_checkpoints.set(checkpoints)
    try:
        with defaulting(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
            yield retain
    finally:
        _step_checkpoints.reset(token)
        _step_checkpoints.get([]).extend(
            frame for frame in checkpoints if frame in retained
        )
        release_checkpoints(*(frame for frame in checkpoints if frame not in retained))


class IterationResults:
    """Accumulates a loop's output. Each iteration is written eagerly so its checkpoints can be released."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_checkpoint_path(spark, prefix)
        self._n_passes = 0

    def add(self, df: DataFrame) -> None:
        """Write one iteration's output. All iterations must have the same schema."""
        df.write.parquet(f"{self._folder}/{self._n_passes}")
        self._n_passes += 1

    def read(self) -> DataFrame:
        """Read the output of all iterations. At least one must have been written."""
        return self._spark.read.parquet(self._folder, recursiveFileLookup=True)


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Metrics]:
    """Checkpoint a DataFrame with :func:`settle` and return it with the named global aggregates."""
    return save_with_metrics(frame, settle, aggregates)


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame with :func:`settle` and return it with its row count."""
    checkpointed, metrics = checkpoint_with_metrics(frame, n_rows=count("*"))
    return checkpointed, metrics["n_rows"]


def save_with_metrics(
    frame: DataFrame,
    save_fn: Callable[[DataFrame], DataFrame],
    aggregates: Mapping[str, Column],
) -> tuple[DataFrame, Metrics]:
    """Save a DataFrame and compute ``aggregates`` in the same pass. Aggregates over no rows default to 0."""
    if not aggregates:
        return save_fn(frame), {}
    observation = Observation()
    saved = save_fn(
        frame.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return saved, {name: value or 0 for name, value in observation.get.items()}


def _register_checkpoint(checkpointed: DataFrame, path: str) -> DataFrame:
    _checkpoint_paths[checkpointed] = path
    _step_checkpoints.get([]).append(checkpointed)
    return checkpointed


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="vecgroups-", ignore_cleanup_errors=True)
