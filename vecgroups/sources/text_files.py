"""Read headerless vector files as text lines and write them partitioned by set.

A file's set id comes from an enclosing ``set_id=<number>`` partition directory or from a file name such
as ``17.csv``. Any other file forms its own set, with a hash of its path as the id. A set can span multiple
files only through a partition directory: two files that just share a number are rejected. A directory of
exported versions resolves to the latest committed version.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    every,
    monotonically_increasing_id,
    regexp_extract,
    when,
    xxhash64,
)

from vecgroups.functions.text import strip_trailing_cr
from vecgroups.sources.parts import PartStore
from vecgroups.sources.tables import contains_tables, read_table, ensure_min_partitions
from vecgroups.sources.workspace import defaulting, settle

# Readers strip a byte order mark from a file's first record. To preserve it, a line that starts with
# that character is written after a spacer line, which contains no vector.
BYTE_ORDER_MARK = "\ufeff"
SPACER_LINE = ","

# With the default 4 MB open cost, the few large files among many small ones get packed into one task.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_SET_PARTITION_PATTERN = r"^.*/set_id=(-?\d+)/"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``set_id, line_no, line`` from the ``vector_lines`` table under ``path``, or from text files."""
    if contains_tables(spark, path):
        return ensure_min_partitions(
            read_table(spark, path, "vector_lines").select("set_id", "line_no", "line")
        )
    return read_numbered_text(spark, path)


def map_files_to_sets(spark: SparkSession, path: str) -> DataFrame:
    """Return ``set_id, path`` for each file without reading its contents."""
    return _read_files(spark, path, "binaryFile").select(
        _set_id().alias("set_id"), "path"
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``set_id, line`` from a text file, directory or glob."""
    return _read_files(spark, path, "text").select(
        _set_id().alias("set_id"), col("value").alias("line")
    )


def read_numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_text`, adding a 1-based ``line_no`` within each set.

    Large files are read in parallel splits. Lines are numbered within each split, and only the per-split
    line counts are combined to compute offsets. Files in the same set are ordered by name.
    """
    split_keys = ["set_id", "file", "offset"]
    lines = settle(
        _read_files(spark, path, "text").select(
            _set_id().alias("set_id"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("offset"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    split_stats = settle(
        lines.groupBy(split_keys).agg(
            F.min("serial").alias("first"), count("*").alias("size")
        )
    )
    _check_set_id_collisions(split_stats)
    # Sort part files numerically, since Spark only zero-pads their numbers to five digits.
    part_no = regexp_extract("file", r"/part-(\d+)-[^/]*$", 1).try_cast("bigint")
    running_total = F.sum("size").over(
        Window.partitionBy("set_id").orderBy(part_no, "file", "offset")
    )
    line_offsets = split_stats.select(
        *split_keys, (running_total - col("size") - col("first") + 1).alias("shift")
    )
    return lines.join(line_offsets, split_keys).selectExpr(
        "set_id", "serial + shift AS line_no", "line"
    )


def write_text(lines: DataFrame, path: str) -> None:
    """Write ``set_id, line`` as UTF-8 files: one for a small set, several for a large one."""
    _write_lines(lines.select("set_id", "line").hint("rebalance", "set_id"), path)


def write_in_order(lines: DataFrame, path: str) -> None:
    """Write raw lines to text files so that they are read back in ``line_no`` order."""
    sorted_lines = lines.repartitionByRange("set_id", "line_no").sortWithinPartitions(
        "set_id", "line_no"
    )
    _write_lines(sorted_lines.withColumn("line", strip_trailing_cr(col("line"))), path)


def _write_lines(lines: DataFrame, path: str) -> None:
    spacer = when(col("line").startswith(BYTE_ORDER_MARK), SPACER_LINE)
    lines.select(
        "set_id", concat_ws("\n", spacer, "line").alias("line")
    ).write.partitionBy("set_id").text(path)


def _read_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    for version_store in (PartStore(spark, path), PartStore(spark, f"{path}/files")):
        if version_store.exist():
            if not (path := version_store.latest()):
                raise FileNotFoundError(
                    f"{version_store.path} holds no complete version"
                )
            break
    # Cap listing parallelism; by default Spark launches one task per directory just to list files.
    with defaulting(
        spark, {LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        return spark.read.load(path, file_format, recursiveFileLookup=True)


def _check_set_id_collisions(files: DataFrame) -> None:
    all_partitioned = every(col("file").rlike(_SET_PARTITION_PATTERN)).alias("meant")
    set_files = files.groupBy("set_id").agg(
        F.min("file").alias("one"), F.max("file").alias("other"), all_partitioned
    )
    if collision := set_files.filter("one != other AND NOT meant").first():
        raise ValueError(
            f"{collision.one} and {collision.other} would both be set {collision.set_id}; "
            f"load them separately, or join them in a folder set_id={collision.set_id}"
        )


def _set_id() -> Column:
    path = col("_metadata.file_path")
    return coalesce(
        regexp_extract(path, _SET_PARTITION_PATTERN, 1).try_cast("bigint"),
        regexp_extract(path, r"/(-?\d+)(\.[A-Za-z]\w*)*$", 1).try_cast("bigint"),
        xxhash64(path),
    )
