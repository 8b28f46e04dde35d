"""Input readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from vecgroups.operators.increments import validate_increments
from vecgroups.operators.parsing import (
    latest_vectors,
    rejected_lines,
    sum_vectors_by_id,
)
from vecgroups.operators.vectors import whole
from vecgroups.sources import filesystem
from vecgroups.sources.tables import read_table
from vecgroups.sources.text_files import read_lines
from vecgroups.sources.workspace import settle

DUPLICATE_POLICIES = ("last", "sum", "fail")


def read_vectors(
    spark: SparkSession, path: str, *, repeated: str = "last", strict: bool = False
) -> DataFrame:
    """Read search-ready ``set_id, id, vec`` rows from vector files or landed lines.

    ``repeated`` controls duplicate ids: keep the ``last`` line, ``sum`` the vectors, or ``fail`` the read.
    Malformed lines are skipped, or raise an error if ``strict`` is set.
    """
    if repeated not in DUPLICATE_POLICIES:
        raise ValueError(
            f"repeated must be one of {DUPLICATE_POLICIES}, not {repeated!r}"
        )
    lines = read_lines(spark, path)
    if strict and (rejected := rejected_lines(lines).first()):
        raise ValueError(
            f"line {rejected.line_no} of set {rejected.set_id} is unreadable: {rejected.reason}"
        )
    if repeated == "fail" and (
        duplicate := latest_vectors(lines).filter("n_versions > 1").first()
    ):
        raise ValueError(
            f"set {duplicate.set_id} has the id {duplicate.id!r} on {duplicate.n_versions} lines"
        )
    vectors = (
        settle(sum_vectors_by_id(lines))
        if repeated == "sum"
        else parse_file_vectors(lines)
    )
    return vectors.select("set_id", "id", "vec")


def parse_file_vectors(lines: DataFrame) -> DataFrame:
    """Parse the last well-formed line per id, checkpointing the result to avoid reparsing downstream."""
    return settle(latest_vectors(lines))


def read_saved_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``set_id, id, vec`` from a loader's output directory, deduplicating numbered lines to the last per id."""
    vectors = spark.read.parquet(f"{folder}/vectors")
    if "line_no" in vectors.columns and "n_versions" not in vectors.columns:
        return settle(
            vectors.groupBy("set_id", "id").agg(max_by("vec", "line_no").alias("vec"))
        )
    return vectors.select("set_id", "id", "vec")


def load_search_vectors(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return vectors from files, landed lines or loader output, plus ``set_id`` rows covering every input set."""
    if filesystem.glob_paths(spark, f"{path}/vectors/*.parquet"):
        vectors = read_saved_vectors(spark, path)
        return vectors, vectors.select("set_id")
    lines = read_lines(spark, path)
    return parse_file_vectors(lines), lines.select("set_id")


def stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored vectors, excluding any that are null, empty or contain a null."""
    return whole(read_table(spark, data_dir, "stored_vectors"))


def read_validated_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed increments and validate them against each set's declared vector length."""
    increments = read_table(spark, data_dir, "vector_increments")
    return validate_increments(increments, read_table(spark, data_dir, "vector_sets"))
