"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from vecgroups.sources import filesystem

SCHEMAS = {
    "vector_sets": (
        "set_id bigint, form string, file_path string, declared_count int, declared_length int, "
        "created_at timestamp_ntz"
    ),
    "vector_lines": "set_id bigint, line_no bigint, line string, received_at timestamp_ntz",
    "stored_vectors": "set_id bigint, id string, vec array<int>",
    "vector_revisions": (
        "revision_id bigint, set_id bigint, id string, deleted boolean, vec array<int>, "
        "revised_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "vector_increments": (
        "increment_id bigint, set_id bigint, id string, pos int, amount int, "
        "event_time timestamp_ntz, received_at timestamp_ntz"
    ),
    "listed_triples": "entry_id bigint, set_id bigint, id_a string, id_b string, id_c string",
    "search_requests": (
        "request_id bigint, set_id bigint, approach string, side string, tau bigint, "
        "epsilon double, submitted_at timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def contains_tables(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is Parquet data or a directory of tables, which must not be read as text."""
    return path.rstrip("/").endswith(".parquet") or bool(
        filesystem.glob_paths(spark, table_path(path, "*"))
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
