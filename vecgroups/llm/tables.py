"""Corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from vecgroups.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``SCHEMAS``, ignoring any extra columns in the Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
