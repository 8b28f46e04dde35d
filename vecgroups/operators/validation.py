"""File-level checks: field type inference and validation against the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, posexplode

from vecgroups.functions.text import (
    FIELD_TYPES,
    split_csv_fields,
    field_type_rank,
    unquote,
)
from vecgroups.operators.parsing import split_lines


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Return the narrowest type that fits all values, and the value count, for each field of each CSV file."""
    widest_rank = coalesce(F.max("rank"), lit(FIELD_TYPES.index("string")))
    return (
        lines.select(
            "set_id",
            posexplode(split_csv_fields(col("line"))).alias("field_no", "field"),
        )
        .withColumn("value", unquote(col("field")))
        .withColumn("rank", field_type_rank(col("value")))
        .groupBy("set_id", "field_no")
        .agg(
            lit(list(FIELD_TYPES))[widest_rank].alias("field_type"),
            count("rank").alias("n_values"),
        )
    )


def validate_files(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return validation error counts and an ``accepted`` flag for each file in the catalogue.

    A file is accepted if every line parses, there are no duplicate ids, all vectors have the same length,
    and the length and vector count match the values declared by the sender, if any.
    """
    count_cols = ["n_lines", "n_rejected", "n_ids", "n_repeated_ids", "n_lengths"]
    is_accepted = expr(
        "n_rejected = 0 AND n_repeated_ids = 0 AND n_lengths = 1"
        " AND coalesce(declared_length = length, true) AND coalesce(declared_count = n_ids, true)"
    )
    return (
        catalogue.filter(col("form") == "file")
        .join(_compute_file_stats(lines), "set_id", "left")
        .fillna(0, count_cols)
        .select(
            "set_id",
            *count_cols[:2],
            "first_rejected",
            *count_cols[2:],
            is_accepted.alias("accepted")
        )
    )


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute per-file statistics, counting lines by id and by length in one pass. Both are null for rejected lines."""
    parsed_lines = split_lines(lines).selectExpr(
        "set_id",
        "line_no",
        "if(well_formed, id, NULL) AS id",
        "if(well_formed, octet_length(list) - octet_length(replace(list, ';')) + 1, NULL) AS length",
    )
    line_counts = parsed_lines.groupingSets(
        [["set_id", "id"], ["set_id", "length"]], "set_id", "id", "length"
    ).agg(
        expr("grouping(id) = 0 AND id IS NULL").alias("rejected"),
        count("*").alias("n_lines"),
        F.min("line_no").alias("first_line"),
    )
    return line_counts.groupBy("set_id").agg(
        expr("sum(n_lines) FILTER (WHERE rejected OR id IS NOT NULL)").alias("n_lines"),
        expr("sum(n_lines) FILTER (WHERE rejected)").alias("n_rejected"),
        expr("min(first_line) FILTER (WHERE rejected)").alias("first_rejected"),
        count("id").alias("n_ids"),
        expr("count(id) FILTER (WHERE n_lines > 1)").alias("n_repeated_ids"),
        count("length").alias("n_lengths"),
        F.max("length").alias("length"),
    )
