"""Parse raw lines (``set_id, line_no, line``) into vectors, with several strategies for duplicate ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, max_by, posexplode, struct, when

from vecgroups.functions.text import (
    extract_csv_value,
    is_valid_vector_line,
    get_parse_error,
    extract_id_field,
    extract_values_field,
    parse_int_list,
)
from vecgroups.operators.skew import lookup_join
from vecgroups.operators.vectors import sparse_from_cells
from vecgroups.sources.workspace import Metrics, settle

# Declared CSV schema: the first two fields of each line, both strings.
CSV_FIELDS = ("id", "list")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into its ``id`` and unparsed ``list``, and add a ``well_formed`` flag."""
    line = col("line")
    fields = lines.withColumns(
        {"id": extract_id_field(line), "list": extract_values_field(line)}
    )
    return fields.withColumn(
        "well_formed", is_valid_vector_line(col("id"), col("list"))
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines with valid ``CSV_FIELDS`` into ``set_id, line_no, id, vec``, ignoring any trailing fields."""
    values = struct(
        *(
            extract_csv_value(col("line"), index).alias(name)
            for index, name in enumerate(CSV_FIELDS)
        )
    )
    fields = lines.select("set_id", "line_no", inline(array(values)))
    return _parse_vector_column(
        fields.filter(is_valid_vector_line(col("id"), col("list")))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every well-formed line into ``set_id, line_no, id, vec``."""
    return _parse_vector_column(_filter_well_formed(lines))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return ``set_id, line_no, reason, token_no, line`` for every malformed line."""
    parse_error = _expand_struct_if(~col("well_formed"), get_parse_error(col("line")))
    return split_lines(lines).select("set_id", "line_no", parse_error, "line")


def first_vectors(lines: DataFrame, count: int) -> DataFrame:
    """Parse the first ``count`` well-formed lines of each set, as in :func:`parse_lines`."""
    row_number = F.row_number().over(Window.partitionBy("set_id").orderBy("line_no"))
    ranked_lines = _filter_well_formed(lines).withColumn("place", row_number)
    return _parse_vector_column(
        ranked_lines.filter(col("place") <= count).drop("place")
    )


def latest_vectors(lines: DataFrame) -> DataFrame:
    """Return ``set_id, id, line_no, vec, n_versions`` for the last well-formed line of each id.

    Superseded lines are dropped both before and after the shuffle and are never parsed.
    """
    latest = (
        _filter_well_formed(lines)
        .groupBy("set_id", "id")
        .agg(
            F.max("line_no").alias("line_no"),
            max_by("list", "line_no").alias("list"),
            F.count("*").alias("n_versions"),
        )
    )
    return _parse_vector_column(latest).select(
        "set_id", "id", "line_no", "vec", "n_versions"
    )


def line_count_aggregates() -> dict[str, Column]:
    """Return aggregates over the output of :func:`latest_vectors` that count retained and superseded lines."""
    return {"n_vectors": F.count("*"), "n_superseded": F.sum(col("n_versions") - 1)}


def count_rejected(lines: DataFrame, metrics: Metrics) -> int:
    """Count rejected lines by subtracting the :func:`line_count_aggregates` metrics from the total."""
    return lines.count() - metrics["n_vectors"] - metrics["n_superseded"]


def sum_vectors_by_id(lines: DataFrame) -> DataFrame:
    """Sum the well-formed vectors with the same id and length, returning ``set_id, id, n, n_lines, vec``.

    Only vectors with duplicate ids are exploded into cells, which are partially aggregated before the shuffle.
    """
    keys = ["set_id", "id", "n"]
    vectors = settle(
        parse_lines(lines).selectExpr("set_id", "id", "size(vec) AS n", "vec")
    )
    vectors = lookup_join(
        vectors, vectors.groupBy(keys).count().filter("count > 1"), keys, "left"
    )
    unique = vectors.filter("count IS NULL").selectExpr(
        *keys, "1L AS n_lines", "cast(vec AS array<bigint>) AS vec"
    )
    cells = (
        vectors.filter("count IS NOT NULL")
        .select(*keys, posexplode("vec").alias("pos", "amount"))
        .groupBy(*keys, "pos")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("n_lines"))
    )
    summed = sparse_from_cells(
        cells, ["set_id", "id"], F.max("n_lines").alias("n_lines")
    )
    return unique.unionByName(summed.drop("positions"))


def _filter_well_formed(lines: DataFrame) -> DataFrame:
    fields = _expand_struct_if(col("well_formed"), struct("id", "list"))
    return split_lines(lines).select("set_id", "line_no", fields)


def _expand_struct_if(condition: Column, fields: Column) -> Column:
    """Expand a struct into columns, dropping rows that do not satisfy the condition.

    Spark would push a plain filter down to the scan and then split every line a second time.
    """
    return inline(when(condition, array(fields)))


def _parse_vector_column(fields: DataFrame) -> DataFrame:
    return fields.withColumn("vec", parse_int_list(col("list"))).drop("list")
