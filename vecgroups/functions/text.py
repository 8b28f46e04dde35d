"""Column expressions for the ``id,v1;v2;...;vn`` line format and for CSV fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    when,
)

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_INTEGER = r"[+-]?+\d++"
_TOKEN = rf"\s*+{_INTEGER}\s*+"
_PLAIN_TOKEN = r"-?+\d{1,9}+"
_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Field types in widening order; each accepts all values of the preceding types.
FIELD_TYPES = ("int", "bigint", "double", "string")


def extract_id_field(line: Column) -> Column:
    """Extract the first field of a line, stripping leading whitespace."""
    return ltrim(substring_index(line, ",", 1), lit(ASCII_WHITE_SPACE))


def extract_values_field(line: Column) -> Column:
    """Extract the second field of a line, or an empty string if it is missing."""
    return split_part(line, lit(","), lit(2))


def is_valid_vector_line(vector_id: Column, values_field: Column) -> Column:
    """Check that the id is non-empty and all values are 32-bit integers. Never returns null.

    Values of up to nine digits always fit, so typical lines are validated by one regex without parsing.
    """
    is_parseable = (
        when(_full_match(values_field, f"{_PLAIN_TOKEN}(?:;{_PLAIN_TOKEN})*+"), True)
        .when(
            _full_match(values_field, f"{_TOKEN}(?:;{_TOKEN})*+"),
            _first_out_of_range_index(values_field).isNull(),
        )
        .otherwise(False)
    )
    return vector_id.isNotNull() & (vector_id != "") & is_parseable


def parse_int_list(values_field: Column) -> Column:
    """Parse semicolon-delimited tokens into an array. Tokens that aren't 32-bit integers become null."""
    return split(values_field, ";").try_cast("array<int>")


def get_parse_error(line: Column) -> Column:
    """Return a struct with a rejected line's ``reason`` and the zero-based ``token_no`` of the invalid token."""

    def make_error(reason: str, token_index: Column | None = None) -> Column:
        return struct(
            lit(reason).alias("reason"), lit(token_index).cast("int").alias("token_no")
        )

    values_field = extract_values_field(line)
    bad_token_index = _find_first_index(
        split(values_field, ";"), lambda token: ~_full_match(token, _TOKEN)
    )
    return (
        when(line.isNull() | _full_match(line, r"\s*+"), make_error("blank"))
        .when(~line.contains(","), make_error("no_list"))
        .when(extract_id_field(line) == "", make_error("no_id"))
        .when(bad_token_index.isNotNull(), make_error("bad_token", bad_token_index))
        .otherwise(make_error("out_of_range", _first_out_of_range_index(values_field)))
    )


def format_line(vector_id: Column, vec: Column) -> Column:
    """Format a vector as an ``id,v1;v2;...;vn`` line."""
    return concat(vector_id, lit(","), array_join(vec.cast("array<string>"), ";"))


def is_round_trip_safe_id(vector_id: Column) -> Column:
    """Check that both the line loader and the CSV loader would read this id back unchanged."""
    return _full_match(vector_id, r'(?!\s)[^,"\r\n]++')


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Returns null for a null or blank line."""
    fields = regexp_extract_all(
        concat(strip_trailing_cr(line), lit(",")), lit(_CSV_FIELD)
    )
    return when(~_full_match(line, r"\s*+"), fields)


def extract_csv_value(line: Column, field_index: int) -> Column:
    """Extract a CSV value by zero-based index, or an empty string if missing. Later fields are not parsed."""
    field = regexp_extract(
        concat(line, lit(",")), rf"\A{_CSV_FIELD * (field_index + 1)}", field_index + 1
    )
    return when(
        field.startswith('"'), replace(unquote(field), lit('""'), lit('"'))
    ).otherwise(field)


def unquote(field: Column) -> Column:
    """Strip the enclosing double quotes from a CSV field."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, field.substr(lit(2), length(field) - 2)).otherwise(field)


def field_type_rank(value: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest type that fits the value, or null if it is empty."""
    is_integer = _full_match(value, _INTEGER)
    return (
        when(is_integer & value.try_cast("int").isNotNull(), FIELD_TYPES.index("int"))
        .when(
            is_integer & value.try_cast("bigint").isNotNull(),
            FIELD_TYPES.index("bigint"),
        )
        .when(_full_match(value, _DECIMAL), FIELD_TYPES.index("double"))
        .when(value != "", FIELD_TYPES.index("string"))
    )


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _find_first_index(items: Column, predicate) -> Column:
    return nullif(array_position(transform(items, predicate), True), lit(0)) - 1


def _first_out_of_range_index(values_field: Column) -> Column:
    return _find_first_index(parse_int_list(values_field), lambda value: value.isNull())
