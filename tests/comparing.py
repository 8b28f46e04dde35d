"""Helpers for comparing a job's output with the result of its reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from vecgroups.plans import sql


def run_statement(name: str, data_dir: str) -> pa.Table:
    return run_sql(sql.load_statement(name), data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _normalize_schema(actual.schema) == _normalize_schema(expected.schema)
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert left == right or all(
            _is_close(*values) for values in zip(left, right, strict=True)
        ), (left, right)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_schema(schema: pa.Schema) -> list:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in schema
    ]


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected
