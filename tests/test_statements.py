"""Tests that every job with a reference SQL statement returns the same rows, columns and types as that statement."""

import re

import pytest

from tests.comparing import assert_same_table, run_statement
from vecgroups.cli import discover_jobs
from vecgroups.plans import sql


def documented_columns(job_name):
    return re.split(
        r",\s+", re.search(r"Returns ``([^`]+)``", discover_jobs()[job_name].__doc__)[1]
    )


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_statement(name, data_dir)
    assert expected.num_rows > 0 or tables != "awkward_dir"
    assert expected.column_names == documented_columns(name)
    assert_same_table(discover_jobs()[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name", sorted(set(discover_jobs()) - {*sql.names(), "search_sketch_store"})
)
def test_job_without_reference_sql_accepts_empty_tables(spark, empty_dir, name):
    result = discover_jobs()[name](spark, empty_dir)
    assert (result.columns, result.count()) == (documented_columns(name), 0)
