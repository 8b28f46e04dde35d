"""Tests that jobs avoid redundant input scans. All rows, including the invalid ones, are synthetic."""

import json
from datetime import timedelta

import pytest

from tests.comparing import assert_same_rows
from tests.datasets import START, as_table, write_tables
from vecgroups.plans import inputs, loading
from vecgroups.sources import text_files
from vecgroups.sources.tables import read_table
from vecgroups.streaming import DailyTripleWatch

CATALOGUE = [(1, "feed", None, None, 3, START), (2, "feed", None, None, None, START)]
# An exact duplicate, a duplicate increment id with a different amount, and increments that sum to zero.
VALID_ROWS = [
    (1, 1, "a", 0, 5),
    (1, 1, "a", 0, 5),
    (2, 1, "a", 2, 1),
    (2, 1, "a", 2, 3),
]
VALID_ROWS += [(3, 1, "", 1, 4), (4, 1, "", 1, -4)]
REJECT_REASONS = {
    (5, 1, None, 0, 1): "incomplete",
    (6, 1, "a", None, None): "incomplete",
    (7, 1, "a", 3, 1): "out_of_range",
    (8, 1, "a", 3, 1): "out_of_range",
    (9, 2, "a", 0, 1): "no_length",
    (None, None, "a", 0, 1): "no_length",
}
INCREMENTS = [
    (*row, None, START) for row in [*VALID_ROWS, *REJECT_REASONS, *REJECT_REASONS]
]


def with_row_counter(df, accumulator):
    """Wrap ``df`` so that every evaluation adds the number of rows computed to ``accumulator``."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.fixture
def meter(spark):
    return spark.sparkContext.accumulator(0)


def test_feed_loader_scans_twice_and_quarantines_invalid_rows(
    spark, tmp_path, monkeypatch, meter
):
    def read_with_counter(session, data_dir, name):
        table = read_table(session, data_dir, name)
        return with_row_counter(table, meter) if name == "vector_increments" else table

    monkeypatch.setattr(inputs, "read_table", read_with_counter)
    input_dir = write_tables(
        tmp_path, vector_increments=INCREMENTS, vector_sets=CATALOGUE
    )
    vectors = loading.vectors_from_increments(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(vectors.collect(), [(1, "a", [5, 0, 4], 3), (1, "", [0, 0, 0], 2)])
    expected_invalid = [
        (set_id, increment_id, *cell, None, START, 3 if set_id == 1 else None, reason)
        for (increment_id, set_id, *cell), reason in REJECT_REASONS.items()
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/invalid").collect(), expected_invalid
    )
    assert meter.value == 2 * len(INCREMENTS)


@pytest.mark.parametrize(
    ("lines", "n_rejected"),
    [(["a,1;2", "", "a,3;4", "b,x"], 2), (["junk"], 1), ([], 0)],
)
def test_csv_loader_counts_and_parses_lines_in_one_scan(
    spark, tmp_path, monkeypatch, meter, lines, n_rejected
):
    original_read = text_files.read_numbered_text
    monkeypatch.setattr(
        text_files,
        "read_numbered_text",
        lambda *args: with_row_counter(original_read(*args), meter),
    )
    (tmp_path / "1.csv").write_text("".join(f"{line}\n" for line in lines))
    loading.load_vector_csv(spark, f"{tmp_path}/1.csv", f"{tmp_path}/out")
    (report,) = tmp_path.glob("out/report-*.json")
    assert json.loads(report.read_text()) == {
        "n_vectors": len(lines) - n_rejected,
        "n_rejected": n_rejected,
    }
    assert meter.value == len(lines)


@pytest.fixture
def as_frame(spark):
    return lambda name, rows: spark.createDataFrame(as_table(name, rows))


def test_daily_batch_scans_entries_once_without_rereading_cells(
    spark, as_frame, tmp_path, meter
):
    entries = with_row_counter(
        as_frame("listed_triples", [(8, 1, "a", "b", "c")]), meter
    )
    job = DailyTripleWatch(
        spark, str(tmp_path), as_frame("vector_sets", CATALOGUE), entries
    )
    original_append = job.cells.append
    cells_read = spark.sparkContext.accumulator(0)
    job.cells.append = lambda *args: with_row_counter(
        original_append(*args), cells_read
    )
    job.apply(as_frame("vector_increments", [(1, 1, "a", 0, 3, START, START)]), 1)
    assert job.current().collect() == [(8, START.date(), 1, 2.0)]
    assert (meter.value, cells_read.value) == (1, 0)


def test_daily_cells_store_batch_deltas_without_duplicate_or_invalid_rows(
    spark, as_frame, tmp_path
):
    entries = [
        (8, 1, "a", "b", ""),
        (9, 1, "a", None, "b"),
        (10, None, "a", "b", "c"),
        (11, 1, "x", "y", "z"),
    ]
    catalogue = as_frame("vector_sets", CATALOGUE)
    job = DailyTripleWatch(
        spark, str(tmp_path), catalogue, as_frame("listed_triples", entries)
    )
    next_day = START + timedelta(days=1)
    first = [
        (*row, START, START)
        for row in [(11, 1, "a", 0, 3), (12, 1, "a", 0, 3), (13, 1, "", 1, 4)] * 2
    ]
    duplicate_or_invalid = [*first, *((*row, START, START) for row in REJECT_REASONS)]
    last = [
        (14, 1, "", 1, -4, START, next_day),
        (15, 1, "b", 0, 3, START, next_day),
        (16, 1, "b", 2, 0, next_day, next_day),
    ]
    for batch_id, rows in enumerate([first, [], duplicate_or_invalid, last], start=1):
        job.apply(as_frame("vector_increments", rows), batch_id)
    assert_same_rows(
        job.current().collect(),
        [(8, START.date(), 5, 18.0), (8, next_day.date(), 1, 0.0)],
    )
    expected_cells = [
        ("a", 0, 6, 2),
        ("", 1, 4, 1),
        ("", 1, -4, 1),
        ("b", 0, 3, 1),
        ("b", 2, 0, 1),
    ]
    assert_same_rows(
        job.cells.log().select("id", "pos", "amount", "n_increments").collect(),
        expected_cells,
    )
