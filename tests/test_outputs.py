"""Tests for the files and reports that jobs write, and for job behaviour on reruns."""

import json
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.datasets import START, random_vector_set, write_tables
from vecgroups.operators.resumable import ResumableSearch
from vecgroups.operators.vectors import whole
from vecgroups.plans import analysis, loading, sketching, store
from vecgroups.sources.parts import PartStore, VersionedTable

# Synthetic input with one deliberately malformed line.
LINES = ["a,1;1", "b,2;2", "c,0;30", "d,3;3", "a,5;5", "e,1;x"]
LOADERS = (loading.load_vector_csv, loading.load_vector_lines)


@pytest.fixture
def vector_file(tmp_path):
    path = tmp_path / "3.csv"
    path.write_text("\n".join(LINES))
    return str(path)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


def report(output_dir):
    return json.loads(max(Path(output_dir).glob("report-*.json")).read_text())


def read_output(output_dir, table_name):
    return pq.read_table(f"{output_dir}/{table_name}").to_pylist()


def test_line_loader_reports_rejected_and_superseded_lines(
    spark, vector_file, output_dir
):
    vectors = loading.load_vector_lines(spark, vector_file, output_dir).collect()
    assert min(vectors) == (3, "a", 5, [5, 5])
    assert len(read_output(output_dir, "vectors")) == 4
    assert report(output_dir) == {"n_vectors": 4, "n_superseded": 1, "n_rejected": 1}


def test_csv_loader_reads_files_and_reports_rejected_lines(
    spark, vector_file, output_dir
):
    assert loading.load_vector_csv(spark, vector_file, output_dir).count() == 5
    assert report(output_dir) == {"n_vectors": 5, "n_rejected": 1}


def test_csv_loader_accepts_any_number_of_extra_fields(spark, tmp_path):
    lines = ['"wide, ""one""",1;2' + ",x" * 70_000, '"' + "," * 70_000 + '",3']
    (tmp_path / "3.csv").write_text("\n".join(lines))
    data_dir = write_tables(
        tmp_path,
        vector_lines=[(3, line_no, line, START) for line_no, line in enumerate(lines)],
    )
    for path in (data_dir, f"{tmp_path}/3.csv"):
        loaded = sorted(loading.load_vector_csv(spark, path).collect())
        assert loaded == [(3, "," * 70_000, [3]), (3, 'wide, "one"', [1, 2])]


@pytest.mark.parametrize("load", LOADERS)
@pytest.mark.parametrize("other", ["tue/1.csv", "mon/001.csv", "set_id=1/a.csv"])
def test_rejects_files_with_conflicting_set_ids(spark, tmp_path, load, other):
    for relative_path in ("mon/1.csv", other):
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_text("a,1")
    with pytest.raises(ValueError, match="both be set 1"):
        load(spark, str(tmp_path))


def test_results_are_never_overwritten(spark, vector_file, output_dir):
    loading.quarantine_bad_lines(spark, vector_file, output_dir)
    with pytest.raises(FileExistsError):
        loading.quarantine_bad_lines(spark, vector_file, output_dir)
    assert [
        len(read_output(output_dir, name)) for name in ("vectors", "quarantine")
    ] == [5, 1]
    assert report(output_dir) == {"n_lines": 6, "n_accepted": 5, "n_rejected": 1}


def test_only_accepted_files_are_loaded(spark, awkward_dir, output_dir):
    loading.validate_vector_files(spark, awkward_dir, output_dir)
    assert Counter(row["set_id"] for row in read_output(output_dir, "vectors")) == {
        9: 8,
        23: 2,
    }


def test_invalid_increments_are_quarantined_once(spark, awkward_dir, output_dir):
    vectors = loading.vectors_from_increments(spark, awkward_dir, output_dir).collect()
    invalid_rows = read_output(output_dir, "invalid")
    input_ids = {
        row["increment_id"]
        for row in read_output(awkward_dir, "vector_increments.parquet")
    }
    assert len(invalid_rows) + sum(row.n_increments for row in vectors) == len(
        input_ids
    )
    assert {row["fault"] for row in invalid_rows} == {
        "incomplete",
        "no_length",
        "out_of_range",
    }


def test_export_round_trips_and_overwrites_previous_export(
    spark, awkward_dir, sample_dir, output_dir
):
    loading.export_vector_files(spark, sample_dir, output_dir)
    exported_keys = {
        row[:2]
        for row in loading.export_vector_files(spark, awkward_dir, output_dir).collect()
    }
    stored = [
        tuple(row.values())
        for row in read_output(awkward_dir, "stored_vectors.parquet")
    ]
    assert report(output_dir)["n_skipped"] == len(stored) - len(exported_keys) == 11

    for load, path in product(LOADERS, (output_dir, f"{output_dir}/files")):
        loaded = load(spark, path).select("set_id", "id", "vec").collect()
        assert_same_rows(loaded, [row for row in stored if row[:2] in exported_keys])


def test_runs_selected_analyses_and_rejects_unknown_names(
    spark, vector_file, output_dir
):
    rows = analysis.full_analysis_run(
        spark, vector_file, output_dir, analyses=["exact"]
    ).collect()
    assert rows == [(3, 4, 1, 4, None, None)]
    with pytest.raises(ValueError):
        analysis.full_analysis_run(spark, vector_file, analyses=["guess"])


def test_sketch_store_writes_dimensions_to_metadata(spark, awkward_dir, output_dir):
    sketching.build_sketch_store(spark, awkward_dir, output_dir, epsilon=0.5)
    metadata = json.loads(Path(output_dir, "sketches", "_sketch.json").read_text())
    assert (metadata["width"], len(metadata["hash_rows"])) == (6, 3)
    assert {row["bucket"] for row in read_output(output_dir, "sketches")} == set(
        range(6)
    )


def test_sketch_store_is_searchable_without_source_vectors(spark, tmp_path, empty_dir):
    rows = [(1, "a", [0, 2000]), (1, "b", [0, 0]), (1, "c", [0, 0]), (1, "d", [0, 0])]
    for name, data_dir, n_triples in (
        ("some", write_tables(tmp_path, stored_vectors=rows), 3),
        ("none", empty_dir, 0),
    ):
        sketching.build_sketch_store(spark, data_dir, f"{tmp_path}/{name}")
        actual_df = sketching.search_sketch_store(spark, f"{tmp_path}/{name}").select(
            "estimate", "cutoff"
        )
        assert actual_df.collect() == [(1_000_000, 211_250)] * n_triples


def test_screening_writes_confirmed_triples(spark, awkward_dir, output_dir):
    candidates = sketching.sketch_screen_then_verify(
        spark, awkward_dir, output_dir
    ).collect()
    assert (
        0
        < len(read_output(output_dir, "confirmed"))
        == sum(row.confirmed for row in candidates)
        < len(candidates)
    )


def test_upsert_is_idempotent(spark, awkward_dir, output_dir):
    first_run, second_run = (
        store.upsert_vector_store(spark, awkward_dir, output_dir).collect()
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    assert VersionedTable(spark, f"{output_dir}/ignored").read().count() == 3


def test_late_arriving_revision_does_not_undo_newer_delete(spark, tmp_path, output_dir):
    for revision in (
        (2, 1, "a", True, None, START, START),
        (1, 1, "a", False, [9], START, START),
    ):
        write_tables(
            tmp_path,
            stored_vectors=[(1, "a", [1]), (1, "b", [2])],
            vector_revisions=[revision],
        )
        assert store.upsert_vector_store(
            spark, str(tmp_path), output_dir
        ).collect() == [(1, "b", [2], None)]


def test_refreshed_triples_match_full_recompute(spark, awkward_dir, output_dir):
    store.refresh_low_triples(spark, awkward_dir, output_dir)
    revised_vectors = (
        whole(store.upsert_vector_store(spark, awkward_dir))
        .drop("revision_id")
        .collect()
    )
    merged_triples = VersionedTable(spark, f"{output_dir}/triples").read().collect()
    assert_same_rows(
        merged_triples, brute_force.low_variance_triples(revised_vectors, 410)
    )


def test_interrupted_search_resumes_within_large_set(spark, as_vectors, output_dir):
    rows = random_vector_set(1, 30, 3)
    expected = brute_force.low_variance_triples(rows, 410)
    search = ResumableSearch(spark, output_dir, 410)
    part_store = PartStore(spark, f"{output_dir}/triples")
    assert search.run(as_vectors(rows), max_units=1, block_size=6) == 2
    assert 0 < search.triples().count() < len(expected)
    (completed_part_dir,) = part_store.folders().values()
    search.triples().write.parquet(f"{part_store.path}/0000000001-unfinished")

    resumed = ResumableSearch(spark, output_dir, 410)
    assert resumed.run(as_vectors(rows[:5])) == 0
    assert_same_rows(resumed.triples().collect(), expected)
    assert part_store.folders()[0] == completed_part_dir

    files_before = set(Path(output_dir).rglob("*"))
    assert resumed.run(as_vectors(rows)) == 0
    assert set(Path(output_dir).rglob("*")) == files_before
    with pytest.raises(ValueError, match="tau"):
        ResumableSearch(spark, output_dir, 20).run(as_vectors(rows))
