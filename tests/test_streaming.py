"""Tests for streaming jobs across micro-batches, restarts and failures."""

from collections import Counter
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.datasets import START, as_table, random_vector_set
from vecgroups import streaming
from vecgroups.operators.parsing import latest_vectors
from vecgroups.sources.tables import SCHEMAS, read_table
from vecgroups.streaming.replay import replay

HOUR = timedelta(hours=1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new input file, runs a job on pending files and collects its output."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def write_and_process(job, table, rows):
        pq.write_table(as_table(table, rows), input_dir / f"{next(file_ids)}.parquet")
        job.catch_up(spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir)))
        return sorted(map(tuple, job.current().collect()))

    return write_and_process


@pytest.fixture
def catalogue(spark):
    return spark.createDataFrame(
        as_table("vector_sets", [(1, "feed", None, None, 2, START)])
    )


def make_increment(increment_id, vec_id, pos, amount, event_time=START, delay=HOUR):
    return (
        increment_id,
        1,
        vec_id,
        pos,
        amount,
        event_time,
        (event_time or START) + delay,
    )


def test_late_line_with_lower_number_does_not_overwrite_latest(
    spark, tmp_path, deliver
):
    job = streaming.LineLoader(spark, str(tmp_path))
    assert deliver(job, "vector_lines", [(1, 5, "a,5", START)]) == [(1, "a", 5, [5], 1)]
    late_rows = [(1, 2, "a,2", START), (1, 9, "a,x", START)]
    assert deliver(job, "vector_lines", late_rows) == [(1, "a", 5, [5], 2)]
    assert job.quarantine.read().collect() == [(1, 9, "bad_token", 0, "a,x")]


def test_triple_is_emitted_when_its_last_vector_arrives(spark, tmp_path, deliver):
    rows = random_vector_set(1, 12, 3) + random_vector_set(2, 3, 1)
    ingested = []
    for batch in (rows[0::3], rows[1::3], rows[2::3]):
        ingested += batch
        job = streaming.TripleReporter(spark, str(tmp_path))
        assert_same_rows(
            deliver(job, "stored_vectors", batch),
            brute_force.low_variance_triples(ingested, 410),
        )


def test_stale_revision_does_not_restore_deleted_vector(
    spark, as_vectors, tmp_path, deliver
):
    def apply_revision(revision_id, vec_id, vec, hours):
        job = streaming.CountTracker(spark, str(tmp_path), taus=[0])
        job.start_from(as_vectors([(1, vec_id, [1, 1]) for vec_id in "abcd"]))
        revision = (
            revision_id,
            1,
            vec_id,
            vec is None,
            vec,
            START + hours * HOUR,
            START,
        )
        ((_, _, n_triples),) = deliver(job, "vector_revisions", [revision])
        return n_triples

    assert apply_revision(1, "d", None, hours=5) == 1
    assert apply_revision(2, "d", [2, 2], hours=4) == 1
    assert apply_revision(3, "d", [3, 3], hours=5) == 4
    assert apply_revision(1, "d", None, hours=5) == 4


def test_batch_failing_after_write_is_applied_exactly_once(
    spark, tmp_path, deliver, catalogue
):
    class FailingMomentTracker(streaming.MomentTracker):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("stopped before Spark could note the batch as done")

    job = streaming.MomentTracker(spark, str(tmp_path), catalogue)
    assert deliver(job, "vector_increments", [make_increment(1, "a", 0, 4)]) == [
        (1, "a", 2, 4, 2.0, 4.0)
    ]
    with pytest.raises(StreamingQueryException):
        deliver(
            FailingMomentTracker(spark, str(tmp_path), catalogue),
            "vector_increments",
            [make_increment(2, "a", 0, 2)],
        )
    duplicates = [make_increment(1, "a", 0, 4), make_increment(2, "a", 0, 2)]
    assert deliver(job, "vector_increments", duplicates) == [(1, "a", 2, 6, 3.0, 9.0)]


@pytest.mark.parametrize("failing_batch", [2, 3])
def test_interrupted_replay_resumes_from_checkpoint(
    spark, tmp_path, awkward_dir, failing_batch
):
    class FailingLineLoader(streaming.LineLoader):
        def apply(self, batch, batch_id):
            if batch_id == failing_batch:
                raise RuntimeError("stopped before the batch was saved")
            super().apply(batch, batch_id)

    lines = read_table(spark, awkward_dir, "vector_lines")
    with pytest.raises(StreamingQueryException):
        replay(lines, FailingLineLoader(spark, str(tmp_path)))
    resumed = replay(lines, streaming.LineLoader(spark, str(tmp_path)))
    assert_same_rows(resumed.collect(), latest_vectors(lines).collect())


def test_batch_writes_complete_rows_for_updated_keys_only(
    spark, tmp_path, deliver, catalogue
):
    entries = spark.createDataFrame(
        as_table("listed_triples", [(8, 1, "a", "x", "y"), (9, 1, "b", "x", "y")])
    )
    tracker = streaming.MomentTracker(spark, f"{tmp_path}/tracker", catalogue)
    watch = streaming.DailyTripleWatch(spark, f"{tmp_path}/watch", catalogue, entries)
    for batch in (
        [make_increment(1, "a", 0, 4), make_increment(2, "b", 0, 1)],
        [make_increment(3, "a", 0, 2)],
    ):
        for job in (tracker, watch):
            deliver(job, "vector_increments", batch)

    def read_second_change(table, *columns):
        (change_dir,) = tmp_path.glob(f"{table}/changes/*2-*")
        return [
            tuple(row.values())
            for row in pq.read_table(change_dir, columns=list(columns)).to_pylist()
        ]

    assert read_second_change("tracker/moments", *tracker.current().columns) == [
        (1, "a", 2, 6, 3.0, 9.0)
    ]
    assert read_second_change("watch/days", *watch.current().columns) == [
        (8, START.date(), 2, 9.0)
    ]


def test_counters_summing_to_zero_across_batches_are_dropped(
    spark, tmp_path, deliver, catalogue
):
    job = streaming.SketchTracker(spark, str(tmp_path), catalogue)
    assert [
        row[-1]
        for row in deliver(job, "vector_increments", [make_increment(1, "a", 1, 7)] * 2)
    ] == [7, 7, 7]
    assert deliver(job, "vector_increments", [make_increment(2, "a", 1, -7)]) == []


def test_tracked_sketch_search_includes_zeroed_vectors(
    spark, tmp_path, deliver, catalogue
):
    job = streaming.SketchTracker(spark, str(tmp_path), catalogue)
    deliver(
        job,
        "vector_increments",
        [
            make_increment(1, "a", 1, 7),
            make_increment(2, "b", 0, 30),
            make_increment(3, "c", 1, 10),
        ],
    )
    deliver(job, "vector_increments", [make_increment(4, "a", 1, -7)])
    assert job.store().find_triples(92, "high").collect() == [
        (1, "a", "b", "c", 100.0, 100.0)
    ]
    assert job.store().count_triples(
        {"n_low": (91, "low"), "n_high": (92, "high")}
    ).collect() == [(1, 0, 1)]


def test_daily_watch_quarantines_late_increments(spark, tmp_path, deliver, catalogue):
    entries = spark.createDataFrame(
        as_table("listed_triples", [(8, 1, "c", "a", "b"), (9, 1, "a", "a", "b")])
    )
    job = streaming.DailyTripleWatch(spark, str(tmp_path), catalogue, entries)
    first = [
        make_increment(1, "a", 0, 4, delay=24 * HOUR),
        make_increment(2, "b", 0, 9, delay=25 * HOUR),
    ]
    assert deliver(job, "vector_increments", first) == [(8, START.date(), 1, 4.0)]
    second = [
        make_increment(3, "b", 0, 2),
        make_increment(4, "c", 2, 1),
        make_increment(5, "c", 1, 1, event_time=None),
    ]
    assert deliver(job, "vector_increments", first + second) == [
        (8, START.date(), 2, 9.0)
    ]
    reject_counts = Counter(row.fault for row in job.set_aside.read().collect())
    assert reject_counts == {"late": 1, "out_of_range": 1, "no_event_time": 1}
