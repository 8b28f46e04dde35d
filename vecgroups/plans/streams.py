"""Backfill jobs that replay a landing table through a streaming job and return its result.

Each leaves the streaming job's tables and checkpoint in its output directory, so the same job can
resume with files that arrive in that directory's ``inbox``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vecgroups import defaults, streaming
from vecgroups.sources.output import OutputWriter
from vecgroups.sources.tables import read_table
from vecgroups.streaming.replay import replay


def stream_load_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest vector for each id as the lines of vector files arrive.

    Returns ``set_id, id, line_no, vec, n_versions`` for every id, from its highest-numbered well-formed line.
    """
    job = streaming.LineLoader(
        spark, OutputWriter(spark, "stream_load_lines", output_dir).folder
    )
    return replay(read_table(spark, data_dir, "vector_lines"), job)


def stream_low_triples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tau: float = defaults.LOW_TAU,
) -> DataFrame:
    """Emit each triple with a variance of at most ``tau`` as soon as its last member arrives.

    Returns ``set_id, id1, id2, id3, variance`` for every emitted triple.
    """
    job = streaming.TripleReporter(
        spark, OutputWriter(spark, "stream_low_triples", output_dir).folder, tau
    )
    return replay(read_table(spark, data_dir, "stored_vectors"), job)


def stream_revised_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    taus: Sequence[int] = defaults.EXACT_TAUS,
) -> DataFrame:
    """Maintain each stored set's triple count per threshold as its vectors are revised.

    Returns ``set_id, tau, n_triples`` for every threshold and every stored or revised set.
    """
    job = streaming.CountTracker(
        spark, OutputWriter(spark, "stream_revised_counts", output_dir).folder, taus
    )
    job.start_from(read_table(spark, data_dir, "stored_vectors"))
    return replay(read_table(spark, data_dir, "vector_revisions"), job)


def stream_sketch_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epsilon: float = defaults.EPSILON,
) -> DataFrame:
    """Maintain a count-min sketch of every feed vector directly from its increments.

    Returns ``set_id, id, hash_row, bucket, counter`` for every non-zero counter.
    """
    job_dir = OutputWriter(spark, "stream_sketch_counters", output_dir).folder
    job = streaming.SketchTracker(
        spark, job_dir, read_table(spark, data_dir, "vector_sets"), epsilon
    )
    return replay(read_table(spark, data_dir, "vector_increments"), job)


def stream_vector_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the exact mean and variance of every feed vector as its increments arrive.

    Returns ``set_id, id, n, total, mean, variance`` for every id with a valid increment.
    """
    job_dir = OutputWriter(spark, "stream_vector_moments", output_dir).folder
    job = streaming.MomentTracker(
        spark, job_dir, read_table(spark, data_dir, "vector_sets")
    )
    return replay(read_table(spark, data_dir, "vector_increments"), job)


def stream_daily_triple_variance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each listed triple of feed vectors by the variance of its members' summed daily increments.

    Returns ``entry_id, event_day, n_increments, variance`` for every entry and day with an increment that
    was received within 24 hours.
    """
    job = streaming.DailyTripleWatch(
        spark,
        OutputWriter(spark, "stream_daily_triple_variance", output_dir).folder,
        read_table(spark, data_dir, "vector_sets"),
        read_table(spark, data_dir, "listed_triples"),
    )
    return replay(read_table(spark, data_dir, "vector_increments"), job)
