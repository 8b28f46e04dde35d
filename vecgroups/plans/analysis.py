"""Jobs that run exact and sketch searches side by side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from vecgroups import defaults
from vecgroups.functions.countmin import CountMin
from vecgroups.operators.counting import count_triples
from vecgroups.operators.parsing import (
    count_rejected,
    latest_vectors,
    line_count_aggregates,
)
from vecgroups.operators.requests import process_requests
from vecgroups.operators.search import HIGH, LOW, Search
from vecgroups.operators.tiling import Tiling
from vecgroups.plans.inputs import stored_vectors
from vecgroups.sources.output import OutputWriter
from vecgroups.sources.tables import read_table
from vecgroups.sources.text_files import read_lines
from vecgroups.sources.workspace import checkpoint_with_metrics

# Maps each analysis to its report columns and the searches that populate them.
ANALYSES = {
    "exact": {
        "exact_20": Search(defaults.LOWEST_TAU),
        "exact_410": Search(defaults.LOW_TAU),
    },
    "sketch_low": {
        "sketch_low": Search(defaults.SKETCH_LOW_TAU, LOW, CountMin(defaults.EPSILON))
    },
    "sketch_high": {
        "sketch_high": Search(defaults.HIGH_TAU, HIGH, CountMin(defaults.EPSILON))
    },
}


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    analyses: Sequence[str] = tuple(ANALYSES),
) -> DataFrame:
    """Load vector files and count each file's matching triples for the exact and both sketch searches.

    All ``analyses`` share a single pass over the triples; columns for unselected analyses are null.
    Writes the ``report`` table and logs the number of rejected and superseded lines.

    Returns ``set_id, n_vectors, exact_20, exact_410, sketch_low, sketch_high`` for every file.
    """
    if not analyses or not set(analyses) <= set(ANALYSES):
        raise ValueError(f"analyses must be some of {list(ANALYSES)}, not {analyses!r}")
    writer = OutputWriter(spark, "full_analysis_run", output_dir)
    lines = read_lines(spark, data_dir)
    vectors, line_counts = checkpoint_with_metrics(
        latest_vectors(lines), **line_count_aggregates()
    )
    tiling = Tiling(vectors, weigh=True)
    selected_searches = {
        column: search for name in analyses for column, search in ANALYSES[name].items()
    }
    set_sizes = tiling.groups.groupBy("set_id").agg(
        F.sum("n_vectors").alias("n_vectors")
    )
    count_cols = (
        (
            column
            if column in selected_searches
            else lit(None).cast("bigint").alias(column)
        )
        for columns in ANALYSES.values()
        for column in columns
    )
    counts = (
        count_triples(tiling, selected_searches, lines)
        .join(set_sizes, "set_id", "left")
        .select("set_id", coalesce("n_vectors", lit(0)).alias("n_vectors"), *count_cols)
    )
    report = writer.write("report", counts)
    writer.report(**line_counts, n_rejected=count_rejected(lines, line_counts))
    return report


def run_search_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run queued search requests against stored sets and count the matching triples for each.

    Requests with invalid parameters are flagged and do not fail the job. Writes ``results``.

    Returns ``request_id, valid, n_triples`` for every request; the count is null for an invalid request and 0
    for an unknown set.
    """
    requests = read_table(spark, data_dir, "search_requests")
    results = process_requests(requests, stored_vectors(spark, data_dir))
    return OutputWriter(spark, "run_search_requests", output_dir).write(
        "results", results
    )
