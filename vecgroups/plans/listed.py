"""Jobs that evaluate user-listed triples, either exactly or from sketches."""

from pyspark.sql import DataFrame, SparkSession

from vecgroups import defaults
from vecgroups.functions.countmin import ROW_HASH_PARAMS, CountMin
from vecgroups.operators import sketches, summaries
from vecgroups.operators.contributions import member_contributions
from vecgroups.operators.listed import evaluate_entries
from vecgroups.operators.search import HIGH, LOW, Search
from vecgroups.plans.inputs import stored_vectors
from vecgroups.sources.output import OutputWriter
from vecgroups.sources.tables import read_table, ensure_min_partitions

# Number of counters in a count-min sketch with the default epsilon.
SKETCH_SIZE = len(ROW_HASH_PARAMS) * CountMin(defaults.EPSILON).width


def listed_triple_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of each listed triple's sum, or report why the entry is invalid.

    Returns ``entry_id, status, mean, variance`` for every entry. The status is the first match among
    incomplete, repeated, unknown, broken, uneven and ok; only ok entries have a mean and variance.
    """
    entries = read_table(spark, data_dir, "listed_triples")
    return evaluate_entries(entries, read_table(spark, data_dir, "stored_vectors"))


def listed_triple_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each listed triple's variance by member, to show which one to replace.

    Returns ``entry_id, id, contribution, variance`` for each member of every valid entry. The
    contributions sum to the variance, and a negative one offsets the others.
    """
    return member_contributions(
        read_table(spark, data_dir, "listed_triples"), stored_vectors(spark, data_dir)
    )


def merge_listed_sketches(
    spark: SparkSession, data_dir: str, *, epsilon: float = defaults.EPSILON
) -> DataFrame:
    """Merge the count-min sketches of each listed triple's members into one.

    Returns ``entry_id, hash_row, counters`` for each sketch row of every valid entry.
    """
    entries = read_table(spark, data_dir, "listed_triples")
    return sketches.merge_member_sketches(
        entries, stored_vectors(spark, data_dir), CountMin(epsilon)
    )


def listed_triple_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    low_tau: float = defaults.SKETCH_LOW_TAU,
    high_tau: float = defaults.HIGH_TAU,
    epsilon: float = defaults.EPSILON,
) -> DataFrame:
    """Compute each listed triple's variance estimate and margin, and flag the sketch searches it matches.

    Returns ``entry_id, estimate, margin, is_low, is_high`` for every valid entry.
    """
    vectors = stored_vectors(spark, data_dir)
    sketch = CountMin(epsilon)
    estimates = sketches.listed_estimates(
        read_table(spark, data_dir, "listed_triples"), vectors, sketch
    )
    searches = {
        "is_low": Search(low_tau, LOW, sketch),
        "is_high": Search(high_tau, HIGH, sketch),
    }
    return sketches.with_search_matches(estimates, vectors, searches).select(
        "entry_id", "estimate", "margin", *searches
    )


def compact_variance_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """Estimate each listed triple's variance from signed sketches of at most ``size`` values.

    Unlike count-min sketches, their error bound is relative to the variance and also holds for
    negative elements. Writes ``summaries`` and computes the estimates from that table alone.

    Returns ``entry_id, n, estimate`` for every valid entry.
    """
    output = OutputWriter(spark, "compact_variance_estimates", output_dir)
    vectors = ensure_min_partitions(stored_vectors(spark, data_dir))
    signed_sketches = output.write(
        "summaries", summaries.compute_signed_sketches(vectors, size)
    )
    return summaries.estimate_entry_variances(
        read_table(spark, data_dir, "listed_triples"), signed_sketches
    )
