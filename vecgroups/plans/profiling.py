"""Jobs that profile the stored sets, to help size a search and choose its thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vecgroups import defaults
from vecgroups.operators import distribution, sampling
from vecgroups.operators.moments import group_sizes, mass_profile, moments
from vecgroups.operators.pairs import variance_terms
from vecgroups.operators.tiling import Tiling
from vecgroups.plans.inputs import stored_vectors
from vecgroups.sources.output import OutputWriter
from vecgroups.sources.tables import read_table


def vector_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored vector's length, exact sum and sum of squares, mean and variance.

    Returns ``set_id, id, n, total, sum_squares, mean, variance`` for every vector.
    """
    return moments(stored_vectors(spark, data_dir))


def set_mean_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored set's mean element sum, which scales the error margin of its sketches.

    Returns ``set_id, n_vectors, n_skipped, n_negative, mean_mass`` for every set. Invalid vectors are
    skipped; vectors with a negative element invalidate the error bounds.
    """
    return mass_profile(read_table(spark, data_dir, "stored_vectors"))


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate pairs and triples for each stored set and vector length.

    Returns ``set_id, n, n_vectors, n_pairs, n_triples`` for every set and length.
    """
    return group_sizes(stored_vectors(spark, data_dir))


def pair_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the pairwise terms needed to derive the variance of any sum of stored vectors.

    Writes ``pairs``.

    Returns ``set_id, id1, id2, n, dot, mean_product, cross_term`` for every pair; the cross term is ``2 dot
    / n``.
    """
    terms = variance_terms(Tiling(stored_vectors(spark, data_dir)))
    return OutputWriter(spark, "pair_terms", output_dir).write("pairs", terms)


def triple_variance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the variances of all triples of each stored set by powers of two.

    Returns ``set_id, bin, n_triples, min_variance, max_variance`` for every non-empty bin. Bin 0 holds
    variances below 1, and bin k those in [2^(k-1), 2^k).
    """
    return distribution.histogram(Tiling(stored_vectors(spark, data_dir)))


def threshold_for_share(
    spark: SparkSession, data_dir: str, *, per_milles: Sequence[int] = (1, 10, 500)
) -> DataFrame:
    """Compute the exact variance threshold at each requested quantile of a stored set's triples.

    Returns ``set_id, per_mille, tau, n_admitted`` for every quantile and every set that has a triple; with
    ties, a threshold can match more than the requested fraction.
    """
    return distribution.quantile_thresholds(
        Tiling(stored_vectors(spark, data_dir)), per_milles
    )


def approx_variance_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate percentiles of each stored set's triple variances from a sample of its triples.

    Returns ``set_id, pct, n_all, tau`` for every percentile and every set that has a triple. The rank of
    ``tau`` is off by at most ``rank_error`` times the total triple count ``n_all``.
    """
    return sampling.estimate_percentiles(
        Tiling(stored_vectors(spark, data_dir)), percents, rank_error
    )


def approx_threshold_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    taus: Sequence[int] = defaults.EXACT_TAUS,
    relative_error: float = 0.1,
    share_error: float = 0.0005,
) -> DataFrame:
    """Estimate from a sample how many triples each threshold would return for each stored set.

    Returns ``set_id, tau, n_all, n_estimated`` for every set that has a triple. The error is at most
    ``relative_error`` times the true count or ``share_error`` times ``n_all``, whichever is greater.
    """
    tiling = Tiling(stored_vectors(spark, data_dir))
    return sampling.estimate_counts(tiling, taus, relative_error, share_error)
