"""Jobs that build count-min sketches, search with them, and measure their accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from vecgroups import defaults
from vecgroups.functions.countmin import AFFINE, HASH_FAMILIES, CountMin
from vecgroups.operators import sketch_quality, sketches
from vecgroups.operators.counting import count_by_search, count_triples
from vecgroups.operators.increments import (
    SHARD_KEYS,
    VECTOR_KEYS,
    deduplicate_valid_increments,
)
from vecgroups.operators.pairs import estimate_dot_products
from vecgroups.operators.search import (
    HIGH,
    LOW,
    NO_MARGIN,
    OWN_MASS,
    Search,
    find_by_sketch,
    find_triples,
)
from vecgroups.operators.sketch_store import SketchStore
from vecgroups.operators.skew import repartition_by_row_count
from vecgroups.operators.tiling import Tiling
from vecgroups.operators.vectors import filter_non_negative
from vecgroups.plans.inputs import (
    read_validated_increments,
    stored_vectors,
    load_search_vectors,
)
from vecgroups.sources.output import OutputWriter
from vecgroups.sources.tables import read_table, ensure_min_partitions


def sketch_low_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tau: float = defaults.SKETCH_LOW_TAU,
    epsilons: Sequence[float] = defaults.LOW_EPSILONS,
    family: str = AFFINE,
) -> DataFrame:
    """Count each file's triples with an estimate of at most ``tau`` plus margin, for each epsilon.

    Returns ``set_id, width, epsilon, n_triples`` for every file and epsilon, including zero counts.
    """
    vectors, sets = load_search_vectors(spark, data_dir)
    searches = [Search(tau, LOW, CountMin(epsilon, family)) for epsilon in epsilons]
    return count_by_search(Tiling(vectors, weigh=True), searches, sets).drop("tau")


def sketch_high_triples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tau: float = defaults.HIGH_TAU,
    epsilon: float = defaults.EPSILON,
    family: str = AFFINE,
) -> DataFrame:
    """List each file's triples with an estimate of at least ``tau`` plus margin.

    Writes ``triples`` and reports the row count.

    Returns ``set_id, id1, id2, id3, estimate, cutoff`` for each match; the cutoff is ``tau`` plus margin.
    """
    output = OutputWriter(spark, "sketch_high_triples", output_dir)
    vectors, _ = load_search_vectors(spark, data_dir)
    matches = find_by_sketch(
        Tiling(vectors, weigh=True), Search(tau, HIGH, CountMin(epsilon, family))
    )
    triples = output.write("triples", matches, n_triples=count("*"))
    output.report()
    return triples


def sketch_high_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    taus: Sequence[int] = (defaults.HIGH_TAU, defaults.VERY_HIGH_TAU),
    epsilons: Sequence[float] = defaults.SWEEP_EPSILONS,
    family: str = AFFINE,
) -> DataFrame:
    """Count each file's triples with high estimated variance for every threshold and epsilon, in one pass.

    Returns ``set_id, width, tau, epsilon, n_triples`` for every combination, including zero counts.
    """
    vectors, sets = load_search_vectors(spark, data_dir)
    searches = [
        Search(tau, HIGH, CountMin(epsilon, family))
        for epsilon in epsilons
        for tau in taus
    ]
    counts = count_by_search(Tiling(vectors, weigh=True), searches, sets)
    return counts.select("set_id", "width", "tau", "epsilon", "n_triples")


def sketch_own_mass_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    low_tau: float = defaults.SKETCH_LOW_TAU,
    high_tau: float = defaults.HIGH_TAU,
    epsilon: float = defaults.EPSILON,
) -> DataFrame:
    """Count each stored set's matching triples, using a margin based on each triple's own element sum.

    Useful for sets whose vectors differ widely in magnitude. Vectors with negative elements are excluded.

    Returns ``set_id, n_low, n_high`` for every stored set.
    """
    sketch = CountMin(epsilon)
    searches = {
        "n_low": Search(low_tau, LOW, sketch, OWN_MASS),
        "n_high": Search(high_tau, HIGH, sketch, OWN_MASS),
    }
    tiling = Tiling(filter_non_negative(stored_vectors(spark, data_dir)))
    return count_triples(
        tiling, searches, read_table(spark, data_dir, "stored_vectors")
    )


def sketch_screen_then_verify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tau: float = defaults.VERY_HIGH_TAU,
    epsilon: float = defaults.EPSILON,
) -> DataFrame:
    """List the stored triples with an estimate of at least ``tau``, and verify each by its exact variance.

    Only non-negative vectors are included: their variances are never underestimated, so the prefilter
    has no false negatives. Writes the ``confirmed`` triples and all ``candidates``.

    Returns ``set_id, id1, id2, id3, estimate, variance, confirmed`` for every candidate.
    """
    output = OutputWriter(spark, "sketch_screen_then_verify", output_dir)
    prefiltered = find_triples(
        Tiling(filter_non_negative(stored_vectors(spark, data_dir))),
        Search(tau, HIGH, CountMin(epsilon), NO_MARGIN),
        {"confirmed": Search(tau, HIGH)},
    )
    candidates = output.write("candidates", prefiltered.drop("cutoff"))
    output.write("confirmed", candidates.filter("confirmed").drop("confirmed"))
    return candidates


def build_sketch_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epsilon: float = defaults.EPSILON,
    family: str = AFFINE,
) -> DataFrame:
    """Build a count-min sketch of every stored vector, with one row per non-zero counter.

    Writes ``sketches``, with the width and hash parameters in ``_sketch.json`` inside it.

    Returns ``set_id, id, hash_row, bucket, counter`` for those counters.
    """
    path = OutputWriter(spark, "build_sketch_store", output_dir).path("sketches")
    store = SketchStore.build(
        ensure_min_partitions(stored_vectors(spark, data_dir)),
        CountMin(epsilon, family),
        path,
    )
    return store.counters.filter("counter != 0").drop("n")


def search_sketch_store(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    *,
    tau: float = defaults.HIGH_TAU,
    side: str = HIGH,
) -> DataFrame:
    """Search for triples using only the saved sketches.

    ``store_dir`` is the output directory of ``build_sketch_store``. Writes ``triples``.

    Returns ``set_id, id1, id2, id3, estimate, cutoff`` for every matching triple.
    """
    triples = SketchStore.open(spark, f"{store_dir}/sketches").find_triples(tau, side)
    return OutputWriter(spark, "search_sketch_store", output_dir).write(
        "triples", triples
    )


def increment_sketch_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    low_tau: float = defaults.SKETCH_LOW_TAU,
    high_tau: float = defaults.HIGH_TAU,
    epsilon: float = defaults.EPSILON,
    family: str = AFFINE,
) -> DataFrame:
    """Count each feed's triples that match the low-variance and the high-variance sketch search.

    Increments are aggregated directly into counters without materialising vectors, so any vector length works.

    Returns ``set_id, n_low, n_high`` for every feed with a valid increment.
    """
    sketch = CountMin(epsilon, family)
    increments = read_validated_increments(spark, data_dir)
    partials = sketches.counters_from_cells(
        deduplicate_valid_increments(increments), [*SHARD_KEYS, "n"], sketch
    )
    counters = sketches.merge_counters(
        repartition_by_row_count(partials, VECTOR_KEYS, increments.count()),
        [*VECTOR_KEYS, "n"],
    )
    return SketchStore(counters, sketch).count_triples(
        {"n_low": (low_tau, LOW), "n_high": (high_tau, HIGH)}
    )


def sketch_vector_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    epsilons: Sequence[float] = defaults.SWEEP_EPSILONS,
) -> DataFrame:
    """Estimate each stored vector's variance for each epsilon, alongside the exact variance.

    Returns ``set_id, id, width, epsilon, self_product, estimate, variance`` for every vector and epsilon;
    the self product is the minimum sum of squared counters over the sketch rows.
    """
    estimates = sketches.variance_estimates(
        stored_vectors(spark, data_dir),
        ["set_id", "id"],
        [CountMin(epsilon) for epsilon in epsilons],
    )
    return estimates.select(
        "set_id", "id", "width", "epsilon", "self_product", "estimate", "variance"
    )


def sketch_pair_products(
    spark: SparkSession, data_dir: str, *, epsilon: float = defaults.EPSILON
) -> DataFrame:
    """Estimate the dot product of every pair of non-negative stored vectors, and check its error.

    Returns ``set_id, id1, id2, dot_estimate, dot, within_bound`` for every pair; the bound is ``epsilon``
    times the product of the two element sums.
    """
    return estimate_dot_products(
        Tiling(filter_non_negative(stored_vectors(spark, data_dir))), CountMin(epsilon)
    )


def hash_family_errors(
    spark: SparkSession, data_dir: str, *, epsilon: float = defaults.EPSILON
) -> DataFrame:
    """Measure the variance estimation error for each stored set and hash family.

    Returns ``set_id, family, n_triples, mean_error, max_error`` for every set that has a triple.
    """
    family_sketches = [CountMin(epsilon, family) for family in HASH_FAMILIES]
    errors = sketch_quality.estimate_errors(
        Tiling(stored_vectors(spark, data_dir)), family_sketches
    )
    return errors.drop("epsilon")


def sketch_precision_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    low_taus: Sequence[int] = (defaults.SKETCH_LOW_TAU,),
    high_taus: Sequence[int] = (defaults.HIGH_TAU, defaults.VERY_HIGH_TAU),
    epsilons: Sequence[float] = defaults.SWEEP_EPSILONS,
) -> DataFrame:
    """Compute precision and recall of the sketch searches against exact results, pooled over all stored sets.

    Returns ``tau, width, epsilon, n_true, n_reported, n_both, precision_rate, recall_rate`` for every
    threshold and epsilon; a rate is null if its denominator is 0.
    """
    thresholds = [(tau, LOW) for tau in low_taus] + [(tau, HIGH) for tau in high_taus]
    searches = [
        Search(tau, side, CountMin(epsilon))
        for tau, side in thresholds
        for epsilon in epsilons
    ]
    tiling = Tiling(stored_vectors(spark, data_dir), weigh=True)
    return sketch_quality.with_precision_recall(
        sketch_quality.compute_agreement(tiling, searches, pooled=True)
    )


def sketch_misjudged_triples(
    spark: SparkSession,
    data_dir: str,
    *,
    tau: float = defaults.HIGH_TAU,
    side: str = HIGH,
    epsilon: float = defaults.EPSILON,
    family: str = AFFINE,
) -> DataFrame:
    """List a sketch search's false negatives and false positives, to diagnose low precision or recall.

    Returns ``set_id, id1, id2, id3, error, estimate, cutoff, variance`` for each misclassified stored
    triple; the error is missed or false_alarm.
    """
    tiling = Tiling(stored_vectors(spark, data_dir), weigh=True)
    return sketch_quality.misclassified_triples(
        tiling, Search(tau, side, CountMin(epsilon, family))
    )


def choose_sketch_epsilon(
    spark: SparkSession,
    data_dir: str,
    *,
    tau: float = defaults.HIGH_TAU,
    epsilons: Sequence[float] = defaults.SWEEP_EPSILONS,
    percent: int = 90,
) -> DataFrame:
    """Select each stored set's smallest sketch that reaches ``percent`` precision and recall in a high-variance search.

    Returns ``set_id, n_true, epsilon, n_reported`` for every set with a triple whose variance is at least
    ``tau``; the last two are null if no epsilon meets the target.
    """
    searches = [Search(tau, HIGH, CountMin(epsilon)) for epsilon in epsilons]
    agreement = sketch_quality.compute_agreement(
        Tiling(stored_vectors(spark, data_dir), weigh=True), searches
    )
    return sketch_quality.coarsest_acceptable_sketch(agreement, ["set_id"], percent)
