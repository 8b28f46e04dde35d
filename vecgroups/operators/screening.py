"""A classifier that predicts, from pair features alone, whether a pair belongs to a low-variance triple."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    exp,
    expm1,
    floor,
    lit,
    log1p,
    pmod,
    rint,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.exact import divide_to_float
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.weights import pair_scaled_variances
from vecgroups.operators.moments import moments
from vecgroups.operators.pairs import BATCH_PAIRS, PAIR_COLUMNS, pair_batches
from vecgroups.operators.search import Search, iter_matching_triples
from vecgroups.operators.skew import broadcast_if_small
from vecgroups.operators.tiling import Tiling
from vecgroups.sources.workspace import settle

FEATURES = ("log_pair_variance", "log_reachable", "log_expected", "log_group_size")
HELD_OUT_ONE_IN = 5

# Each group is summarised as a log-scale histogram of its vectors' standard deviations.
DEVIATION_STEPS = 8
FEATURE_STEPS = 8
SCORE_STEPS = 100_000


def build_labelled_pairs(tiling: Tiling, tau: float, seed: int = 0) -> DataFrame:
    """Return every pair with its ``FEATURES``, ``completes`` label and ``held_out`` flag.

    Pairs in single-tile groups are labelled within the tile. Only pairs in split groups, where
    the third vector may be in another tile, need a shuffle join to get their labels.
    """
    pair_keys = [*tiling.keys, *PAIR_COLUMNS]
    summaries = settle(_group_summaries(tiling))
    split_groups = broadcast_if_small(
        tiling.groups.filter("blocks > 1").select(tiling.group)
    )
    split_tiling = tiling.restricted_to(split_groups)
    split_pairs = (
        _compute_pair_features(split_tiling, summaries, tau)
        .drop("completes")
        .join(
            completing_pairs(split_tiling, tau).withColumn("completes", lit(True)),
            pair_keys,
            "left",
        )
        .fillna({"completes": False})
    )
    pairs = _compute_pair_features(
        tiling.without(split_groups), summaries, tau
    ).unionByName(split_pairs)
    return pairs.withColumn(
        "held_out", pmod(xxhash64(lit(seed), *pair_keys), lit(HELD_OUT_ONE_IN)) == 0
    )


def completing_pairs(tiling: Tiling, tau: float) -> DataFrame:
    """Return the distinct pairs that belong to a triple with a variance of at most ``tau``."""

    def kernel(tile: Tile) -> Iterator[Columns]:
        pairs = np.argwhere(_completion_mask(tile, tau))
        for batch in np.array_split(pairs, len(pairs) // BATCH_PAIRS + 1):
            yield tile.named(batch.T)

    return tiling.map(kernel, tiling.id_fields(*PAIR_COLUMNS)).drop("n").distinct()


def train_classifier(pairs: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to all labelled pairs that are not held out.

    Features are finely binned, and pairs with the same bins and label become one weighted example,
    so the optimiser iterates over a small table rather than over all pairs.
    """
    binned_features = (
        (rint(col(name) * FEATURE_STEPS) / FEATURE_STEPS).alias(name)
        for name in FEATURES
    )
    grouped = pairs.filter("NOT held_out").groupBy(
        col("completes").cast("double").alias("label"), *binned_features
    )
    examples = settle(grouped.count()).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    return LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-5, tol=1e-4
    ).fit(examples)


def score(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability of ``completes`` as an expression over the ``FEATURES`` columns."""
    terms = (
        weight * col(name)
        for name, weight in zip(FEATURES, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def area_under_roc(pairs: DataFrame, score: Column) -> float | None:
    """Compute the ROC AUC for the ``completes`` label, counting ties as half. Return None if a class is missing.

    Scores lie between 0 and 1 and are bucketed into ``SCORE_STEPS`` bins, which are narrowest near 0.
    """
    bin_counts = pairs.groupBy(
        floor(F.pow(score, 0.25) * SCORE_STEPS).alias("step")
    ).agg(
        count_if("completes").cast("double").alias("yes"),
        count_if(~col("completes")).cast("double").alias("no"),
    )
    ranked = bin_counts.withColumn(
        "beaten", F.sum("no").over(Window.orderBy("step")) - col("no") / 2
    )
    return ranked.selectExpr(
        "try_divide(sum(yes * beaten), sum(yes) * sum(no))"
    ).first()[0]


def _group_summaries(tiling: Tiling) -> DataFrame:
    """Build a histogram of each group's vector standard deviations, in the ``deviations`` column."""
    bin_idx = rint(log1p(sqrt("variance")) * DEVIATION_STEPS)
    return (
        moments(tiling.vectors, [*tiling.keys, "id"])
        .groupBy(*tiling.group, expm1(bin_idx / DEVIATION_STEPS).alias("deviation"))
        .count()
        .groupBy(tiling.group)
        .agg(sort_array(collect_list(struct("deviation", "count"))).alias("deviations"))
    )


def _compute_pair_features(
    tiling: Tiling, summaries: DataFrame, tau: float
) -> DataFrame:
    """Compute each pair's ``FEATURES`` from its vectors and group summary, and label pairs in unsplit groups.

    A third vector with standard deviation ``d`` completes a pair whose sum has standard deviation ``s``
    if their correlation is at most ``(tau - s^2 - d^2) / (2 s d)``. It is *reachable* if that bound is at
    least -1. The *expected* number of completions assumes the correlation distribution of random vectors.
    """

    def kernel(tile: Tile) -> Iterator[Columns]:
        stddevs, counts = (
            field.to_numpy() for field in tile.context["deviations"].values.flatten()
        )
        scaled_variances = pair_scaled_variances(tile.matrix, tile.matrix)
        labels = _completion_mask(tile, tau) if tile.group_blocks == 1 else None
        for pairs in pair_batches(tile):
            variance = divide_to_float(scaled_variances[tuple(pairs)], tile.n**2)
            slack = tau - variance[:, None] - stddevs**2
            max_correlation = slack / np.maximum(
                2 * np.outer(np.sqrt(variance), stddevs), 1e-9
            )
            yield {
                **tile.named(pairs),
                "log_pair_variance": np.log1p(variance),
                "log_reachable": np.log1p((max_correlation >= -1) @ counts),
                "log_expected": np.log(
                    _correlation_cdf(max_correlation, tile.n) @ counts + 1e-4
                ),
                "log_group_size": math.log(counts.sum()),
                "completes": None if labels is None else labels[tuple(pairs)],
            }

    schema = ", ".join(
        [
            tiling.id_fields(*PAIR_COLUMNS),
            *(f"{name} double" for name in FEATURES),
            "completes boolean",
        ]
    )
    return tiling.map(kernel, schema, arity=2, context=summaries).drop("n")


def _completion_mask(tile: Tile, tau: float) -> np.ndarray:
    """Return a mask of the pairs ``i < j`` in any of the tile's triples with a variance of at most ``tau``."""
    mask = np.zeros((len(tile), len(tile)), dtype=bool)
    for i, j, k in iter_matching_triples(tile, Search(tau)):
        mask[i, j] = mask[i, k] = mask[j, k] = True
    return mask


def _correlation_cdf(correlation: np.ndarray, n: int) -> np.ndarray:
    """Approximate the correlation CDF using the Fisher z-transform and a logistic approximation of the normal CDF."""
    z_scores = np.arctanh(np.clip(correlation, -1 + 1e-12, 1 - 1e-12)) * math.sqrt(
        max(n - 3, 1)
    )
    return (1 + np.tanh(0.85 * z_scores)) / 2
