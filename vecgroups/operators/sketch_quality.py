"""Accuracy of sketch searches relative to exact results, measured over all triples."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, try_divide, when

from vecgroups.functions.countmin import CountMin
from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import iter_triple_scores, find_matching_triples
from vecgroups.kernels.weights import Weights
from vecgroups.operators.counting import (
    count_clauses,
    with_search_parameters,
    sum_counts,
)
from vecgroups.operators.search import (
    TRIPLE_COLUMNS,
    Search,
    build_conditions,
    estimate_columns,
    map_searches,
)
from vecgroups.operators.tiling import Tiling


def compute_agreement(
    tiling: Tiling, searches: Sequence[Search], *, pooled: bool = False
) -> DataFrame:
    """For each sketch search, count the triples matched by the exact search, the sketch search, and both.

    Returns one ``tau, width, epsilon, n_true, n_reported, n_both`` row per search and set that has
    triples. With ``pooled``, returns one row per search, aggregated over all sets.
    """
    searches = list(dict.fromkeys(searches))
    count_specs = []
    for search in searches:
        exact_search = Search(search.tau, search.side)
        count_specs.append(
            {
                "n_true": [exact_search],
                "n_reported": [search],
                "n_both": [exact_search, search],
            }
        )
    counts = count_clauses(tiling, count_specs)
    if pooled:
        spec_ids = counts.sparkSession.range(
            len(count_specs), numPartitions=1
        ).selectExpr("int(id) AS line")
        counts = sum_counts(counts, ["line"], list(count_specs[0]), spec_ids)
    return with_search_parameters(counts, searches)


def with_precision_recall(agreement: DataFrame) -> DataFrame:
    """Add ``precision_rate`` and ``recall_rate``, each null when its denominator is zero."""
    return agreement.withColumns(
        {
            "precision_rate": try_divide("n_both", "n_reported"),
            "recall_rate": try_divide("n_both", "n_true"),
        }
    )


def coarsest_acceptable_sketch(
    agreement: DataFrame, keys: Sequence[str], min_percent: int
) -> DataFrame:
    """For each set with exact matches, find the largest ``epsilon`` whose precision and recall reach ``min_percent``."""
    meets_target = expr(f"100 * n_both >= {min_percent} * greatest(n_true, n_reported)")
    coarsest = F.max(when(meets_target, struct("epsilon", "n_reported"))).alias(
        "choice"
    )
    selected = agreement.filter("n_true > 0").groupBy(*keys, "n_true").agg(coarsest)
    return selected.select(*keys, "n_true", "choice.*")


def misclassified_triples(tiling: Tiling, search: Search) -> DataFrame:
    """Return the triples on which the sketch and exact searches disagree, with ``estimate, cutoff, variance``.

    The ``error`` column is ``missed`` for false negatives and ``false_alarm`` for false positives.
    Correctly classified triples are filtered out within each task.
    """
    exact_search = Search(search.tau, search.side)

    def kernel(tile: Tile) -> Iterator[Columns]:
        conditions = build_conditions(tile, [exact_search, search])
        actual = conditions[exact_search]
        predicted = conditions[search]
        for error_type, include, exclude in (
            ("missed", actual, predicted),
            ("false_alarm", predicted, actual),
        ):
            for triples in find_matching_triples(tile, include):
                misclassified = triples[
                    :, ~exclude.accepts(exclude.weights.scores(triples))
                ]
                yield {
                    **tile.named(misclassified),
                    "error": error_type,
                    **estimate_columns(tile, search, predicted.weights, misclassified),
                    "variance": tile.variance.values(
                        tile.variance.scores(misclassified)
                    ),
                }

    schema = f"{tiling.id_fields(*TRIPLE_COLUMNS)}, error string, estimate double, cutoff double, variance double"
    return map_searches(tiling, [search], kernel, schema).drop("n")


def estimate_errors(tiling: Tiling, sketches: Sequence[CountMin]) -> DataFrame:
    """Compute the mean and maximum absolute error of the variance estimates for each set and sketch."""

    def kernel(tile: Tile) -> Iterator[Columns]:
        for sketch in sketches:
            error_weights = Weights.of(sketch.images(tile.matrix), tile.n).minus(
                tile.variance
            )
            n_triples, total_error, max_error = 0, 0.0, 0
            for scores in iter_triple_scores(tile, error_weights):
                errors = np.abs(scores)
                n_triples += len(errors)
                total_error += errors.sum(dtype=np.float64)
                max_error = max(max_error, int(errors.max(initial=0)))
            yield {
                "family": sketch.family,
                "epsilon": sketch.epsilon,
                "n_triples": n_triples,
                "total_error": total_error / error_weights.scale,
                "max_error": max_error / error_weights.scale,
            }

    schema = "family string, epsilon double, n_triples bigint, total_error double, max_error double"
    return (
        tiling.map(kernel, schema)
        .groupBy(*tiling.keys, "family", "epsilon")
        .agg(
            F.sum("n_triples").alias("n_triples"),
            (F.sum("total_error") / F.sum("n_triples")).alias("mean_error"),
            F.max("max_error").alias("max_error"),
        )
    )
