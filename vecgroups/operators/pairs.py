"""Pairwise statistics for equal-length vectors in the same set."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from vecgroups.functions.countmin import CountMin
from vecgroups.functions.moments import EXACT
from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.exact import (
    to_decimal_fraction,
    dot_products,
    magnitude,
    divide_to_float,
    cast_for_bound,
)
from vecgroups.kernels.fans import get_pair_indices
from vecgroups.kernels.tile import Tile
from vecgroups.operators.tiling import Tiling

PAIR_COLUMNS = ("id1", "id2")
BATCH_PAIRS = 2**15


def pair_batches(tile: Tile) -> Iterator[np.ndarray]:
    """Yield the pairs assigned to a tile in batches, each as two rows of member indices."""
    pairs = np.array(get_pair_indices(tile.blocks))
    for start in range(0, pairs.shape[1], BATCH_PAIRS):
        yield pairs[:, start : start + BATCH_PAIRS]


def variance_terms(tiling: Tiling) -> DataFrame:
    """Compute each pair's exact ``dot`` product, ``mean_product`` and ``cross_term`` (``2 * dot / n``).

    The variance of a vector sum equals the sum of the individual variances plus
    ``cross_term - 2 * mean_product`` for each pair.
    """

    def kernel(tile: Tile) -> Iterator[Columns]:
        dots = dot_products(tile.matrix, tile.matrix)
        means = divide_to_float(tile.matrix.sum(axis=1), tile.n)
        for pairs in pair_batches(tile):
            i, j = pairs
            yield {
                **tile.named(pairs),
                "dot": dots[i, j],
                "mean_product": means[i] * means[j],
                "cross_term": 2 * divide_to_float(dots[i, j], tile.n),
            }

    schema = f"{tiling.id_fields(*PAIR_COLUMNS)}, dot {EXACT}, mean_product double, cross_term double"
    terms = tiling.map(kernel, schema, arity=2)
    return terms.select(
        *tiling.keys, *PAIR_COLUMNS, "n", "dot", "mean_product", "cross_term"
    )


def estimate_dot_products(tiling: Tiling, sketch: CountMin) -> DataFrame:
    """Compute each pair's sketch-based ``dot_estimate`` and exact ``dot`` product.

    ``within_bound`` indicates whether the overestimate is at most ``epsilon`` times the product of the two
    element sums. Count-min sketches guarantee this with high probability for non-negative vectors.
    """
    epsilon = to_decimal_fraction(sketch.epsilon)

    def kernel(tile: Tile) -> Iterator[Columns]:
        dots = dot_products(tile.matrix, tile.matrix)
        estimates = dots
        if not sketch.is_lossless(tile.n):
            row_estimates = (
                dot_products(sketch_row, sketch_row)
                for sketch_row in sketch.images(tile.matrix)
            )
            estimates = reduce(np.minimum, row_estimates)
        totals = tile.matrix.sum(axis=1)
        totals = cast_for_bound(
            totals, epsilon.denominator * (magnitude(totals) ** 2 + 1)
        )
        for pairs in pair_batches(tile):
            i, j = pairs
            error_bound = (
                totals[i] * totals[j] * epsilon.numerator // epsilon.denominator
            )
            yield {
                **tile.named(pairs),
                "dot_estimate": estimates[i, j],
                "dot": dots[i, j],
                "within_bound": estimates[i, j] - dots[i, j] <= error_bound,
            }

    schema = f"{tiling.id_fields(*PAIR_COLUMNS)}, dot_estimate {EXACT}, dot {EXACT}, within_bound boolean"
    return tiling.map(kernel, schema, arity=2).drop("n")
