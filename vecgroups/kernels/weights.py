"""Integer pair weights for computing the variance of any triple's sum with two additions.

With ``C(x, y) = n * dot(x, y) - sum(x) * sum(y)`` and ``W(x, y) = 4 C(x, y) + C(x, x) + C(y, y)``,

    variance(x + y + z) = (W(x, y) + W(x, z) + W(y, z)) / (2 n^2).

The same identity holds for a sketch estimate when the dot products are taken between sketch rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np

from vecgroups.kernels.exact import (
    INT64_LIMIT,
    dot_products,
    magnitude,
    order_keys,
    divide_to_float,
    cast_for_bound,
    sums_of_squares,
)

# Overflow margin: a weight is at most 6 times the largest C, and a search sums at most 8 weights.
HEADROOM = 48


@dataclass(frozen=True, eq=False)
class Weights:
    """Pair weight matrices (layers) used to score triples.

    A triple's score is the minimum across layers of the sum of its three pair weights, and its value
    is that score divided by ``scale``. The exact variance has one layer; a sketch has one for each
    hash row that buckets the positions differently.
    """

    layers: Sequence[np.ndarray]
    scale: int

    @classmethod
    def of(
        cls, matrices: Sequence[np.ndarray], n: int, discount: Fraction = Fraction(0)
    ) -> "Weights":
        """Build weights for ``sum of squares / n - mean^2 - discount * sum^2 / n`` of summed rows.

        Each matrix has one row per vector of length ``n``: either the vector itself or one row of its sketch.
        """
        square_factor = discount.denominator * n
        sum_factor = discount.denominator + discount.numerator * n
        layers = [
            _build_weight_layer(matrix, square_factor, sum_factor)
            for matrix in matrices
        ]
        return cls(layers, 2 * n * square_factor)

    def minus(self, exact: "Weights") -> "Weights":
        """Subtract ``exact``, which must have a single layer and the same scale, from every layer."""
        (exact_layer,) = exact.layers
        return Weights([layer - exact_layer for layer in self.layers], self.scale)

    def scores(self, triples: np.ndarray) -> np.ndarray:
        """Score each column of ``triples``, a matrix with three rows of member indices."""
        i, j, k = triples
        return reduce(np.minimum, (w[i, j] + w[i, k] + w[j, k] for w in self.layers))

    def values(self, scores: np.ndarray) -> np.ndarray:
        """Convert scores to double-precision variances."""
        return divide_to_float(scores, self.scale)

    def order_keys(self, scores: np.ndarray) -> list[bytes]:
        """Convert scores to sort keys that compare exactly across different vector lengths."""
        return order_keys(scores, self.scale)

    def at_most(self, cutoff: Fraction) -> "Condition":
        """Return a condition matching triples whose value is at most ``cutoff``."""
        return Condition(self, math.floor(cutoff * self.scale), low=True)

    def at_least(self, cutoff: Fraction) -> "Condition":
        """Return a condition matching triples whose value is at least ``cutoff``."""
        return Condition(self, math.ceil(cutoff * self.scale), low=False)


@dataclass(frozen=True)
class Condition:
    """An inclusive bound on a triple's score: an upper bound if ``low``, otherwise a lower bound."""

    weights: Weights
    limit: int
    low: bool

    def accepts(self, scores: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the scores that satisfy the condition."""
        return scores <= self.limit if self.low else scores >= self.limit


def pair_scaled_variances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``n^2 * variance(x + y)`` for every row ``x`` of ``left`` and every row ``y`` of ``right``."""
    n = left.shape[1]
    left_squares = sums_of_squares(left)
    right_squares = sums_of_squares(right)
    bound = 2 * n * (magnitude(left_squares) + magnitude(right_squares)) + 1
    squares = (
        2 * cast_for_bound(dot_products(left, right), bound)
        + left_squares[:, None]
        + right_squares
    )
    totals = cast_for_bound(left.sum(axis=1), bound)[:, None] + right.sum(axis=1)
    return n * squares - totals * totals


def triple_scaled_variances(matrix: np.ndarray, triples: np.ndarray) -> np.ndarray:
    """Return ``n^2`` times the variance of each triple's sum, using pair weights when that is cheaper."""
    members, inverse_indices = np.unique(triples, return_inverse=True)
    n = matrix.shape[1]
    chunk_size = 2**18 // matrix.shape[1] + 1
    if len(members) ** 2 < triples.shape[1] * min(n, 256):
        return Weights.of([matrix[members]], n).scores(inverse_indices) // 2
    scaled_variances = []
    for chunk in np.hsplit(triples, range(chunk_size, triples.shape[1], chunk_size)):
        sums = matrix[chunk].sum(axis=0)
        sums = cast_for_bound(sums, (n * magnitude(sums)) ** 2)
        scaled_variances.append(n * (sums * sums).sum(axis=1) - sums.sum(axis=1) ** 2)
    return np.concatenate(scaled_variances)


def _build_weight_layer(
    matrix: np.ndarray, square_factor: int, sum_factor: int
) -> np.ndarray:
    """Build one layer, converting dot products to ``C`` and then to ``W`` in place to save memory."""
    layer = dot_products(matrix, matrix)
    totals = matrix.sum(axis=1)
    bound = square_factor * (magnitude(layer.diagonal()) + 1) + sum_factor * (
        magnitude(totals) ** 2 + 1
    )
    layer = cast_for_bound(layer, bound)
    totals = cast_for_bound(totals, bound)
    layer *= square_factor
    layer -= np.multiply.outer(sum_factor * totals, totals)
    if HEADROOM * bound >= INT64_LIMIT:
        layer = cast_for_bound(layer, HEADROOM * magnitude(layer))
    diagonal = layer.diagonal().copy()
    layer *= 4
    layer += diagonal
    layer += diagonal[:, None]
    # No triple uses the diagonal. Fill it with an adjacent weight so it cannot affect a row's min or max.
    indices = np.arange(len(layer))
    layer[indices, indices] = layer[indices, indices - 1]
    return layer
