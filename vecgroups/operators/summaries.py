"""Signed sketches that estimate the variance of a vector sum within a relative error, for any element values.

Each vector is mean-centred, multiplied by random signs and summed into ``size`` buckets, as in the
count sketch of Charikar, Chen and Farach-Colton (2002). Sketches of equal-length vectors are
additive, and a sketch's sum of squares is an unbiased estimate of ``n`` times the variance, with a
relative standard error of at most ``sqrt(2 / size)``. The estimate is exact for ``n <= size``.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.exact import divide_to_float
from vecgroups.operators.batches import map_vectors
from vecgroups.operators.listed import map_listed_sums


def compute_signed_sketches(vectors: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sketch each valid vector, returning ``set_id, id, n, summary``."""

    def sketch_batch(matrix: np.ndarray) -> Iterator[Columns]:
        n = matrix.shape[1]
        summary = (
            matrix.astype(np.float64) - divide_to_float(matrix.sum(axis=1), n)[:, None]
        )
        if n > size:
            # RandomState output is stable across NumPy versions, so saved sketches stay mergeable.
            rng = np.random.RandomState([seed, n])
            permuted = summary.take(rng.permutation(n), axis=1) * rng.choice(
                [-1.0, 1.0], n
            )
            summary = np.add.reduceat(permuted, np.arange(size) * n // size, axis=1)
        yield {"summary": summary}

    return map_vectors(vectors, ["set_id", "id"], sketch_batch, "summary array<double>")


def estimate_entry_variances(entries: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return ``entry_id, n, estimate`` for each entry that references three sketched vectors of equal length."""

    def compute_sum_squares(merged: np.ndarray) -> Iterator[Columns]:
        yield {"sum_squares": np.einsum("ij,ij->i", merged, merged)}

    sum_squares = map_listed_sums(
        entries,
        sketches.withColumnRenamed("summary", "vec"),
        compute_sum_squares,
        "sum_squares double",
    )
    return sum_squares.selectExpr("entry_id", "n", "sum_squares / n AS estimate")
