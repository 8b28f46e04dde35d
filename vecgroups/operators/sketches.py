"""Count-min sketches and variance estimates for individual vectors and listed triples.

Sketching is linear: merging the sketches of several vectors gives the sketch of their sum.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, expr, posexplode, struct

from vecgroups.functions.countmin import ROW_HASH_PARAMS, CountMin
from vecgroups.functions.moments import EXACT
from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.exact import divide_to_float, sums_of_squares, variances
from vecgroups.operators.batches import ROW, map_vectors
from vecgroups.operators.listed import map_listed_sums
from vecgroups.operators.moments import aggregate_masses
from vecgroups.operators.search import LOW, Search
from vecgroups.operators.skew import lookup_join
from vecgroups.sources.workspace import settle

_ESTIMATES_SCHEMA = (
    f"width int, epsilon double, self_product {EXACT}, total {EXACT}, "
    "estimate double, variance double, mean double, excess double"
)
# Below this relative difference, floating-point rounding may flip a comparison.
_TIE_TOLERANCE = 1e-9


def sparse_counters(
    vectors: DataFrame, keys: Sequence[str], sketch: CountMin
) -> DataFrame:
    """Return ``n, hash_row, bucket, counter`` for every non-zero counter.

    If a vector's first hash row is all zeros, one zero counter is emitted so the vector is not dropped.
    """

    def compute_counters(matrix: np.ndarray) -> Iterator[Columns]:
        for hash_row in range(len(ROW_HASH_PARAMS)):
            buckets, counters = sketch.counters(hash_row, matrix)
            keep_mask = counters != 0
            if hash_row == 0:
                keep_mask[:, 0] |= ~keep_mask.any(axis=1)
            row_idx, col_idx = np.nonzero(keep_mask)
            yield {
                ROW: row_idx,
                "hash_row": hash_row,
                "bucket": buckets[col_idx],
                "counter": counters[row_idx, col_idx],
            }

    return map_vectors(
        vectors, keys, compute_counters, "hash_row int, bucket int, counter bigint"
    )


def merge_member_sketches(
    entries: DataFrame, vectors: DataFrame, sketch: CountMin
) -> DataFrame:
    """Merge the sketches of each entry's members into dense ``entry_id, hash_row, counters`` rows."""

    def compute_counters(matrix: np.ndarray) -> Iterator[Columns]:
        for hash_row in range(len(ROW_HASH_PARAMS)):
            buckets, bucket_counters = sketch.counters(hash_row, matrix)
            counters = np.zeros((len(matrix), sketch.width), dtype=np.int64)
            counters[:, buckets] = bucket_counters
            yield {"hash_row": hash_row, "counters": counters}

    return map_listed_sums(
        entries, vectors, compute_counters, "hash_row int, counters array<bigint>"
    ).drop("set_id", "n")


def counters_from_cells(
    cells: DataFrame, keys: Sequence[str], sketch: CountMin
) -> DataFrame:
    """Compute ``hash_row, bucket, counter`` from ``pos, amount`` increments without materialising vectors."""
    position = col("pos").cast("bigint")
    buckets = array(
        *(
            sketch.bucket(row, position).cast("int")
            for row in range(len(ROW_HASH_PARAMS))
        )
    )
    increments = cells.select(
        *keys,
        posexplode(buckets).alias("hash_row", "bucket"),
        col("amount").alias("counter"),
    )
    return merge_counters(increments, keys)


def merge_counters(counters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sparse sketches by ``keys``. Counters that sum to 0 are retained."""
    return counters.groupBy(*keys, "hash_row", "bucket").agg(
        F.sum("counter").alias("counter")
    )


def variance_estimates(
    vectors: DataFrame, keys: Sequence[str], sketches: Sequence[CountMin]
) -> DataFrame:
    """Return the variance ``estimate`` and the exact ``mean`` and ``variance`` for each vector and sketch.

    The estimate approximates the vector's sum of squares with ``self_product``, the minimum sum of
    squared counters across sketch rows. ``excess`` is the estimate minus the exact variance.
    """
    return map_vectors(
        vectors, keys, partial(_estimate_variances, sketches), _ESTIMATES_SCHEMA
    )


def listed_estimates(
    entries: DataFrame, vectors: DataFrame, sketch: CountMin
) -> DataFrame:
    """Compute :func:`variance_estimates` for the sum of each listed triple."""
    return map_listed_sums(
        entries, vectors, partial(_estimate_variances, [sketch]), _ESTIMATES_SCHEMA
    )


def with_search_matches(
    estimates: DataFrame, vectors: DataFrame, searches: Mapping[str, Search]
) -> DataFrame:
    """Add an error ``margin``, based on the set's mean mass, and a match flag per search to triple estimates.

    Near ties are resolved with exact fractions, consistent with the searches themselves.
    """
    margin = expr("epsilon * pow(3 * double(mass) / n_vectors, 2) / n")
    joined = lookup_join(
        settle(estimates), aggregate_masses(vectors, ["set_id"]), ["set_id"]
    ).withColumn("margin", margin)
    return joined.withColumns(
        {name: _matches_search(search) for name, search in searches.items()}
    ).drop("mass", "n_vectors")


def fit_bias_slopes(estimates: DataFrame) -> DataFrame:
    """Fit a zero-intercept least-squares ``slope`` of excess against squared mean for each vector length.

    Each pair of positions that collide in a bucket contributes roughly the squared mean, so the
    excess is approximately proportional to it.
    """
    slope = expr(
        "coalesce(try_divide(sum(excess * mean * mean), sum(pow(mean, 4))), 0D)"
    )
    return estimates.groupBy("n").agg(
        slope.alias("slope"), count("*").alias("n_vectors")
    )


def apply_bias_correction(estimates: DataFrame, slopes: DataFrame) -> DataFrame:
    """Add the ``slope`` for each vector length and the bias-corrected estimate, ``corrected``."""
    joined = lookup_join(estimates, slopes.select("n", "slope"), ["n"])
    return joined.withColumn("corrected", expr("estimate - slope * mean * mean"))


def _matches_search(search: Search) -> Column:
    @arrow_udf("boolean")
    def is_match(relative_gaps: pa.Array, stats: pa.Array) -> pa.Array:
        gaps = relative_gaps.to_numpy().copy()
        for tie_idx in np.flatnonzero(abs(gaps) < _TIE_TOLERANCE):
            n, product, total = (
                int(stats[tie_idx][name].as_py())
                for name in ("n", "self_product", "total")
            )
            gaps[tie_idx] = Fraction(n * product - total**2, n**2) - search.cutoff(
                n, stats[tie_idx]
            )
        return pa.array(gaps <= 0 if search.side == LOW else gaps >= 0)

    gap = (col("estimate") - search.tau - col("margin")) / (
        abs(search.tau) + col("margin") + 1
    )
    return is_match(gap, struct("n", "self_product", "total", "mass", "n_vectors"))


def _estimate_variances(
    sketches: Sequence[CountMin], matrix: np.ndarray
) -> Iterator[Columns]:
    n = matrix.shape[1]
    totals = matrix.sum(axis=1)
    squares = sums_of_squares(matrix)
    exact_stats = {
        "total": totals,
        "mean": divide_to_float(totals, n),
        "variance": variances(totals, squares, n),
    }
    for sketch in sketches:
        product = reduce(np.minimum, map(sums_of_squares, sketch.images(matrix)))
        yield {
            **exact_stats,
            "width": sketch.width,
            "epsilon": sketch.epsilon,
            "self_product": product,
            "estimate": variances(totals, product, n),
            "excess": divide_to_float(product - squares, n),
        }
