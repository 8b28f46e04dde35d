"""Exact sums, means and variances.

Per-element decimal arithmetic is slow, so the aggregates sum the high and low bits
separately as 64-bit integers and only use decimals to combine the final sums.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, shiftright

EXACT = "decimal(38,0)"
_LOW_BITS = 16


def exact_sum(column: Column) -> Column:
    """Aggregate an integer column into its exact sum, as a decimal."""
    high, low = _halves(column)
    return _sum_as_decimal(high) * 2**_LOW_BITS + _sum_as_decimal(low)


def exact_sum_of_squares(column: Column) -> Column:
    """Aggregate a 32-bit integer column into its exact sum of squares, as a decimal."""
    high, low = _halves(column)
    return (
        _sum_as_decimal(high * high) * 2**_LOW_BITS + _sum_as_decimal(high * low) * 2
    ) * 2**_LOW_BITS + _sum_as_decimal(low * low)


def mean_from_sum(total: Column, n: Column) -> Column:
    """Compute the mean of ``n`` numbers from their sum."""
    return total.cast("double") / n


def variance_from_sums(total: Column, sum_squares: Column, n: Column) -> Column:
    """Compute the population variance of ``n`` integers, using exact arithmetic until the final division."""
    total = total.cast(EXACT)
    return (sum_squares.cast(EXACT) * n - total * total).cast("double") / (
        n.cast("double") * n
    )


def combinations(count: Column, k: int) -> Column:
    """Compute the binomial coefficient ``count`` choose ``k``."""
    result = count
    for i in range(1, k):
        result = call_function("div", result.cast(EXACT) * (count - i), lit(i + 1))
    return result


def _halves(column: Column) -> tuple[Column, Column]:
    as_bigint = column.cast("bigint")
    return shiftright(as_bigint, _LOW_BITS), as_bigint.bitwiseAND(2**_LOW_BITS - 1)


def _sum_as_decimal(column: Column) -> Column:
    return F.sum(column).cast(EXACT)
