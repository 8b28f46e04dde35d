"""Exact integer arithmetic on NumPy arrays.

Arrays use int64 when an upper bound rules out overflow, and fall back to Python integers otherwise.
"""

from fractions import Fraction

import numpy as np

INT64_LIMIT = 2**63
EXACT_FLOAT_LIMIT = 2**53

# Distinct variances of vectors shorter than 2**31 differ by more than 2**-124.
ORDER_KEY_FRACTION_BITS = 128
ORDER_KEY_BYTES = 33


def to_decimal_fraction(number: int | float) -> Fraction:
    """Convert a number to a fraction via its decimal string, so 0.01 is 1/100 rather than the nearest double."""
    return Fraction(str(number))


def magnitude(values: np.ndarray) -> int:
    """Return the maximum absolute value, or 0 for an empty array."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def cast_for_bound(values: np.ndarray, bound: int) -> np.ndarray:
    """Cast ``values`` to a dtype that can hold results up to ``bound`` without overflow."""
    return values.astype(np.int64 if bound < INT64_LIMIT else object, copy=False)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact dot product of every row of ``left`` with every row of ``right``.

    Floating-point matrix multiplication is fast, and exact as long as every partial sum is an integer
    below ``EXACT_FLOAT_LIMIT``. Larger elements are recursively split into high and low bits until that holds.
    """
    left_magnitude = magnitude(left)
    right_magnitude = left_magnitude if right is left else magnitude(right)
    if left_magnitude * right_magnitude * left.shape[1] < EXACT_FLOAT_LIMIT:
        left_floats = left.astype(np.float64)
        right_floats = left_floats if right is left else right.astype(np.float64)
        return (left_floats @ right_floats.T).astype(np.int64)
    if left_magnitude < right_magnitude:
        return dot_products(right, left).T
    shift = left_magnitude.bit_length() // 2
    high = left >> shift
    low = left - (high << shift)
    return (dot_products(high, right).astype(object) << shift) + dot_products(
        low, right
    )


def sums_of_squares(matrix: np.ndarray) -> np.ndarray:
    """Compute the exact sum of squares of each row."""
    upcast = cast_for_bound(matrix, magnitude(matrix) ** 2 * matrix.shape[1])
    return (upcast * upcast).sum(axis=1)


def divide_to_float(numerators: np.ndarray, denominator: int) -> np.ndarray:
    """Divide and round to the nearest double, so equal fractions produce equal doubles."""
    if max(magnitude(numerators), denominator) >= EXACT_FLOAT_LIMIT:
        numerators = numerators.astype(object)
    return (numerators / denominator).astype(np.float64, copy=False)


def variances(totals: np.ndarray, sum_squares: np.ndarray, n: int) -> np.ndarray:
    """Compute the population variances of length-``n`` vectors from their sums and sums of squares."""
    bound = n * magnitude(sum_squares) + magnitude(totals) ** 2
    totals = cast_for_bound(totals, bound)
    sum_squares = cast_for_bound(sum_squares, bound)
    return divide_to_float(n * sum_squares - totals * totals, n * n)


def order_keys(numerators: np.ndarray, denominator: int) -> list[bytes]:
    """Encode non-negative fractions as order-preserving binary keys, comparable across denominators.

    Doubles cannot distinguish very close variances, so Spark sorts and groups by these keys instead.
    """
    return [
        ((numerator << ORDER_KEY_FRACTION_BITS) // denominator).to_bytes(
            ORDER_KEY_BYTES, "big"
        )
        for numerator in numerators.tolist()
    ]
