"""Column expressions for vectors stored as arrays."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_min,
    coalesce,
    floor,
    forall,
    lit,
    size,
    transform,
    try_add,
    try_multiply,
    zip_with,
)

from vecgroups.functions.moments import EXACT

INT32_LIMIT = 2**31


def is_valid_vector(vec: Column) -> Column:
    """Check that an integer vector is non-null, non-empty and has no null elements. Never returns null."""
    # No integer equals 0.5, and with no match array_contains returns null iff the array contains a null.
    # Unlike a higher-order function, array_contains supports code generation.
    has_no_nulls = array_contains(vec.cast("array<double>"), 0.5).isNotNull()
    return has_no_nulls & (size(vec) > 0)


def has_negative(vec: Column) -> Column:
    """Check for negative elements, which invalidate the error bounds of a count-min sketch."""
    return array_min(vec) < 0


def add_vectors(*vectors: Column) -> Column:
    """Add equal-length vectors element-wise using 64-bit integers."""
    return reduce(
        lambda left, right: zip_with(left, right, lambda x, y: x.cast("bigint") + y),
        vectors,
    )


def element_sum(vec: Column) -> Column:
    """Return the exact element sum as a decimal. Tries bigint first because decimal arithmetic is slow."""
    bigint_sum = aggregate(vec, lit(0).cast("bigint"), try_add)
    return coalesce(bigint_sum, _decimal_sum(vec))


def dot_product(left: Column, right: Column) -> Column:
    """Return the exact dot product of two equal-length vectors as a decimal. Tries bigint first."""
    bigint_products = zip_with(
        left, right, lambda x, y: try_multiply(x.cast("bigint"), y)
    )
    decimal_products = zip_with(left, right, lambda x, y: x.cast(EXACT) * y)
    return coalesce(element_sum(bigint_products), _decimal_sum(decimal_products))


def is_quantisable(vec: Column, scale: float) -> Column:
    """Check that a float vector is non-empty and every scaled element fits in a 32-bit integer."""

    def fits_int32(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return (scaled >= -INT32_LIMIT) & (scaled < INT32_LIMIT)

    return coalesce((size(vec) > 0) & forall(vec, fits_int32), lit(False))


def quantise(vec: Column, scale: float) -> Column:
    """Multiply each element by ``scale`` and floor it to an integer."""
    return transform(
        vec, lambda element: floor(element.cast("double") * scale).cast("int")
    )


def _decimal_sum(vec: Column) -> Column:
    return aggregate(vec, lit(0).cast(EXACT), lambda total, element: total + element)
