"""Brute-force reference implementations using exact integer and fraction arithmetic."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from vecgroups.functions.countmin import ROW_HASH_PARAMS, OUTER_PRIME


def groups(rows):
    """Group ``(set_id, id, vec)`` rows into ``{(set_id, length): {id: vec}}``."""
    grouped = defaultdict(dict)
    for set_id, vec_id, vec in rows:
        grouped[set_id, len(vec)][vec_id] = vec
    return grouped


def summed(vectors):
    return [sum(elements) for elements in zip(*vectors, strict=True)]


def variance(vec) -> Fraction:
    return (
        Fraction(sum(x * x for x in vec), len(vec)) - Fraction(sum(vec), len(vec)) ** 2
    )


def sums(rows):
    """Return ``{(set_id, id1, id2, id3): element-wise sum}`` for all triples."""
    return {
        (set_id, *vec_ids): summed(group[vec_id] for vec_id in vec_ids)
        for (set_id, _), group in groups(rows).items()
        for vec_ids in combinations(sorted(group), 3)
    }


def variances(rows):
    """Return ``{(set_id, id1, id2, id3): variance}`` for all triples."""
    return {triple: variance(vec) for triple, vec in sums(rows).items()}


def low_variance_triples(rows, tau):
    return [
        (*triple, float(value))
        for triple, value in variances(rows).items()
        if value <= tau
    ]


def sketch_rows(vec, epsilon, hash_family) -> list[Counter]:
    width = math.ceil(math.e / epsilon)
    rows = [Counter() for _ in ROW_HASH_PARAMS]
    for (a, b), counters in zip(ROW_HASH_PARAMS, rows):
        for position, element in enumerate(vec):
            hashed = a * position + b
            counters[
                (hashed % OUTER_PRIME if hash_family == "prime" else hashed) % width
            ] += element
    return rows


def estimate(vec, epsilon, hash_family) -> Fraction:
    products = (
        sum(counter * counter for counter in row.values())
        for row in sketch_rows(vec, epsilon, hash_family)
    )
    return Fraction(min(products), len(vec)) - Fraction(sum(vec), len(vec)) ** 2
