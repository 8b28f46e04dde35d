"""Property-based tests for the per-task numeric kernels, using generated matrices."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from vecgroups.functions.countmin import HASH_FAMILIES, ROW_HASH_PARAMS, CountMin
from vecgroups.kernels import exact
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import (
    iter_triple_scores,
    count_matches_per_condition,
    count_matches_per_clause,
    find_top_k_triples,
    find_matching_triples,
)
from vecgroups.kernels.weights import triple_scaled_variances

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@st.composite
def matrices(draw, min_rows=1):
    bound = draw(st.sampled_from([2, 100, 2**24, 2**29, 2**31, 2**63]))
    length = draw(st.integers(1, 9))
    row_strategy = st.lists(
        st.integers(-bound, bound - 1), min_size=length, max_size=length
    )
    return draw(st.lists(row_strategy, min_size=min_rows, max_size=9))


def make_tile(vectors, span):
    """Return a tile of ``span`` blocks and the exact variance of each triple assigned to it."""
    ids = range(len(vectors))
    batch = pa.record_batch(
        {"id": ids, "vec": vectors, "block": [k % span for k in ids]}
    )
    variances = {
        triple: brute_force.variance(brute_force.summed(vectors[k] for k in triple))
        for triple in combinations(ids, 3)
        if len({k % span for k in triple}) == span
    }
    return Tile(batch, len(vectors[0]), group_blocks=span), variances


def listed(batches):
    return [tuple(triple) for batch in batches for triple in batch.T.tolist()]


@given(matrices())
def test_dot_products_and_squares_are_exact(rows):
    matrix = np.array(rows)
    expected = [
        [sum(x * y for x, y in zip(left, right)) for right in rows] for left in rows
    ]
    assert exact.dot_products(matrix, matrix).tolist() == expected
    assert exact.sums_of_squares(matrix).tolist() == [
        sum(x * x for x in row) for row in rows
    ]


@given(
    st.integers(0, 2**120),
    st.integers(1, 2**31),
    st.integers(1, 2**31),
    st.integers(0, 1),
)
def test_order_keys_preserve_order_of_nearly_equal_fractions(
    numerator, n, other_n, step
):
    other_numerator = numerator * other_n**2 // n**2 + step
    keys = [
        exact.order_keys(np.array([a], dtype=object), b**2)
        for a, b in ((numerator, n), (other_numerator, other_n))
    ]
    values = Fraction(numerator, n**2), Fraction(other_numerator, other_n**2)
    assert (keys[0] < keys[1], keys[0] == keys[1]) == (
        values[0] < values[1],
        values[0] == values[1],
    )


@settings(max_examples=400)
@given(matrices(min_rows=3), st.integers(1, 3), st.data())
def test_triple_search_and_counts_match_brute_force(vectors, span, data):
    tile, variances = make_tile(vectors, span)
    cutoff = data.draw(st.sampled_from(sorted(variances.values())))
    low = tile.variance.at_most(cutoff)
    high = tile.variance.at_least(cutoff)
    below = [triple for triple, value in variances.items() if value <= cutoff]
    above = [triple for triple, value in variances.items() if value >= cutoff]

    assert sorted(listed(find_matching_triples(tile, low))) == below
    assert sorted(listed(find_matching_triples(tile, high))) == above
    n_at_cutoff = len(below) + len(above) - len(variances)
    assert count_matches_per_clause(tile, [[low], [high], [low, high]]).tolist() == [
        len(below),
        len(above),
        n_at_cutoff,
    ]
    assert (
        listed([find_top_k_triples(tile, low, 4)])
        == sorted(below, key=variances.get)[:4]
    )


@given(matrices(min_rows=3), st.integers(1, 3))
def test_sort_based_counts_for_many_conditions_match_brute_force(vectors, span):
    tile, variances = make_tile(vectors, span)
    cutoffs = [*variances.values(), *map(Fraction, [*range(40), 10**60, -(10**60)])]
    conditions = [
        *map(tile.variance.at_most, cutoffs),
        *map(tile.variance.at_least, cutoffs),
    ]
    counts_below = [
        sum(value <= cutoff for value in variances.values()) for cutoff in cutoffs
    ]
    counts_above = [
        sum(value >= cutoff for value in variances.values()) for cutoff in cutoffs
    ]
    assert (
        count_matches_per_condition(tile, conditions).tolist()
        == counts_below + counts_above
    )


@pytest.mark.parametrize("span", [1, 2, 3])
def test_multi_chunk_tiles_process_each_triple_once(span):
    tile, variances = make_tile(
        np.random.default_rng(span).integers(0, 30, (90, 3)).tolist(), span
    )
    scores = np.concatenate(list(iter_triple_scores(tile, tile.variance)))
    assert Counter(scores.tolist()) == Counter(
        value * tile.variance.scale for value in variances.values()
    )

    low = tile.variance.at_most(Fraction(300))
    below = [triple for triple, value in variances.items() if value <= 300]
    assert sorted(listed(find_matching_triples(tile, low))) == below
    assert count_matches_per_clause(tile, [[low]]).tolist() == [len(below)]
    assert (
        listed([find_top_k_triples(tile, low, 500)])
        == sorted(below, key=variances.get)[:500]
    )

    for triples in (list(variances), list(variances)[:: len(variances) // 3]):
        scaled_variances = triple_scaled_variances(tile.matrix, np.array(triples).T)
        assert scaled_variances.tolist() == [
            variances[triple] * tile.n**2 for triple in triples
        ]


@given(
    matrices(), st.sampled_from([0.99, 0.6, 0.35, 0.01]), st.sampled_from(HASH_FAMILIES)
)
def test_sketch_projection_estimates_match_brute_force(rows, epsilon, family):
    projections = CountMin(epsilon, family).images(np.array(rows, dtype=object))
    for index, vec in enumerate(rows):
        inner_product = min(
            sum(counter**2 for counter in projection[index])
            for projection in projections
        )
        estimate = Fraction(inner_product, len(vec)) - Fraction(sum(vec), len(vec)) ** 2
        assert estimate == brute_force.estimate(vec, epsilon, family)


def test_sketch_width_is_derived_from_epsilon():
    assert [CountMin(epsilon).width for epsilon in (0.0001, 0.001, 0.002, 0.01)] == [
        27183,
        2719,
        1360,
        272,
    ]


def test_sketch_is_not_lossless_when_hash_multiplier_divides_width():
    multiplier, _ = ROW_HASH_PARAMS[1]
    sketch = CountMin(np.e / (multiplier - 0.5))
    assert sketch.width == multiplier
    assert not sketch.is_lossless(2)
    assert sorted(
        projection.shape[1] for projection in sketch.images(np.array([[1, 2, 3]]))
    ) == [1, 3]


@pytest.mark.parametrize(
    "arguments", [(0,), (1,), (-0.5,), (float("nan"),), (0.1, "other")]
)
def test_rejects_invalid_sketch_parameters(arguments):
    with pytest.raises(ValueError):
        CountMin(*arguments)


@pytest.mark.parametrize(("span", "bound"), [(1, 1), (2, 2), (3, 100), (1, 2**40)])
def test_finds_top_k_triples_with_non_selective_filter(monkeypatch, span, bound):
    monkeypatch.setattr("vecgroups.kernels.triples.BATCH_TRIPLES", 4)
    monkeypatch.setattr("vecgroups.kernels.fans.CHUNK_SCORES", 16)
    tile, variances = make_tile(
        np.random.default_rng(span).integers(bound, size=(24, 4)).tolist(), span
    )
    match_all = tile.variance.at_most(max(variances.values()))
    for k in (1, 25):
        assert (
            listed([find_top_k_triples(tile, match_all, k)])
            == sorted(variances, key=variances.get)[:k]
        )
