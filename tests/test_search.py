"""Tests for threshold searches on groups that are split into many tiles."""

from collections import Counter
from fractions import Fraction
from itertools import product
from operator import ge, le

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, run_statement
from tests.datasets import edge_case_vectors, random_vector_set
from vecgroups.functions.countmin import HASH_FAMILIES, CountMin
from vecgroups.operators import sketch_quality
from vecgroups.operators.counting import count_by_member, count_by_search
from vecgroups.operators.requests import process_requests
from vecgroups.operators.search import (
    HIGH,
    LOW,
    MARGINS,
    NO_MARGIN,
    OWN_MASS,
    SET_MASS,
    SIDES,
    Search,
    find_by_sketch,
    find_triple_sums,
    find_triples,
    to_sketch_tiling,
)
from vecgroups.operators.sketch_store import SketchStore
from vecgroups.operators.tiling import Tiling
from vecgroups.plans.inputs import stored_vectors
from vecgroups.sources.tables import read_table

ROWS = edge_case_vectors()
SIGNED_ROWS = random_vector_set(1, 13, 30, -20, 24) + random_vector_set(
    1, 4, 5, 0, 9, prefix="w"
)


@pytest.fixture(scope="module")
def tiling(as_vectors):
    return Tiling(as_vectors(ROWS), block_size=3)


@pytest.mark.parametrize(("side", "passes"), [(LOW, le), (HIGH, ge)])
def test_threshold_is_inclusive_on_both_sides(tiling, side, passes):
    taus = [0, 20, 50, 410, 200000, 1000000]
    variances = brute_force.variances(ROWS)
    assert set(taus) <= set(variances.values())
    expected = Counter()
    for ((set_id, *_), variance), tau in product(variances.items(), taus):
        expected[set_id, tau] += passes(variance, tau)
    counts = count_by_search(tiling, [Search(tau, side) for tau in taus]).collect()
    assert {(row.set_id, row.tau): row.n_triples for row in counts} == dict(expected)


def test_supports_fractional_thresholds(as_vectors):
    rows = [(1, "a", [0] * 10), (1, "b", [0] * 10), (1, "c", [1] + [0] * 9)]
    tiling = Tiling(as_vectors(rows))
    assert [find_triples(tiling, Search(tau)).count() for tau in (0.0899999, 0.09)] == [
        0,
        1,
    ]


def test_search_is_invariant_to_shift_and_negation(as_vectors):
    rows = random_vector_set(1, 15, 4)
    transformed = [
        (key, vec_id, [2 * 10**9 - 10**8 * k - x for x in vec])
        for k, (key, vec_id, vec) in enumerate(rows)
    ]
    expected, actual = (
        find_triples(Tiling(as_vectors(data)), Search(900)).collect()
        for data in (rows, transformed)
    )
    assert expected and sorted(expected) == sorted(actual)


@pytest.mark.parametrize(
    ("family", "margin"), [("affine", SET_MASS), ("prime", OWN_MASS)]
)
def test_sketches_are_built_before_shuffle_and_return_same_triples(
    as_vectors, family, margin
):
    search = Search(200, HIGH, CountMin(0.5, family), margin)
    tiling = Tiling(as_vectors(SIGNED_ROWS), block_size=4)
    shuffled = (
        to_sketch_tiling(tiling, [search])
        .tiles()
        .selectExpr("n", "size(vec)")
        .distinct()
        .collect()
    )
    assert dict(shuffled) == {5: 5, 30: 6 * len(search.sketch.distinct_rows)}
    expected = find_triples(tiling, search).drop("variance").collect()
    assert expected and sorted(find_by_sketch(tiling, search).collect()) == sorted(
        expected
    )


def test_sums_and_member_counts(tiling):
    sums = brute_force.sums(ROWS)
    variances = brute_force.variances(ROWS)
    high_triples = [
        triple for triple, variance in variances.items() if variance >= 10**6
    ]
    actual = find_triple_sums(tiling, Search(10**6, HIGH)).collect()
    assert_same_rows(
        actual,
        [(*triple, sums[triple], float(variances[triple])) for triple in high_triples],
    )

    expected_counts = Counter(
        (set_id, vec_id) for set_id, *ids in high_triples for vec_id in ids
    )
    counts = count_by_member(tiling, {"n_high": Search(10**6, HIGH)}).collect()
    assert_same_rows(
        counts,
        [
            (set_id, vec_id, expected_counts[set_id, vec_id])
            for set_id, vec_id, _ in ROWS
        ],
    )


@pytest.mark.parametrize(
    ("family", "margin", "side"), list(product(HASH_FAMILIES, MARGINS, SIDES))
)
def test_sketch_searches(as_vectors, family, margin, side):
    tau, epsilon = 200, Fraction(3, 10)
    mean_mass = Fraction(sum(sum(vec) for _, _, vec in SIGNED_ROWS), len(SIGNED_ROWS))
    sums, expected = brute_force.sums(SIGNED_ROWS), []
    for triple, vec in sums.items():
        mass = {SET_MASS: 3 * mean_mass, OWN_MASS: sum(vec), NO_MARGIN: 0}[margin]
        estimate = brute_force.estimate(vec, epsilon, family)
        cutoff = tau + epsilon * mass**2 / len(vec)
        if estimate <= cutoff if side == LOW else estimate >= cutoff:
            expected.append(
                (
                    *triple,
                    float(estimate),
                    float(cutoff),
                    float(brute_force.variance(vec)),
                )
            )
    assert 0 < len(expected) < len(sums)

    search = Search(tau, side, CountMin(float(epsilon), family), margin)
    tiling = Tiling(as_vectors(SIGNED_ROWS), block_size=4)
    assert_same_rows(find_triples(tiling, search).collect(), expected)
    assert count_by_search(tiling, [search]).first().n_triples == len(expected)


@pytest.mark.parametrize(("family", "side"), list(product(HASH_FAMILIES, SIDES)))
def test_sketch_store_matches_sketch_search_on_source_vectors(
    spark, as_vectors, tmp_path, family, side
):
    vectors = as_vectors([*SIGNED_ROWS, (1, "zeros", [0] * 30)])
    sketch = CountMin(0.3, family)
    SketchStore.build(vectors, sketch, f"{tmp_path}/store")
    actual = SketchStore.open(spark, f"{tmp_path}/store").find_triples(
        200, side, block_size=4
    )
    expected = find_triples(Tiling(vectors), Search(200, side, sketch)).drop("variance")
    assert actual.filter("id3 = 'zeros'").count() > 0
    assert_same_rows(actual.collect(), expected.collect())


def test_estimate_errors_are_aggregated_across_tiles_and_lengths(as_vectors):
    expected = []
    for family in HASH_FAMILIES:
        errors = [
            abs(brute_force.estimate(vec, 0.3, family) - brute_force.variance(vec))
            for vec in brute_force.sums(SIGNED_ROWS).values()
        ]
        expected.append(
            (
                1,
                family,
                0.3,
                len(errors),
                float(sum(errors) / len(errors)),
                float(max(errors)),
            )
        )
    tiling = Tiling(as_vectors(SIGNED_ROWS), block_size=4)
    actual = sketch_quality.estimate_errors(
        tiling, [CountMin(0.3, family) for family in HASH_FAMILIES]
    )
    assert_same_rows(actual.collect(), expected)


def test_set_with_many_requests_is_searched_in_shards(spark, awkward_dir):
    requests = read_table(spark, awkward_dir, "search_requests")
    vectors = stored_vectors(spark, awkward_dir)
    actual = process_requests(requests, vectors, searches_per_tile=2, block_size=4)
    expected = run_statement("run_search_requests", awkward_dir)
    assert_same_rows(actual.collect(), (row.values() for row in expected.to_pylist()))


@pytest.mark.parametrize("arguments", [{"side": "LOW"}, {"margin": "wide"}])
def test_rejects_invalid_side_or_margin(arguments):
    with pytest.raises(ValueError):
        Search(1, **arguments)
