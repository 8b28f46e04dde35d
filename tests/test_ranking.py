"""Tests for the lowest-variance triples per set, vector and pair, including ties and near-ties across tiles."""

from collections import defaultdict
from itertools import combinations

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.datasets import edge_case_vectors
from vecgroups.operators import completion, ranking
from vecgroups.operators.tiling import Tiling

ROWS = edge_case_vectors()
TRIPLES_BY_VARIANCE = sorted(
    (variance, triple) for triple, variance in brute_force.variances(ROWS).items()
)


@pytest.mark.parametrize("count", [1, 25])
def test_lowest_triples(as_vectors, count):
    by_set = defaultdict(list)
    for variance, (set_id, *ids) in TRIPLES_BY_VARIANCE:
        by_set[set_id].append((set_id, len(by_set[set_id]) + 1, *ids, float(variance)))
    actual = ranking.lowest_triples(Tiling(as_vectors(ROWS), block_size=3), count)
    assert_same_rows(
        actual.collect(), [row for rows in by_set.values() for row in rows[:count]]
    )


@pytest.mark.parametrize("block_size", [2, 5])
def test_best_partners(as_vectors, block_size):
    candidates = defaultdict(list)
    for variance, (set_id, *ids) in TRIPLES_BY_VARIANCE:
        for vec_id in ids:
            candidates[set_id, vec_id].append(
                (variance, *(other for other in ids if other != vec_id))
            )
    expected = [
        (*key, *min(partners)[1:], float(min(partners)[0]))
        for key, partners in candidates.items()
    ]
    assert_same_rows(
        ranking.best_partners(
            Tiling(as_vectors(ROWS), block_size=block_size)
        ).collect(),
        expected,
    )


def test_best_completions(spark, as_vectors, monkeypatch):
    monkeypatch.setattr(completion, "MAX_BLOCK_VECTORS", 7)
    candidates = defaultdict(list)
    for variance, (set_id, *ids) in TRIPLES_BY_VARIANCE:
        for pair in combinations(ids, 2):
            (third,) = set(ids) - set(pair)
            candidates[set_id, *pair].append((variance, third))
            candidates[set_id, *reversed(pair)].append((variance, third))
    expected = [
        (*pair, min(thirds)[1], float(min(thirds)[0]))
        for pair, thirds in candidates.items()
    ]
    unmatched_pairs = [
        (1, "A", "A"),
        (1, "A", None),
        (1, "A", "?"),
        (1, "A", "short0"),
        (10, "v0", "v1"),
    ]
    expected += [(*pair, None, None) for pair in unmatched_pairs]

    pairs = spark.createDataFrame(
        [row[:3] for row in expected], "set_id bigint, id_a string, id_b string"
    )
    assert_same_rows(
        completion.find_best_completions(
            pairs, Tiling(as_vectors(ROWS), block_size=3)
        ).collect(),
        expected,
    )
