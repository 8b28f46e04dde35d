"""Large fans are prefiltered with quantised weights, which must reduce work without changing results."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from vecgroups.kernels.fans import Fan
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import count_matches_per_clause, find_matching_triples


def make_tile(matrix, span):
    ids = np.arange(len(matrix))
    batch = pa.record_batch({"id": ids, "vec": matrix.tolist(), "block": ids % span})
    return Tile(batch, matrix.shape[1], group_blocks=span)


def scaled_variances(matrix, triples):
    """Return the variance of each triple's sum, scaled by ``n^2``."""
    sums = matrix[triples].sum(axis=1)
    return matrix.shape[1] * (sums * sums).sum(axis=1) - sums.sum(axis=1) ** 2


def listed(tile, condition):
    return sorted(
        triple
        for batch in find_matching_triples(tile, condition)
        for triple in batch.T.tolist()
    )


def test_finds_rare_triples_in_large_tile_without_summing_full_precision_weights(
    monkeypatch,
):
    directions = np.random.default_rng(0).normal(size=(1200, 64))
    matrix = np.floor(
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(int)
    tile = make_tile(matrix, 3)
    condition = tile.variance.at_most(Fraction(27000))
    (expected_count,) = count_matches_per_clause(tile, [[condition]])
    sum_counts, original_chunks = [], Fan.chunks
    monkeypatch.setattr(
        Fan,
        "chunks",
        lambda fan: sum_counts.append(fan.sizes().sum()) or original_chunks(fan),
    )

    matches = listed(tile, condition)
    assert len(matches) == len(np.unique(matches, axis=0)) == expected_count > 0
    assert scaled_variances(matrix, matches).max() <= 27000 * tile.n**2
    assert sum(sum_counts) == 0


@pytest.mark.parametrize("span", [1, 2, 3])
@pytest.mark.parametrize(
    ("bound", "outlier"), [(2, 1), (1000, 1), (1000, 10**4), (2**26, 1), (2**62, 1)]
)
@pytest.mark.parametrize(
    "settings", [{}, {"LOOKUP_COST": 0}, {"LOOKUP_COST": 0, "ROUNDED_BITS": 3}]
)
def test_quantisation_preserves_matching_triples(
    monkeypatch, span, bound, outlier, settings
):
    # These keys must match the sieve constants, now named ROUND_FROM_PAIRS, CHUNK_SUMS and ROUNDED_BITS.
    for name, value in {"ROUND_FROM_PAIRS": 0, "CHUNK_SUMS": 500, **settings}.items():
        monkeypatch.setattr(f"vecgroups.kernels.sieve.{name}", value)
    matrix = np.random.default_rng(span).integers(-bound, bound, (31, 5))
    matrix[0] *= outlier
    matrix[1], matrix[2] = -matrix[0], matrix[3]
    triples = np.array(
        [
            ids
            for ids in combinations(range(len(matrix)), 3)
            if len({k % span for k in ids}) == span
        ]
    )
    tile = make_tile(matrix, span)
    scaled_vars = scaled_variances(matrix.astype(object), triples)
    boundaries = np.sort(scaled_vars)[[0, 10, len(scaled_vars) // 2, -10, -1]]

    for cutoff in [
        *boundaries,
        *(boundaries - 1),
        *(boundaries + 1),
        10**60,
        -(10**60),
    ]:
        tau = Fraction(cutoff, tile.n**2)
        assert (
            listed(tile, tile.variance.at_most(tau))
            == triples[scaled_vars <= cutoff].tolist()
        )
        assert (
            listed(tile, tile.variance.at_least(tau))
            == triples[scaled_vars >= cutoff].tolist()
        )
