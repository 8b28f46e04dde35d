"""Tests for exact and sampled distributions of triple variances."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, combinations, combinations_with_replacement

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.datasets import edge_case_vectors, random_vector_set, write_tables
from vecgroups.operators import distribution, sampling
from vecgroups.operators.tiling import Tiling
from vecgroups.plans import profiling

ROWS = edge_case_vectors()


def sorted_variances(rows):
    by_set = defaultdict(list)
    for (set_id, *_), value in brute_force.variances(rows).items():
        by_set[set_id].append(value)
    return {set_id: sorted(values) for set_id, values in by_set.items()}


@pytest.fixture(scope="module")
def sampled_sets(tmp_path_factory):
    """Return a data directory and each set's exact variances. Two sets have more triples than the sample size."""
    variances = {
        set_id: np.array(values, dtype=float)
        for set_id, values in sorted_variances(ROWS).items()
    }
    rows = list(ROWS)
    for set_id, count in ((100, 300), (101, 220)):
        large_set = random_vector_set(set_id, count - 9, 6) + random_vector_set(
            set_id, 9, 6, 0, 5000, prefix="wild"
        )
        matrix = np.array([vec for _, _, vec in large_set])
        variance_batches = []
        for i, j in combinations(range(count), 2):
            summed = matrix[i] + matrix[j] + matrix[j + 1 :]
            variance_batches.append(
                (6 * (summed**2).sum(axis=1) - summed.sum(axis=1) ** 2) / 36
            )
        variances[set_id] = np.sort(np.concatenate(variance_batches))
        rows += large_set
    return (
        write_tables(tmp_path_factory.mktemp("sampled"), stored_vectors=rows),
        variances,
    )


def test_histogram_aggregates_across_tiles_and_lengths(as_vectors):
    bins = defaultdict(list)
    for set_id, values in sorted_variances(ROWS).items():
        for value in values:
            bins[set_id, math.floor(value).bit_length()].append(float(value))
    actual = distribution.histogram(Tiling(as_vectors(ROWS), block_size=3)).collect()
    assert_same_rows(
        actual,
        [(*key, len(values), values[0], values[-1]) for key, values in bins.items()],
    )


@pytest.mark.parametrize("max_ranked", [1, 100, 10_000])
def test_quantile_thresholds_are_exact_for_any_number_of_refinement_passes(
    as_vectors, max_ranked
):
    per_milles, expected = [1, 10, 333, 500, 1000], []
    for set_id, values in sorted_variances(ROWS).items():
        for per_mille in per_milles:
            tau = values[-(-per_mille * len(values) // 1000) - 1]
            expected.append((set_id, per_mille, float(tau), bisect_right(values, tau)))
    actual_df = distribution.quantile_thresholds(
        Tiling(as_vectors(ROWS), block_size=5), per_milles, max_ranked
    )
    assert_same_rows(actual_df.collect(), expected)


def test_estimated_percentiles_are_within_rank_error_bound(spark, sampled_sets):
    data_dir, variances = sampled_sets
    rows = sorted(profiling.approx_variance_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (key, pct) for key in sorted(variances) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for set_id, pct, n_all, tau in rows:
        assert n_all == len(variances[set_id])
        assert 100 * np.mean(variances[set_id] < tau) <= pct + 0.5
        assert 100 * np.mean(variances[set_id] <= tau) >= pct - 0.5
    assert rows == sorted(rows, key=lambda row: (row.set_id, row.tau))


def test_estimated_counts_are_within_error_bound(spark, sampled_sets):
    data_dir, variances = sampled_sets
    rows = sorted(profiling.approx_threshold_counts(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (key, tau) for key in sorted(variances) for tau in (20, 50, 310, 360, 410)
    ]
    for set_id, tau, n_all, n_estimated in rows:
        n_exact = np.count_nonzero(variances[set_id] <= tau)
        assert n_all == len(variances[set_id])
        assert abs(n_estimated - n_exact) <= max(0.1 * n_exact, 0.0005 * n_all)
    assert rows == sorted(rows, key=lambda row: (row.set_id, row.n_estimated))


def test_length_groups_are_sampled_proportionally(as_vectors):
    # A triple in the large group has variance (10 k)^2, where k is the number of members equal to [0, 20].
    vector_counts = {(0, 0): 500, (0, 20): 2500}
    rows = [
        (1, f"{vec}/{i}", list(vec))
        for vec, count in vector_counts.items()
        for i in range(count)
    ]
    rows += [(1, f"short{i}", [i]) for i in range(1200)]
    counts = [math.comb(2500, k) * math.comb(500, 3 - k) for k in range(4)]
    counts[0] += math.comb(1200, 3)
    tiling = Tiling(as_vectors(rows))
    cumulative_counts = dict(zip([0, 100, 400, 900], accumulate(counts)))

    estimates = sampling.estimate_counts(
        tiling, list(cumulative_counts), 0.1, 0.0005
    ).collect()
    assert {row.tau: row.n_estimated for row in estimates} == pytest.approx(
        cumulative_counts, rel=0.02
    )
    percentiles = sampling.estimate_percentiles(
        tiling, [5, 10, 25, 50], 0.005
    ).collect()
    assert {row.pct: row.tau for row in percentiles} == {
        5: 0,
        10: 100,
        25: 400,
        50: 900,
    }


def test_count_and_rank_error_bounds_hold_for_large_set_with_outliers(spark, tmp_path):
    # The sum of a triple is [0, s], whose variance is (s / 2)^2.
    frequencies = {0: 1500, 9: 7000, 25: 470, 5000: 30}
    rows = [
        (1, f"{value}/{i}", [0, value])
        for value, count in frequencies.items()
        for i in range(count)
    ]
    counts, n_all = Counter(), math.comb(len(rows), 3)
    for values in combinations_with_replacement(frequencies, 3):
        counts[(sum(values) / 2) ** 2] += math.prod(
            math.comb(frequencies[value], values.count(value)) for value in set(values)
        )
    data_dir = write_tables(tmp_path, stored_vectors=rows)

    estimates = profiling.approx_threshold_counts(spark, data_dir).collect()
    for row in estimates:
        n_exact = sum(
            count for variance, count in counts.items() if variance <= row.tau
        )
        assert row.n_all == n_all and abs(row.n_estimated - n_exact) <= max(
            0.1 * n_exact, 0.0005 * n_all
        )
    percentiles = profiling.approx_variance_quantiles(spark, data_dir).collect()
    for row in percentiles:
        n_below = sum(count for variance, count in counts.items() if variance < row.tau)
        assert (
            100 * n_below / n_all - 0.5
            <= row.pct
            <= 100 * (n_below + counts[row.tau]) / n_all + 0.5
        )
    assert (len(estimates), len(percentiles)) == (5, 7)


def test_triples_are_sampled_uniformly_across_blocks(as_vectors):
    # Every triple of distinct powers of two has a unique sum, so the sum identifies the triple.
    tiling = Tiling(
        as_vectors([(1, f"v{k}", [0, 2**k]) for k in range(8)]), block_size=2
    )
    counts = Counter()
    for _, batch_pdf in (
        sampling._sample_triple_batches(tiling, tiling.set_sizes(), 56_000)
        .toPandas()
        .groupby("lot")
    ):
        *members, triples_row = batch_pdf.sort_values(["block", "place"]).itertuples()
        counts.update(
            np.array([member.vec[1] for member in members])[
                np.reshape(triples_row.triples, (3, -1))
            ].sum(axis=0)
        )
    assert (
        len(counts) == math.comb(8, 3)
        and 850 < min(counts.values())
        and max(counts.values()) < 1150
    )


def test_sampling_is_independent_of_row_order(as_vectors):
    rows = random_vector_set(1, 60, 4)
    first, second = (
        sorted(
            sampling.estimate_percentiles(
                Tiling(as_vectors(input_rows), block_size=20), [30, 60], 0.1
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second
