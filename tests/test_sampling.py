"""Tests that sampling preserves data locality and runs in parallel across tasks."""

import math

import numpy as np
import pytest

from vecgroups.operators import sampling
from vecgroups.operators.tiling import Tiling


@pytest.fixture
def many_sets(as_vectors):
    rng = np.random.default_rng(0)
    return as_vectors(
        [
            (k // 30, f"v{k % 30}", rng.integers(30, size=6).tolist())
            for k in range(40 * 30)
        ]
    )


@pytest.fixture
def saved_lots(monkeypatch):
    checkpoints, original_settle = [], sampling.settle

    def settle_spy(df):
        checkpoints.append(original_settle(df))
        return checkpoints[-1]

    monkeypatch.setattr(sampling, "settle", settle_spy)
    return checkpoints


def test_single_task_set_is_sampled_without_checkpointing(many_sets, saved_lots):
    rows = sampling.estimate_counts(Tiling(many_sets), [-1, 10**6], 0.5, 0.1).collect()
    assert (
        sorted((row.tau, row.n_estimated) for row in rows)
        == [(-1, 0)] * 40 + [(10**6, math.comb(30, 3))] * 40
    )
    assert not saved_lots


def test_split_sets_are_sampled_across_multiple_partitions(many_sets, saved_lots):
    assert (
        sampling.estimate_percentiles(
            Tiling(many_sets, block_size=10), [50], 0.1
        ).count()
        == 40
    )
    (samples,) = saved_lots
    assert samples.selectExpr("spark_partition_id()").distinct().count() > 2
