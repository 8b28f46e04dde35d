"""Tests for pools (connected components), disjoint triples and full arrangements."""

import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.datasets import (
    edge_case_vectors,
    chained_vector_set,
    random_vector_set,
    write_tables,
)
from vecgroups.operators import arrangement, disjoint
from vecgroups.operators.arrangement import arrange
from vecgroups.operators.components import merge_components_by_joins
from vecgroups.operators.disjoint import disjoint_triples
from vecgroups.operators.pools import find_pools
from vecgroups.operators.search import Search
from vecgroups.operators.tiling import Tiling
from vecgroups.plans import selection
from vecgroups.sources.workspace import get_checkpoint_dir

ROWS = edge_case_vectors() + random_vector_set(50, 32, 5)


@pytest.mark.parametrize("max_local_blocks", [1, 3, 100])
def test_pools(as_vectors, max_local_blocks):
    rows = ROWS + chained_vector_set(60, 18, length=6)
    pools = {(set_id, vec_id): {vec_id} for set_id, vec_id, _ in rows}
    for set_id, *ids, _ in brute_force.low_variance_triples(rows, 50):
        merged = set().union(*(pools[set_id, vec_id] for vec_id in ids))
        pools |= {(set_id, vec_id): merged for vec_id in merged}
    actual = find_pools(
        Tiling(as_vectors(rows), block_size=6), Search(50), max_local_blocks
    )
    assert_same_rows(
        actual.collect(), [(*key, min(pool), len(pool)) for key, pool in pools.items()]
    )
    assert len(pools[60, "c0"]) == 37


def test_joins_merge_long_paths(spark):
    paths = {1: list(range(200)), 2: random.Random(0).sample(range(5, 105), 100)}
    edges = [
        (set_id, max(edge), min(edge))
        for set_id, path in paths.items()
        for edge in zip(path, path[1:])
    ]
    merged = merge_components_by_joins(
        spark.createDataFrame(edges, "set_id int, id int, root int"), ["set_id"]
    )
    expected = [
        (set_id, node, min(path))
        for set_id, path in paths.items()
        for node in sorted(path)[1:]
    ]
    assert_same_rows(merged.collect(), expected)


def greedy_scan(rows, tau):
    used, selected = set(), []
    for variance, (set_id, *ids) in sorted(
        (variance, key) for key, variance in brute_force.variances(rows).items()
    ):
        members = {(set_id, vec_id) for vec_id in ids}
        if variance <= tau and not members & used:
            used |= members
            selected.append((set_id, *ids, float(variance)))
    return selected


@pytest.mark.parametrize(
    ("block_size", "budget"), [(None, 10**6), (None, 25), (5, 10**6), (8, 30)]
)
def test_disjoint_triples_match_greedy_scan(as_vectors, block_size, budget):
    actual = disjoint_triples(
        Tiling(as_vectors(ROWS), block_size=block_size), 410, budget
    )
    assert_same_rows(actual.collect(), greedy_scan(ROWS, 410))


@pytest.mark.parametrize(
    ("block_size", "budget"), [(None, 10**6), (None, 8), (6, 60), (6, 10**6), (12, 8)]
)
def test_selection_of_shift_equivalent_vectors_matches_greedy_scan(
    as_vectors, block_size, budget
):
    rng, rows = random.Random(4), []
    for set_id in range(40):
        base_vectors = [
            [rng.randrange(-2, 3) for _ in range(3)] for _ in range(rng.randint(1, 8))
        ]
        for offset in rng.sample(range(100), rng.randint(4, 22)):
            rows.append(
                (
                    set_id,
                    f"v{offset}",
                    [
                        x + offset
                        for x in rng.choice(base_vectors + base_vectors[:1] * 2)
                    ],
                )
            )
    actual = disjoint_triples(
        Tiling(as_vectors(rows), block_size=block_size), 3, budget
    )
    assert_same_rows(actual.collect(), greedy_scan(rows, 3))


def test_thousands_of_constant_vectors_take_one_pass(spark, tmp_path, monkeypatch):
    passes = []
    original_one_pass = disjoint._one_pass
    sizes = (600, 3000)
    monkeypatch.setattr(
        disjoint,
        "_one_pass",
        lambda *args: passes.append(1) or original_one_pass(*args),
    )
    rows = [(size, f"{k:04}", [k] * 20) for size in sizes for k in range(size)]
    actual = selection.disjoint_low_triples(
        spark, write_tables(tmp_path, stored_vectors=rows)
    ).collect()
    expected = [
        (size, *(f"{k + i:04}" for i in range(3)), 0.0)
        for size in sizes
        for k in range(0, size, 3)
    ]
    assert (sorted(actual), len(passes)) == (expected, 1)


def test_selection_task_reads_few_shift_equivalent_vectors_and_returns_runs(
    as_vectors, monkeypatch
):
    row_counts = []
    original_map_parts = disjoint.map_parts

    def map_parts_spy(df, *args, **kwargs):
        result = original_map_parts(df, *args, **kwargs)
        row_counts.append((df.count(), result.count()))
        return result

    monkeypatch.setattr(disjoint, "map_parts", map_parts_spy)
    rows = [(1, f"{k:05}", [k, k]) for k in range(33_001)]
    actual = (
        disjoint_triples(Tiling(as_vectors(rows)), 0)
        .select("id1", "id2", "id3")
        .collect()
    )
    assert sorted(actual) == [
        tuple(f"{k + i:05}" for i in range(3)) for k in range(0, 33_000, 3)
    ]
    ((n_read, n_returned),) = row_counts
    assert n_read < 300 and n_returned == 1


@pytest.mark.parametrize("budget", [10**6, 40])
def test_ties_between_equivalence_classes_break_by_id_beyond_initial_ids(
    as_vectors, monkeypatch, budget
):
    monkeypatch.setattr(disjoint, "_FIRST_TWIN_IDS", 1)
    rng = random.Random(6)
    rows = [
        (1, f"v{k}", [k, k + rng.choice([-1, 0, 0, 1])]) for k in range(70)
    ] + random_vector_set(2, 30, 5)
    actual = disjoint_triples(Tiling(as_vectors(rows), block_size=20), 410, budget)
    assert_same_rows(actual.collect(), greedy_scan(rows, 410))


def test_ties_among_non_equivalent_vectors_take_two_passes(as_vectors, monkeypatch):
    passes = []
    original_one_pass = disjoint._one_pass
    size = 300
    monkeypatch.setattr(
        disjoint,
        "_one_pass",
        lambda *args: passes.append(1) or original_one_pass(*args),
    )
    one_hot = [
        (1, f"{k:03}", [int(k == pos) for pos in range(size)]) for k in range(size)
    ]
    actual = (
        disjoint_triples(Tiling(as_vectors(one_hot)), 1)
        .select("id1", "id2", "id3")
        .collect()
    )
    assert (sorted(actual), len(passes)) == (
        [tuple(f"{k + i:03}" for i in range(3)) for k in range(0, size, 3)],
        2,
    )


@pytest.mark.parametrize(("unit", "tau"), [(1, 0.2), (1, 5), (2**31 - 1, 10**30)])
def test_tied_group_is_resolved_without_enumerating_triples(as_vectors, unit, tau):
    rng = random.Random(5)
    rows = [
        (set_id, f"v{k}", [unit * rng.randrange(2) for _ in range(9)])
        for set_id in range(2)
        for k in range(41)
    ]
    actual = disjoint_triples(Tiling(as_vectors(rows)), tau, candidates_per_pass=1)
    assert_same_rows(actual.collect(), greedy_scan(rows, tau))


def test_converged_groups_skip_later_rounds_and_checkpoints_are_released(
    spark, tmp_path, monkeypatch
):
    active_sets, original_meet = [], arrangement._meet

    def meet_spy(assignments, *args):
        active_sets.append(
            {row.set_id for row in assignments.select("set_id").collect()}
        )
        return original_meet(assignments, *args)

    monkeypatch.setattr(arrangement, "_meet", meet_spy)
    monkeypatch.setattr(arrangement, "BLOCK_VECTORS", 9)
    rows = (
        random_vector_set(1, 17, 5)
        + random_vector_set(2, 22, 1)
        + random_vector_set(3, 34, 5)
    )
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).rglob("rdd-*"))
    arranged = selection.partition_into_triples(
        spark, write_tables(tmp_path, stored_vectors=rows)
    ).collect()
    for (set_id, _), vectors in brute_force.groups(rows).items():
        assert_valid_group(
            vectors, {row.id: row for row in arranged if row.set_id == set_id}
        )
    assert (active_sets[0], active_sets[1], active_sets[-1]) == ({1, 2, 3}, {2, 3}, {3})
    assert (
        len(set(Path(get_checkpoint_dir(spark)).rglob("rdd-*")) - checkpoints_before)
        == 1
    )


@pytest.mark.parametrize("block_size", [None, 6])
def test_arrangement_is_locally_optimal_under_swaps(as_vectors, block_size):
    arranged = sorted(arrange(as_vectors(ROWS), block_size).collect())
    assert [row[:2] for row in arranged] == sorted(row[:2] for row in ROWS)
    assignments = {(row.set_id, row.id): row for row in arranged}
    for (set_id, _), vectors in brute_force.groups(ROWS).items():
        assert_valid_group(
            vectors, {vec_id: assignments[set_id, vec_id] for vec_id in vectors}
        )


def test_arrangement_is_independent_of_row_order(as_vectors):
    assert sorted(arrange(as_vectors(ROWS)).collect()) == sorted(
        arrange(as_vectors(ROWS[::-1])).collect()
    )


def assert_valid_group(vectors, assignments):
    members = defaultdict(set)
    for vec_id, row in assignments.items():
        members[row.triple_id].add(vec_id)
    assert len(members[None]) == len(vectors) % 3

    def cost(ids):
        return (
            brute_force.variance(brute_force.summed(map(vectors.get, ids)))
            if len(ids) == 3
            else 0
        )

    for row in assignments.values():
        ids = members[row.triple_id]
        if row.triple_id is None:
            assert row.variance is None
        else:
            assert (len(ids), min(ids), float(cost(ids))) == (
                3,
                row.triple_id,
                row.variance,
            )
    for pair in combinations(vectors, 2):
        left, right = (members[assignments[vec_id].triple_id] for vec_id in pair)
        if left is not right:
            assert 100 * (cost(left ^ set(pair)) + cost(right ^ set(pair))) >= 99 * (
                cost(left) + cost(right)
            )
