"""Tests for splitting groups into tiles and distributing the tiles across tasks."""

from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.datasets import as_table, edge_case_vectors, random_vector_set
from vecgroups.operators import skew
from vecgroups.operators import tiling as tiling_module
from vecgroups.operators.listed import map_listed_sums
from vecgroups.operators.pairs import variance_terms
from vecgroups.operators.search import Search, find_triples
from vecgroups.operators.tiling import MIN_BLOCK_VECTORS, Tiling

MATCH_ALL_SEARCH = Search(10**30)
ROWS = edge_case_vectors()


@pytest.mark.parametrize("block_size", [1, 2, 5, None])
def test_every_triple_is_covered_once(as_vectors, block_size):
    triples_df = find_triples(
        Tiling(as_vectors(ROWS), block_size=block_size), MATCH_ALL_SEARCH
    )
    assert_same_rows(
        triples_df.collect(),
        brute_force.low_variance_triples(ROWS, MATCH_ALL_SEARCH.tau),
    )


def test_every_pair_is_covered_once(as_vectors):
    pairs_df = variance_terms(Tiling(as_vectors(ROWS), block_size=3)).select(
        "set_id", "id1", "id2", "dot"
    )
    expected = [
        (set_id, a, b, sum(x * y for x, y in zip(group[a], group[b])))
        for (set_id, _), group in brute_force.groups(ROWS).items()
        for a, b in combinations(sorted(group), 2)
    ]
    assert_same_rows(pairs_df.collect(), expected)


@pytest.mark.parametrize("block_size", [1, 2, None])
def test_incremental_search_covers_only_triples_with_new_vectors(
    as_vectors, block_size
):
    new_ids = {"A", "007", "ab", "v0", "x1", "x2", "x3", *(f"t{k}" for k in range(8))}
    vectors_df = as_vectors(ROWS).withColumn("new", col("id").isin(new_ids))
    triples_df = find_triples(
        Tiling(vectors_df, fresh="new", block_size=block_size), MATCH_ALL_SEARCH
    )
    expected = [
        row
        for row in brute_force.low_variance_triples(ROWS, MATCH_ALL_SEARCH.tau)
        if new_ids & set(row[1:4])
    ]
    assert_same_rows(triples_df.collect(), expected)


def test_large_input_code_paths_return_same_triples(as_vectors, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(tiling_module, "TASK_ELEMENTS", 20_000)
    triples_df = find_triples(Tiling(as_vectors(ROWS), block_size=3), MATCH_ALL_SEARCH)
    assert_same_rows(
        triples_df.collect(),
        brute_force.low_variance_triples(ROWS, MATCH_ALL_SEARCH.tau),
    )


def test_highly_replicated_vectors_are_downcast_losslessly(as_vectors, monkeypatch):
    monkeypatch.setattr(tiling_module, "TASK_ELEMENTS", 50)
    boundaries = {
        "vec_tinyint": [-128, 127],
        "vec_smallint": [-32768, -129, 128, 32767],
        "vec": [-(2**31), -32769, 32768],
    }
    rows = [
        (1, str(value), [value, 1, 0])
        for values in boundaries.values()
        for value in values
    ]
    tiling = Tiling(as_vectors(rows), block_size=2)
    replicas = tiling.tiles().collect()
    assert {
        column: sorted({row[column][0] for row in replicas if row[column]})
        for column in boundaries
    } == boundaries
    assert_same_rows(
        find_triples(tiling, MATCH_ALL_SEARCH).collect(),
        brute_force.low_variance_triples(rows, MATCH_ALL_SEARCH.tau),
    )


def test_skewed_set_is_partitioned_evenly_into_bounded_tiles(as_vectors):
    tiling = Tiling(
        as_vectors(random_vector_set(1, 2000, 2) + random_vector_set(2, 40, 2))
    )

    def describe_tile(tile):
        yield {"size": len(tile), "partition": TaskContext.get().partitionId()}

    tiles = tiling.map(describe_tile, "size int, partition int").collect()
    assert [tile.size for tile in tiles if tile.set_id == 2] == [40]
    assert max(tile.size for tile in tiles) < 3.3 * MIN_BLOCK_VECTORS
    tiles_per_task = Counter(tile.partition for tile in tiles if tile.set_id == 1)
    assert len(tiles_per_task) == min(tiling.tasks(), tiles_per_task.total())
    assert max(tiles_per_task.values()) - min(tiles_per_task.values()) <= 1


def test_bundling_blocks_reduces_replication(as_vectors):
    tiling = Tiling(as_vectors(random_vector_set(1, 400, 2)), block_size=10)
    # The 40 blocks are grouped into 14 bundles. Without bundling, each vector would be replicated to 781 tiles.
    assert tiling.tiles().count() == 400 * (1 + 13 + 13 * 12 // 2)


def test_expensive_search_uses_one_task_per_bundle_combination(
    spark, as_vectors, monkeypatch
):
    monkeypatch.setattr(tiling_module, "TASK_COMBINATIONS", 0.5)
    tiling = Tiling(as_vectors(random_vector_set(1, 240, 2)), block_size=20)
    tiles_df = tiling.map(
        lambda tile: [{"partition": TaskContext.get().partitionId()}], "partition int"
    )

    # The 12 blocks are grouped into 6 bundles.
    n_tiles, n_combinations = (
        sum(comb(count, size) for size in (1, 2, 3)) for count in (12, 6)
    )
    assert (
        n_combinations
        <= tiles_df.rdd.getNumPartitions()
        < n_combinations + spark.sparkContext.defaultParallelism
    )
    tiles_per_task = Counter(tile.partition for tile in tiles_df.collect())
    assert (len(tiles_per_task), tiles_per_task.total()) == (n_combinations, n_tiles)


def test_listed_triples_are_summed_in_bounded_shards(spark, as_vectors):
    sums = list(brute_force.sums(ROWS).items())
    sums += sums[:1] * 500
    entries = [(entry_id, *triple) for entry_id, (triple, _) in enumerate(sums)]
    actual = map_listed_sums(
        spark.createDataFrame(as_table("listed_triples", entries)),
        as_vectors(ROWS),
        lambda matrix: [{"summed": matrix, "together": len(matrix)}],
        "summed array<bigint>, together int",
        entries_per_shard=50,
    ).collect()
    assert_same_rows(
        [(row.entry_id, row.summed) for row in actual],
        enumerate(vec for _, vec in sums),
    )
    assert max(row.together for row in actual) < 100


def test_float_vectors_are_rejected(spark):
    with pytest.raises(TypeError, match="quantise"):
        Tiling(spark.sql("SELECT 1 AS set_id, 'a' AS id, array(0.5D) AS vec"))


def test_search_plan_has_one_shuffle_and_no_cross_join(as_vectors, capsys):
    find_triples(Tiling(as_vectors(ROWS), block_size=4), Search(20)).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Exchange") == 1
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
