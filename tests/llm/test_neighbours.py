"""Tests for NN-descent against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.classes import expected_component_ids
from tests.llm.samples import collect_sorted
from vecgroups.llm import neighbour_tiles, neighbours
from vecgroups.llm.neighbours import NNDescentConfig, near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(n_singletons, cluster_sizes, noise):
    """Generate random singletons and clusters of noisy copies; noise=0.14 links about half of a cluster's pairs."""
    rng = np.random.default_rng(10)
    clusters = [
        rng.normal(size=48) + noise * rng.normal(size=(size, 48))
        for size in cluster_sizes
    ]
    return rng.permutation(np.vstack([rng.normal(size=(n_singletons, 48)), *clusters]))


def brute_force_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)


def run_neighbour_search(spark, vectors, config):
    df = spark.createDataFrame(
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    return collect_sorted(near_duplicate_vectors(df, config), "vec_id")


@pytest.fixture
def small_tiles(monkeypatch):
    for module in (neighbours, neighbour_tiles):
        monkeypatch.setattr(module, "TILE_ROWS", 32)


@pytest.mark.parametrize("max_neighbours", [16, 512])
def test_recovers_clusters_larger_than_neighbour_lists_and_tiles(
    spark, small_tiles, max_neighbours
):
    vectors = make_clustered_vectors(1000, [300, 40, *[2] * 100], noise=0.07)
    adjacency = brute_force_adjacency(vectors)
    rows = run_neighbour_search(
        spark, vectors, NNDescentConfig(max_neighbours=max_neighbours, target_recall=1)
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == expected_component_ids(
        len(rows), np.argwhere(adjacency)
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_finds_cross_cluster_links_when_neighbour_lists_are_full(spark):
    centres = make_clustered_vectors(0, [3], noise=0.1)
    vectors = np.repeat(centres, 100, axis=0) + 0.01 * np.random.default_rng(11).normal(
        size=(300, 48)
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert expected.min() > 200
    assert [
        (row.n_links, row.component_id)
        for row in run_neighbour_search(spark, vectors, NNDescentConfig())
    ] == [(n, 0) for n in expected]


def make_bridged_clusters(n_pairs, size):
    """Generate pairs of tight clusters, each pair connected by a single bridge link."""
    rng, pairs = np.random.default_rng(12), []
    angles = np.array([*[0] * size, 0.05, 0.24, *[0.29] * size])
    for _ in range(n_pairs):
        plane = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        pairs.append(np.stack([np.cos(angles), np.sin(angles)], axis=1) @ plane)
    return np.vstack(pairs) + 1e-4 * rng.normal(size=(n_pairs * len(angles), 48))


def test_single_link_merges_multi_tile_clusters_with_full_neighbour_lists(
    spark, small_tiles
):
    vectors = make_bridged_clusters(6, 80)
    adjacency = brute_force_adjacency(vectors)
    rows = run_neighbour_search(spark, vectors, NNDescentConfig())
    assert adjacency[:81, 81:].sum() == 1
    assert [row.component_id for row in rows] == expected_component_ids(
        len(rows), np.argwhere(adjacency)
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()


def test_finds_cross_component_links_without_neighbour_lists(spark, small_tiles):
    rows = [
        ("", node, node // 81, vector)
        for node, vector in enumerate(make_bridged_clusters(3, 80).tolist())
    ]
    nodes_df = spark.createDataFrame(
        rows, "space string, node bigint, root bigint, vector array<double>"
    )
    links_df = neighbour_tiles.find_cross_component_links(
        nodes_df.filter("root IN (0, 3)"), nodes_df, 0.98
    )
    assert set(links_df.collect()) == {(0, 1), (3, 2)}


def count_links_within_groups(spark, monkeypatch, clusters):
    """Return per-node (link count, linked row count) with two rows per node, and the fringe tile row count."""
    captured = []
    fringe_tiles = neighbour_tiles._fringe_tiles
    monkeypatch.setattr(
        neighbour_tiles,
        "_fringe_tiles",
        lambda df: captured.append(fringe_tiles(df)) or captured[-1],
    )
    nodes = enumerate(
        (root, vector)
        for root, cluster in enumerate(clusters)
        for vector in cluster.tolist()
    )
    schema = "node bigint, n_copies bigint, root bigint, vector array<double>"
    members_df = spark.createDataFrame(
        [(node, 2, *rest) for node, rest in nodes], schema
    )
    counts = collect_sorted(
        neighbour_tiles.count_intra_component_links(members_df, 0.98), "node"
    )
    return [(row.n_found, row.n_rows) for row in counts], captured[0].count()


def test_tight_cluster_is_compared_only_with_its_outliers(
    spark, small_tiles, monkeypatch
):
    cluster = np.vstack(
        [
            make_clustered_vectors(0, [1000], noise=0.03),
            make_clustered_vectors(0, [5], noise=0.2),
        ]
    )
    counts, n_tile_rows = count_links_within_groups(spark, monkeypatch, [cluster])
    assert counts == [(n, 2 * n) for n in brute_force_adjacency(cluster).sum(axis=1)]
    assert len(cluster) < n_tile_rows < 1.2 * len(cluster)


def test_link_counts_are_exact_for_core_fringe_and_mixed_clusters(
    spark, small_tiles, monkeypatch
):
    tight_cluster = make_clustered_vectors(0, [80], noise=0.01)
    angles = np.linspace(-0.3, 0.3, 101)
    arc = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    zero_mean_cluster = np.array([[1.0, 0.0], [2.0, 0.0], [-1.0, 0.0], [-2.0, 0.0]])
    clusters = [
        tight_cluster,
        make_clustered_vectors(0, [150], noise=0.1),
        make_clustered_vectors(0, [150], noise=0.16),
        arc,
        zero_mean_cluster,
    ]
    expected = np.concatenate(
        [brute_force_adjacency(cluster).sum(axis=1) for cluster in clusters]
    )
    counts, _ = count_links_within_groups(
        spark, monkeypatch, [1e300 * tight_cluster, *clusters[1:]]
    )
    assert counts == [(n, 2 * n) for n in expected]


def test_near_threshold_links_meet_recall_without_false_positives(spark, small_tiles):
    vectors = make_clustered_vectors(1000, [200, *[3] * 200], noise=0.14)
    expected = brute_force_adjacency(vectors).sum(axis=1)
    rows = run_neighbour_search(spark, vectors, NNDescentConfig(audit_size=500))
    actual = np.array([row.n_links for row in rows])
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()
    assert (actual[expected > 0] / expected[expected > 0]).mean() >= 0.97 and rows[
        0
    ].audited_recall >= 0.99


def test_recall_audit_fails_without_descent_passes(spark, small_tiles):
    with pytest.raises(RuntimeError, match="recall"):
        run_neighbour_search(
            spark,
            make_clustered_vectors(0, [400], noise=0.07),
            NNDescentConfig(max_neighbours=512, max_passes=0),
        )


def test_recall_audit_samples_until_it_finds_rare_links(spark, monkeypatch):
    monkeypatch.setattr(
        neighbours,
        "propose_edges",
        lambda *args: neighbour_tiles.propose_edges(*args).limit(1),
    )
    with pytest.raises(RuntimeError, match="recall"):
        run_neighbour_search(
            spark,
            make_clustered_vectors(200, [2, 2], noise=0.01),
            NNDescentConfig(audit_size=20, max_passes=0),
        )


def test_large_cluster_does_not_inflate_recall_estimate(spark):
    truth_df = spark.range(707).selectExpr(
        "id AS node", "if(id < 40, 1, 5000) AS n_true", "id >= 40 AS fills_list"
    )
    degrees_df = truth_df.filter("node >= 7").selectExpr(
        "node", "n_true AS n_found", "fills_list AS is_recounted"
    )
    assert neighbours._estimate_recall(degrees_df, truth_df) == pytest.approx(33 / 40)


@pytest.mark.parametrize("n_vectors", [0, 50])
def test_recall_is_null_without_links_between_distinct_vectors(spark, n_vectors):
    rows = run_neighbour_search(
        spark,
        np.repeat(make_clustered_vectors(n_vectors, [], noise=0), 2, axis=0),
        NNDescentConfig(audit_size=20),
    )
    expected = [(1, i - i % 2, None) for i in range(2 * n_vectors)]
    assert [
        (row.n_links, row.component_id, row.audited_recall) for row in rows
    ] == expected


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    cases = [((i, vector, 0), (0, i)) for i, vector in enumerate(invalid_vectors)] + [
        ((20, [1.0, 1.0], None), (0, 20)),
        ((21, [1.0, 1.0], None), (0, 21)),
        ((22, [1.0, 1.0], 1), (0, 22)),
        ((23, [1.0], 0), (1, 23)),
        ((23, [1.0], 0), (1, 23)),
        ((None, [1.0, 1.0], 0), (3, 24)),
        ((24, [1e300, 1e300], 0), (3, 24)),
        ((25, [1e-300, 1e-300], 0), (3, 24)),
        ((26, [1.0, 1.0], 0), (3, 24)),
        ((27, [-1.0, -1.0], 0), (0, 27)),
        # The cosine similarity of the next two vectors is exactly the threshold, 49 / 50.
        ((28, [1.0, 7.0, 0.0], 0), (1, 28)),
        ((29, [0.0, 7.0, 1.0], 0), (1, 28)),
        ((30, [-1.0, 6.999, 0.0], 0), (0, 30)),
    ]
    df = spark.createDataFrame(
        [(*row, i) for i, (row, _) in enumerate(cases)], f"{SCHEMA}, node int"
    )
    actual = collect_sorted(
        near_duplicate_vectors(df.withColumn("n_links", df.node)), "node"
    )
    assert [(row.n_links, row.component_id) for row in actual] == [
        expected for _, expected in cases
    ]
