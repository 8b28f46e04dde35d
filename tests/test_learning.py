"""Tests for compact vector summaries, principal directions and the pair screening classifier."""

import json
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.datasets import edge_case_vectors, random_vector_set, write_tables
from vecgroups.operators import basis, screening
from vecgroups.operators.tiling import Tiling
from vecgroups.plans import learning, listed
from vecgroups.plans.inputs import stored_vectors

ROWS = edge_case_vectors()


def centred(vectors):
    matrix = np.array(vectors, dtype=object)
    n = len(vectors[0])
    return (matrix * n - matrix.sum(axis=1, keepdims=True)).astype(float) / n


def expected_shares(rows):
    ratios = {}
    for (set_id, n), group in brute_force.groups(rows).items():
        eigenvalues = (
            np.linalg.svd(centred(list(group.values())), compute_uv=False) ** 2
        )
        if eigenvalues.any():
            ratios |= {
                (set_id, n, k, len(group)): eigenvalues[:k].sum() / eigenvalues.sum()
                for k in range(1, 6)
            }
    return ratios


def roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()
    n_positives = sum(labels)
    return (ranks[list(labels)].mean() - (n_positives + 1) / 2) / (
        len(labels) - n_positives
    )


def test_basis_maximises_explained_variance(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stored_vectors=[*ROWS, (1, "broken", [1, None, 2, 3])]
    )
    ratios = {
        tuple(row[:4]): row.kept_share
        for row in learning.learn_set_basis(spark, data_dir, data_dir).collect()
    }
    assert ratios == pytest.approx(expected_shares(ROWS), rel=1e-12)
    assert ratios[9, 3, 1, 8] == ratios[1, 4, 3, 19] == 1

    directions = pd.read_parquet(tmp_path / "directions").sort_values("k")
    coordinates = pd.read_parquet(tmp_path / "coordinates").set_index(["set_id", "id"])[
        "coordinates"
    ]
    for (set_id, n), group_directions in directions.groupby(["set_id", "n"]):
        group, axes = brute_force.groups(ROWS)[set_id, n], np.stack(
            group_directions["direction"]
        )
        vectors = centred(list(group.values()))
        projected = np.stack([coordinates[set_id, name] for name in group])
        assert axes @ axes.T == pytest.approx(np.eye(len(axes)), abs=1e-12)
        assert projected == pytest.approx(
            vectors @ axes.T, abs=1e-12 * np.abs(vectors).max()
        )
        assert (projected**2).sum() / (vectors**2).sum() == pytest.approx(
            group_directions["kept_share"].max()
        )


@pytest.mark.parametrize("full_space_length", [0, 200])
def test_splitting_group_into_blocks_preserves_explained_variance(
    as_vectors, full_space_length
):
    rows = [row for row in ROWS if len(row[2]) < 200] + random_vector_set(70, 120, 150)
    tiling = Tiling(as_vectors(rows), block_size=6)
    ratios = basis.explained_variance_ratios(
        tiling, basis.fit_directions(tiling, 5, full_space_length), 5
    ).collect()
    assert {tuple(row[:4]): row.kept_share for row in ratios} == pytest.approx(
        expected_shares(rows), rel=1e-10
    )


@pytest.mark.parametrize(
    ("max_passes", "error"), [(basis.MAX_PASSES, 1e-10), (3, 0.05)]
)
def test_slowly_converging_group_does_not_affect_other_groups(
    spark, tmp_path, monkeypatch, max_passes, error
):
    for name, value in {
        "BLOCK_ELEMENTS": 3000,
        "FULL_SPACE_LENGTH": 100,
        "MAX_PASSES": max_passes,
    }.items():
        monkeypatch.setattr(basis, name, value)
    fast_rows = random_vector_set(1, 20, 8) + random_vector_set(2, 200, 40)
    slow_rows = random_vector_set(3, 150, 200)
    actual = learning.learn_set_basis(
        spark, write_tables(tmp_path, stored_vectors=fast_rows + slow_rows)
    ).collect()
    ratios = {tuple(row[:4]): row.kept_share for row in actual}
    assert ratios == pytest.approx(expected_shares(fast_rows + slow_rows), rel=error)
    assert {key: ratios[key] for key in expected_shares(fast_rows)} == pytest.approx(
        expected_shares(fast_rows), rel=1e-10
    )


def test_compact_estimates_are_within_relative_error_bound(spark, tmp_path):
    rng = random.Random(3)
    rows = (
        ROWS
        + random_vector_set(80, 7, 817, -500, 500)
        + random_vector_set(81, 7, 10_000, 49_990, 50_000)
    )
    rows += [
        (82, f"spiky{k}", [rng.choice([0] * 400 + [-9000, 7000]) for _ in range(2000)])
        for k in range(7)
    ]
    rows += [
        (83, name, [scale * x + 7 for x in range(900)])
        for name, scale in (("a", 1), ("b", 2), ("c", -3))
    ]
    sums = brute_force.sums(rows)
    entries = [
        *sums,
        (1, "A", "A", "D"),
        (1, "A", "D", None),
        (1, "A", "D", "?"),
        (1, "A", "D", "short0"),
    ]
    write_tables(
        tmp_path,
        stored_vectors=rows,
        listed_triples=[(k, *entry) for k, entry in enumerate(entries)],
    )

    estimates = sorted(
        listed.compact_variance_estimates(spark, str(tmp_path), str(tmp_path)).collect()
    )
    assert [row[:2] for row in estimates] == [
        (k, len(vec)) for k, vec in enumerate(sums.values())
    ]
    within_tolerance = []
    for row, vec in zip(estimates, sums.values()):
        exact_variance = float(brute_force.variance(vec))
        if row.n <= 816 or exact_variance == 0:
            assert row.estimate == pytest.approx(exact_variance, rel=1e-6, abs=1e-9)
        else:
            within_tolerance.append(
                abs(row.estimate - exact_variance) <= 0.15 * exact_variance
            )
    assert np.mean(within_tolerance) >= 0.9
    assert pd.read_parquet(tmp_path / "summaries")["summary"].map(len).max() == 816


def test_pairs_are_labelled_across_tiles(as_vectors):
    positive_pairs = {
        (set_id, *pair)
        for set_id, *names, _ in brute_force.low_variance_triples(ROWS, 50)
        for pair in combinations(names, 2)
    }
    expected = [
        (set_id, *pair, (set_id, *pair) in positive_pairs)
        for (set_id, _), group in brute_force.groups(ROWS).items()
        for pair in combinations(sorted(group), 2)
    ]
    pairs = screening.build_labelled_pairs(
        Tiling(as_vectors(ROWS), block_size=4), 50
    ).toPandas()
    assert_same_rows(
        pairs[["set_id", "id1", "id2", "completes"]].itertuples(index=False), expected
    )
    assert np.isfinite(pairs[list(screening.FEATURES)]).all(axis=None)


def test_pair_classifier_outperforms_variance_baseline_on_holdout(
    spark, larger_sample_dir, tmp_path
):
    pairs = learning.learn_pair_screen(
        spark, larger_sample_dir, str(tmp_path)
    ).toPandas()
    vectors = {
        (row.set_id, row.id): np.array(row.vec)
        for row in stored_vectors(spark, larger_sample_dir).collect()
    }
    held_out = pairs[pairs["held_out"]].reset_index()
    baseline_scores = [
        -np.var(vectors[row.set_id, row.id1] + vectors[row.set_id, row.id2])
        for row in held_out.itertuples()
    ]
    model_auc, baseline_auc = (
        roc_auc(held_out["completes"], scores)
        for scores in (held_out["score"], baseline_scores)
    )

    assert pairs["score"].between(0, 1).all()
    assert pairs["held_out"].mean() == pytest.approx(0.2, abs=0.02)
    assert model_auc > baseline_auc
    (report,) = (
        json.loads(path.read_text()) for path in tmp_path.glob("report-*.json")
    )
    assert (report["held_out_auc"], report["pair_variance_auc"]) == pytest.approx(
        (model_auc, baseline_auc), abs=1e-3
    )
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numFeatures == len(
        screening.FEATURES
    )


@pytest.mark.parametrize(("length", "score"), [(1, 1.0), (200, 0.0)])
def test_pair_classifier_handles_single_class_input(spark, tmp_path, length, score):
    pairs_df = learning.learn_pair_screen(
        spark, write_tables(tmp_path, stored_vectors=random_vector_set(1, 8, length))
    )
    assert [row.score for row in pairs_df.collect()] == [score] * 28
