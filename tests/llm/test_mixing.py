"""Tests for dataset mixing: source targets, shard assignment and sampled word counts."""

import math
import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.samples import read_table_rows
from vecgroups.llm import mixing
from vecgroups.llm.jobs import mix_sources
from vecgroups.llm.mixing import DatasetMix, Recipe, cyclic_weight_schedule, targets
from vecgroups.llm.splitting_tree import (
    assign_blocks_to_shards,
    sample_hypergeometric,
    permute,
    split_quotas,
)

RECIPE = Recipe(cyclic_weight_schedule(5, 2, 1), block_words=16, shard_blocks=40)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    sources = ["Z"] * 4 + ["a"] * 90 + ["\uffff"] * 150 + ["😀"] * 60 + [None] * 30
    rows = [(i, "w " * rng.randint(1, 60), source) for i, source in enumerate(sources)]
    rows += [(900, None, "a"), (901, " \n", "a"), (902, "w " * 700, "a")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


@pytest.fixture(scope="module")
def mix(docs):
    return DatasetMix(docs, RECIPE)


def test_targets_redistribute_excess_from_capped_sources():
    assert targets([10, 100, 890], [5, 2, 1], Fraction(1000), 3) == [30, 300, 670]
    assert targets([0, 50, 50], [5, 2, 1], Fraction(100), 3) == [
        0,
        Fraction(200, 3),
        Fraction(100, 3),
    ]
    assert targets([10, 90], [1, 0], Fraction(100), 3) == [30, 0]
    with pytest.raises(ValueError):
        targets([1], [-1], Fraction(1), 3)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 2, 4])
    observed = Counter(
        tuple(sample_hypergeometric(rng, counts, 4)) for _ in range(10_000)
    )
    for sample, n_seen in observed.items():
        assert n_seen / 10_000 == pytest.approx(
            math.prod(map(math.comb, counts, sample)) / math.comb(9, 4), abs=0.015
        )


def test_split_quotas_computes_only_requested_shards():
    quotas = np.array([10**13, 3 * 10**13])
    (_, offsets, counts), (_, next_offsets, _) = split_quotas(
        quotas, 10**7, range(5_000_003, 5_000_005), seed=0
    )
    assert counts.sum() == 4 * 10**6 and counts[0] == pytest.approx(10**6, rel=0.01)
    assert (offsets + counts == next_offsets).all()


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1000])
def test_permutations_are_one_to_one(size):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    )
    assert (
        sorted(permuted) == list(range(size))
        and (permuted == np.arange(size)).sum() <= 5
    )


def test_blocks_are_assigned_once_to_balanced_shards(spark):
    rows = assign_blocks_to_shards(spark, [700, 0, 1, 300], 13, seed=1).collect()
    sizes = Counter(row.shard for row in rows)
    assert sorted(row[:2] for row in rows) == [
        (s, b) for s, quota in enumerate([700, 0, 1, 300]) for b in range(quota)
    ]
    assert sorted(row[2:] for row in rows) == [
        (shard, pos) for shard in range(13) for pos in range(sizes[shard])
    ]
    assert set(sizes.values()) == {77}


def test_sampled_word_counts_match_source_targets(mix):
    report = mix.report().fillna({"source": "none"}).toPandas()
    sources = report.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (sources["size"] == sources.source_size).all() and (
        (sources.taken - sources.target).abs() <= 0.5
    ).all()
    assert sources.target["Z"] == 3 * sources["size"]["Z"]
    shares = sources.target[["a", "\uffff", "😀", "none"]] / (
        sources["size"].sum() - sources.target["Z"]
    )
    assert list(shares) == pytest.approx([0.2, 0.1, 0.5, 0.2])
    epochs = report.target / report.source_size
    assert report.taken.between(
        np.floor(epochs) * report["size"], np.ceil(epochs) * report["size"]
    ).all()


def test_spans_are_disjoint_and_fill_their_blocks(mix):
    spans = mix.spans().collect()
    words = [
        (span.doc_id, span.epoch, span.first_word + i)
        for span in spans
        for i in range(span.n_words)
    ]
    block_sizes = Counter(
        (span.shard, span.position) for span in spans for _ in range(span.n_words)
    )
    assert len(words) == len(set(words)) and max(block_sizes.values()) == 16
    assert sum(size < 16 for size in block_sizes.values()) <= 5 < mix.n_shards


def test_document_sampling_is_within_half_a_document_of_target(mix, docs):
    mixed_df = mix.documents()
    word_counts = Counter(
        row.source for row in mixed_df.collect() for _ in row.text.split()
    )
    assert mixed_df.columns == docs.columns and mixed_df.subtract(docs).isEmpty()
    for source, target, max_doc_size in (
        mix.report().groupBy("source", "target").max("size").collect()
    ):
        assert abs(word_counts[source] - target) <= max_doc_size / 2 + 1


def test_mix_depends_on_seed_but_not_partitioning(mix, docs):
    spans = Counter(mix.spans().collect())
    assert Counter(DatasetMix(docs.repartition(3), RECIPE).spans().collect()) == spans
    assert Counter(DatasetMix(docs, replace(RECIPE, seed=1)).spans().collect()) != spans


def test_duplicate_rows_count_as_separate_documents(spark):
    rows = [(None, "a b", "copies")] * 300 + [
        (1, "c " * 100, "other"),
        (1, "d " * 100, "other"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs = docs.withColumns(
        {name: create_map(lit(1), lit(2)) for name in ("key", "size", "salt", "shards")}
    )
    mix = DatasetMix(docs, replace(RECIPE, weights={"copies": 1, "other": 1}))
    assert Counter(row.taken for row in mix.report().collect()) == {
        2: 200,
        0: 100,
        200: 2,
    }
    doc_counts = Counter(
        (row.text[0], row.salt[1]) for row in mix.documents().collect()
    )
    assert doc_counts == {("a", 2): 200, ("c", 2): 2, ("d", 2): 2}


def test_rejects_too_many_sources(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError):
        DatasetMix(docs, RECIPE)


def test_mix_sources_applies_cyclic_weights(spark, sample_dir):
    rows = mix_sources(spark, sample_dir).collect()
    sizes = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in read_table_rows(sample_dir, "documents")
    }
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    ratios = [
        target / [5, 2, 1][i % 3]
        for i, (_, size, target) in enumerate(sources)
        if target < 3 * size
    ]
    assert {row.doc_id: row["size"] for row in rows} == sizes and max(
        ratios
    ) == pytest.approx(min(ratios))
    assert abs(sum(row.taken for row in rows) - sum(sizes.values())) <= len(sources) / 2
