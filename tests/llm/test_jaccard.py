"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.classes import expected_component_ids
from tests.llm.samples import EDGE_CASE_TEXTS, collect_sorted, random_text
from vecgroups.llm import jaccard, segment_index, verification
from vecgroups.llm.jaccard import drop_near_duplicates, near_duplicate_classes
from vecgroups.llm.segment_index import (
    SimilarityConfig,
    build_index_entries,
    prefilter_candidates,
)
from vecgroups.llm.segments import Segments
from vecgroups.llm.words import Hashes
from vecgroups.operators import skew


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, similarity):
    sets = [shingles(text, similarity.width) for text in texts]
    pairs = combinations([i for i, shingle_set in enumerate(sets) if shingle_set], 2)
    return [
        (i, j)
        for i, j in pairs
        if 100 * len(sets[i] & sets[j]) >= similarity.percent * len(sets[i] | sets[j])
    ]


def assert_matches_brute_force(as_docs, texts, similarity=SimilarityConfig()):
    rows = collect_sorted(near_duplicate_classes(as_docs(texts), similarity))
    assert [row.n_shingles for row in rows] == [
        len(shingles(text, similarity.width)) for text in texts
    ]
    assert [row.component_id for row in rows] == expected_component_ids(
        len(texts), brute_force_similar_pairs(texts, similarity)
    )


def get_candidate_ids(docs, n_bytes, similarity):
    prefiltered_df = prefilter_candidates(
        docs.selectExpr("string(doc_id) AS digest", "text"), n_bytes, similarity
    )
    return {int(row.digest) for row in prefiltered_df.collect() if row.text}


def numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_near_duplicate_texts(n_groups, group_size, seed):
    """Generate groups of edited copies of texts of varying length, with similarities above and below the threshold."""
    rng, texts = random.Random(seed), []
    for group_id in range(n_groups):
        original = random_text(int(2 ** rng.uniform(2, 8.5)), seed=group_id).split()
        for _ in range(group_size):
            words = original[: len(original) - rng.randrange(len(original) // 3 + 1)]
            for _ in range(rng.randrange(len(words) // 50 + 2)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(2)] = [
                    rng.choice(["a", "A", "b", str(rng.random())])
                ]
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(1, 30),
        SimilarityConfig(2, 90),
        SimilarityConfig(3, 100),
    ],
)
def test_index_finds_all_similar_pairs_with_few_false_positives(
    as_docs, monkeypatch, similarity
):
    monkeypatch.setattr(segment_index, "CHUNK_BYTES", 100_000)
    texts = make_near_duplicate_texts(120, 5, seed=1)
    for size in range(1, 70):
        texts += [
            numbered_words(0, 4 + n, f"p{size}-")
            for n in (size, size * 4 // 3, size * 4 // 3 + 1)
        ]
    docs = as_docs(texts)
    n_bytes = sum(map(len, texts))
    similar_pairs = brute_force_similar_pairs(texts, similarity)

    assert {i for pair in similar_pairs for i in pair} <= get_candidate_ids(
        docs, n_bytes, similarity
    )

    entries = build_index_entries(
        docs.toDF("node", "text"), n_bytes, similarity
    ).toPandas()
    pairs = entries[entries.probes].merge(entries[entries.listed], on="list")
    pairs = pairs.query("size_x >= size_y and node_x != node_y")
    candidate_pairs = {tuple(sorted(pair)) for pair in zip(pairs.node_x, pairs.node_y)}
    assert set(similar_pairs) <= candidate_pairs
    # Unrelated texts have many single words in common, so only longer shingles can be selective.
    assert similarity.width == 1 or len(candidate_pairs) < len(texts) ** 2 / 100


def test_prefilter_eliminates_unrelated_texts(as_docs):
    docs = as_docs([random_text(n_words, seed=n_words) for n_words in range(3, 600)])
    assert get_candidate_ids(docs, 1, SimilarityConfig()) == set()


def test_allocates_probes_to_lowest_cost_segments():
    tokens = np.array(
        [(segment << 59) + low_bits for segment in range(5) for low_bits in (1, 2)],
        np.uint64,
    )
    segments = Segments(Hashes(tokens, np.array([10])), 75)
    n_probes, insufficient_probes = segments.allocate(
        np.array([9, 0, 9, 1, 5]), np.array([0, 2, 0, 7, 0])
    )
    assert n_probes.tolist() == [0, 2, 0, 1, 0] and not insufficient_probes.any()


def test_set_concentrated_in_one_segment_has_insufficient_probes():
    segments = Segments(Hashes(np.arange(10, dtype=np.uint64), np.array([10])), 75)
    assert segments.allocate(np.array([0]), np.array([0]))[1].all()


def test_handles_edge_case_texts_threshold_ties_and_transitive_matches(as_docs):
    on_threshold = [numbered_words(0, 10), numbered_words(0, 12)]
    below_threshold = [numbered_words(20, 38), numbered_words(20, 43)]
    chain = [numbered_words(100 + 5 * step, 144 + 5 * step) for step in range(40)]
    random.Random(2).shuffle(chain)
    long_text = random_text(100_000)
    variants = ["A  b\nC", "a b c", "a b", "É", "é", "a a a a a", "a a a a a a a"]
    assert_matches_brute_force(
        as_docs,
        [
            *EDGE_CASE_TEXTS,
            None,
            "",
            *variants,
            *on_threshold,
            *below_threshold,
            *chain,
            long_text,
            long_text[60_000:],
        ],
    )


def test_groups_are_exact_with_tiled_lists_and_no_broadcast(as_docs, monkeypatch):
    monkeypatch.setattr(segment_index, "CHUNK_BYTES", 50_000)
    monkeypatch.setattr(verification, "SHARD_SHINGLES", 2000)
    monkeypatch.setattr(verification, "_COLUMNS_AT_ONCE", 16)
    monkeypatch.setattr(jaccard, "MAX_COPIES", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    assert_matches_brute_force(as_docs, make_near_duplicate_texts(8, 60, seed=3))


def test_comparison_count_is_linear_for_large_near_duplicate_group(
    as_docs, monkeypatch
):
    pair_counts = []

    def record_pair_counts(members):
        counts_df = members.groupBy("leader").agg(
            expr("count_if(is_guest) * count_if(is_host) AS n_pairs")
        )
        pair_counts.extend(row.n_pairs for row in counts_df.collect())
        return verification.Meetings(members)

    monkeypatch.setattr(jaccard, "Meetings", record_pair_counts)
    words = random_text(150).split()
    texts = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 + 1 :]])
        for i in range(2000)
    ]
    components_df = near_duplicate_classes(as_docs(texts + texts[:1] * 1000))
    assert components_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(pair_counts) < 2 * len(texts)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(as_docs):
    first = random_text(80, 1)
    second = random_text(80, 2)
    third = random_text(80, 3)
    texts = [
        first,
        first,
        first + " x",
        first + " y",
        second,
        second + " x",
        third,
        third,
        None,
        None,
    ]
    docs = as_docs(texts, [4, 4, 4, 9, None, 7, None, None, 1, 1]).withColumn(
        "component_id", lit("own")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (str(row.doc_id), (row.text or "")[:50], row.component_id)
        for row in deduplicated_df.collect()
    ) == [
        (str(doc_id), text[:50], "own")
        for doc_id, text in [(1, ""), (1, ""), (4, first), (7, second), (None, third)]
    ]
