"""Tests for word statistics against a Python reference, and compression bands on synthetic prose and junk."""

import base64
import random
from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_text,
    read_table_rows,
)
from vecgroups.llm.jobs import rate_quality
from vecgroups.llm.quality import (
    CompressionBand,
    QualityRules,
    fit_bands,
    judge_quality,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_statistics(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeats > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def random_base64(n_bytes):
    return base64.encodebytes(random.Random(4).randbytes(n_bytes)).decode()


def test_statistics_match_python_reference(as_docs):
    rng = random.Random(5)
    half_repeated = " ".join(["r"] * 25 + [f"w{i}" for i in range(25)])
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        f"r {half_repeated}",
        "a b c",
        "a b c",
        "a\r\na\n \n \na\n",
        random_text(150_000),
    ]
    texts += [
        "".join(rng.choices("ab é#|\n\t  ", k=rng.randrange(400))) for _ in range(500)
    ]
    rows = collect_sorted(judge_quality(as_docs(texts)))
    assert [tuple(row[name] for name in STATISTICS) for row in rows] == [
        expected_statistics(text) for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)


def test_compression_bands_reject_junk_missed_by_word_statistics(as_docs):
    log = "\n".join(f"request-handler/status=ok/elapsed-ms={i}" for i in range(400))
    texts = [
        random_text(60),
        random_text(600),
        random_text(60_000),
        log,
        random_base64(9000),
        random_text(2400) + random_base64(9000),
        random_text(3000) + log,
    ]
    reasons = [row.reason for row in collect_sorted(judge_quality(as_docs(texts)))]
    assert reasons == [
        None,
        None,
        None,
        "repetitive",
        "incompressible",
        "bad_chunks",
        "bad_chunks",
    ]


def test_compression_band_bounds_are_inclusive(as_docs):
    docs = as_docs([random_text(100)])
    ratio = judge_quality(docs).first().ratio
    assert (
        judge_quality(docs, QualityRules(bands=[CompressionBand(1, ratio, ratio)]))
        .first()
        .kept
    )
    with pytest.raises(ValueError):
        QualityRules(bands=[])


def test_fitted_bands_are_narrower_and_robust_to_duplicates(as_docs):
    clean_texts = [random_text(int(100 * 1.004**i), seed=i) for i in range(800)]
    junk_text = random_text(300, seed=-1).replace(" ", "####### ")
    docs = as_docs(clean_texts + [junk_text] * 400)
    assert judge_quality(docs).filter("kept").count() == 1200
    assert [
        row.kept for row in collect_sorted(judge_quality(docs, fit_bands(docs)))
    ] == [True] * 800 + [False] * 400


@pytest.mark.parametrize("n_clean", [20, 50, 200])
@pytest.mark.parametrize("n_copies", [1, 400])
def test_bands_fitted_on_small_corpus_reject_junk(as_docs, n_clean, n_copies):
    clean_texts = [
        random_text(int(100 * 1.004**i), seed=i) for i in range(0, 800, 800 // n_clean)
    ]
    # The junk text is synthetic test data.
    docs = as_docs(
        clean_texts + [random_text(300, seed=-1).replace(" ", "####### ")] * n_copies
    )
    assert [
        row.kept for row in collect_sorted(judge_quality(docs, fit_bands(docs)))
    ] == [True] * n_clean + [False] * n_copies


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_fit_bands_returns_defaults_for_too_few_texts(as_docs, texts):
    assert fit_bands(as_docs(texts)) == QualityRules()


def test_rate_quality_keeps_good_documents_and_rejects_bad_ones(
    spark, larger_sample_dir
):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(larger_sample_dir, "documents")
    }
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(larger_sample_dir, "labels")
    }
    rows = rate_quality(spark, larger_sample_dir).collect()
    actual = {row.doc_id: tuple(row[name] for name in STATISTICS) for row in rows}
    assert actual == {
        doc_id: expected_statistics(text) for doc_id, text in texts.items()
    }
    rejected_by_label = Counter(
        labels.get(row.doc_id) for row in rows if not row.kept and not row.base_failed
    )
    assert rejected_by_label[1] == 0 and rejected_by_label[0] > 0
