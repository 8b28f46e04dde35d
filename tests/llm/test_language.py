"""Test language identification accuracy on held-out texts from the sample corpus and synthetic languages."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.samples import collect_sorted, random_text, read_table_rows
from vecgroups.llm import language
from vecgroups.llm.jobs import predict_languages
from vecgroups.llm.language import (
    identify_language,
    filter_known_languages,
    train_language_filters,
)

ALPHABETS = ["abcdefghijklmnop"] * 9 + ["абвгдежзиклмн", "日本語の文字列です"]
LANGUAGES = [f"l{lang_index:02}" for lang_index in range(len(ALPHABETS))]


def make_language_text(lang_index, n_words, seed):
    rng = random.Random(lang_index)
    return random_text(
        n_words,
        seed,
        ["".join(rng.choices(ALPHABETS[lang_index], k=2)) for _ in range(12)],
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (lang, make_language_text(i, 300, seed))
        for i, lang in enumerate(LANGUAGES)
        for seed in range(20)
    ]
    return make_labelled_df(
        spark,
        [
            *rows,
            (None, "unlabelled"),
            ("und", "undetermined"),
            ("mute", None),
            ("mute", ""),
        ],
    )


@pytest.fixture(scope="module")
def filters(corpus):
    return train_language_filters(corpus)


def test_classifies_unseen_texts_in_more_than_eight_languages(as_docs, filters):
    texts = [
        make_language_text(i, n_words, 99).upper()
        for i in range(len(LANGUAGES))
        for n_words in (8, 20_000)
    ]
    rows = collect_sorted(identify_language(as_docs(texts), filters))
    assert sorted(filters.languages) == LANGUAGES
    assert [row.lang_pred for row in rows] == [
        lang for lang in LANGUAGES for _ in range(2)
    ]
    assert all(0.7 < row.lang_score <= 1 for row in rows)


def test_prediction_uses_full_text_and_ignores_adjacent_rows(as_docs, filters):
    texts = [
        make_language_text(0, 5000, 1) + " " + make_language_text(1, 9000, 1),
        "",
        "a",
        make_language_text(2, 3, 1),
    ]
    batch_rows = collect_sorted(identify_language(as_docs(texts).coalesce(1), filters))
    assert batch_rows[0].lang_pred == LANGUAGES[1]
    assert (
        batch_rows[3].lang_score
        == identify_language(as_docs(texts[3:]), filters).first().lang_score
    )


def test_rejects_texts_without_letters_or_known_language(as_docs, filters):
    mixed_text = " ".join(make_language_text(i, 30, 5) for i in range(3))
    docs = as_docs(
        [
            None,
            "",
            " 12 + 3 € 😀",
            "zzyzx quux wurst",
            mixed_text,
            make_language_text(3, 30, 5),
        ]
    )
    assert [
        tuple(row)[2:] for row in collect_sorted(identify_language(docs, filters))[:3]
    ] == [("und", 0)] * 3
    assert filter_known_languages(docs, filters).collect() == collect_sorted(docs)[5:]


def test_corrects_for_false_positives_in_saturated_filters(as_docs, corpus):
    saturated_filters = train_language_filters(corpus, slot_bits=12)
    unknown_text = "".join(random.Random(7).choices("qrstuvwxyz", k=50_000))
    rows = collect_sorted(
        identify_language(
            as_docs([unknown_text, make_language_text(4, 100, 99)]), saturated_filters
        )
    )
    assert saturated_filters.false_positive_rates().max() > 0.4
    assert rows[0].lang_score < 0.1 and rows[1].lang_pred == LANGUAGES[4]


def test_sampling_is_independent_of_partitioning_and_covers_all_languages(corpus):
    first, second = (
        train_language_filters(df, sample_bytes=1)
        for df in (corpus, corpus.repartition(3))
    )
    assert (
        np.array_equal(first.masks, second.masks)
        and first.false_positive_rates().min() > 0
    )


def test_breaks_language_ties_alphabetically(spark, as_docs):
    tied_filters = train_language_filters(
        make_labelled_df(spark, [("b", random_text(500)), ("a", random_text(500))])
    )
    assert (
        identify_language(as_docs([random_text(20)]), tied_filters).first().lang_pred
        == "a"
    )


def test_filters_trained_on_tiny_corpus_accept_training_texts(spark):
    docs = make_labelled_df(
        spark,
        [
            ("en", "A quick brown fox"),
            ("de", "Zwölf Boxkämpfer jagen"),
            ("ja", "いろはにほへと"),
        ],
    )
    assert filter_known_languages(docs, train_language_filters(docs)).count() == 3


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(
    spark, as_docs, corpus, monkeypatch
):
    assert (
        identify_language(
            as_docs(["word"]), train_language_filters(make_labelled_df(spark, []))
        )
        .first()
        .lang_pred
        == "und"
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError):
        train_language_filters(corpus)


def test_predict_languages_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_table_rows(larger_sample_dir, "documents")
    }
    rows = predict_languages(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )
