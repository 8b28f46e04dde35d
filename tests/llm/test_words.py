"""Tests that word and shingle hashes are equal if and only if the underlying words are equal."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vecgroups.llm.texts import iter_slices
from vecgroups.llm.words import hash_words

TEXT_FRAGMENTS = st.sampled_from([*"ab é\0\n\t", "aaaaaaa", "aaaaaaaa"])
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5), st.booleans())
def test_hashed_shingles_match_word_shingles(texts, width, keep_short):
    def make_shingles(words):
        full_shingles = [
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        ]
        return full_shingles or [tuple(words)] * bool(words and keep_short)

    expected = [make_shingles(text.encode().split()) for text in texts]
    hashed = hash_words(pa.array(["skipped", *texts])[1:]).windows(width, keep_short)
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert hashed.counts.tolist() == [len(shingles) for shingles in expected]
    assert (
        len(set(zip(all_shingles, hashed.values)))
        == len(set(all_shingles))
        == len(set(hashed.values))
    )
    assert hashed.distinct().counts.tolist() == [
        len(set(shingles)) for shingles in expected
    ]


@given(TEXTS, st.integers(1, 40))
def test_iter_slices_yields_every_text_once(texts, size):
    assert [
        text
        for chunk in iter_slices(pa.array(texts, pa.string()), size)
        for text in chunk.to_pylist()
    ] == texts
