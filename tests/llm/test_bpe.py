"""Test the BPE transducer against tiktoken and the streaming UTF-8 decoder against Python's built-in decoder."""

import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_text,
    read_table_rows,
)
from vecgroups.llm import bpe
from vecgroups.llm.jobs import check_tokenization
from vecgroups.llm.transducer import Transducer, compile_merges
from vecgroups.llm.utf8 import Utf8Stream

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    *"aet's 0-=.\n\t\x1c\x85\xa0\u1680\u2003\u3000éж日😀",
    "  ",
    "the",
    "ing",
    "'ll",
    "----",
    "<|endoftext|>",
]


def make_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def coders(request):
    ranks, merges = bpe.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return bpe.Codec(ranks, merges), make_reference_encoding(ranks)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(coders, texts):
    codec, reference = coders
    ids, offsets = codec.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference.encode_ordinary(t) for t in texts
    ]
    assert codec.decode(ids, offsets) == texts


def test_tokenization_matches_tiktoken_across_unicode_ranges(coders):
    codec, reference = coders
    text = "".join(
        f" a{chr(code)}'s"
        for code in range(0, 0x40000, 37)
        if not 0xD800 <= code < 0xE000
    )
    assert codec.encode(pa.array([text]))[0].tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize("max_transitions", [7, 10**6])
def test_lookahead_is_bounded_and_state_eviction_preserves_output(max_transitions):
    ranks, merges = bpe.load_vocabulary()
    transducer = Transducer(ranks, merges, max_transitions)
    reference = make_reference_encoding(ranks)
    for piece in [
        "a" * 5001,
        "-" * 777,
        "0" * 999,
        random_text(1000).replace(" ", ""),
        "日本語" * 300,
    ]:
        assert np.frombuffer(
            transducer.encode(piece.encode()), "<u4"
        ).tolist() == reference.encode_ordinary(piece)
    assert transducer.lookahead <= 2 * max(map(len, ranks))


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, {**BYTE_RANKS, b"abc": 256}, {**BYTE_RANKS, b"abc": 256, b"ab": 257}],
)
def test_compile_merges_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        compile_merges(ranks)


@settings(max_examples=1000)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    stream = Utf8Stream()
    assert "".join(map(stream.feed, chunks)) + stream.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_emits_each_character_once_complete():
    codec = bpe.Codec(BYTE_RANKS, {})
    chunks = [np.array([byte]) for byte in "é😀".encode() + b"\xe2"]
    assert list(codec.stream(chunks)) == ["", "é", "", "", "", "😀", "", "\ufffd"]


def test_edge_case_texts_round_trip(as_docs):
    rng = random.Random(6)
    reference = make_reference_encoding(bpe.load_vocabulary()[0])
    texts = [*EDGE_CASE_TEXTS, "".join(rng.choices(TEXT_FRAGMENTS, k=50_000))]
    rows = collect_sorted(
        bpe.decode(bpe.encode(as_docs(texts).coalesce(1), verify=True))
    )
    assert [row.token_ids for row in rows] == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert [(row.decoded, row.n_tokens) for row in rows] == [
        (row.text or "", len(row.token_ids)) for row in rows
    ]


def test_unknown_ids_decode_to_replacement_characters(spark):
    token_id_arrays = [None, [], [64, None, -1, 10**6, 65]]
    df = spark.createDataFrame(
        enumerate(token_id_arrays), "doc_id int, token_ids array<int>"
    )
    assert [row.decoded for row in collect_sorted(bpe.decode(df.coalesce(1)))] == [
        "",
        "",
        "a\ufffd\ufffd\ufffdb",
    ]


def test_check_tokenization_digests_match_tiktoken(spark, sample_dir):
    reference = make_reference_encoding(bpe.load_vocabulary()[0])

    def compute_digests(text):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = sorted(
        (doc["doc_id"], *compute_digests(doc["text"]))
        for doc in read_table_rows(sample_dir, "documents")
    )
    assert collect_sorted(check_tokenization(spark, sample_dir)) == expected
