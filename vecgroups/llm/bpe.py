"""Byte-level BPE tokenization with a transducer-based encoder and a streaming decoder."""

import base64
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col

from vecgroups.llm.texts import (
    to_byte_buffer,
    from_byte_buffer,
    clean_text_column,
    with_computed_columns,
)
from vecgroups.llm.transducer import ID_BYTES, Merges, Transducer, compile_merges
from vecgroups.llm.utf8 import Utf8Stream

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for these vocabularies. Merges never cross the boundary between two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

IDS_PER_STEP = 4096
_SLICE_SIZE = 2**20
_WORD_CACHE_SIZE = 250_000
_MAX_CACHED_WORD_LENGTH = 32
# Lookup table of the UTF-8 bytes that can start a Unicode whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


def encode(
    docs: DataFrame,
    ranks_file: str | None = None,
    text: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize each text and add ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens.

    ``ranks_file`` is read on the driver and contains one base64 token and its rank per line. It
    defaults to ``DEFAULT_RANKS_FILE`` in the ``TOKENIZER_DIR`` directory. There are no special tokens,
    texts are never truncated, and no shuffle is needed. With ``verify``, the ids are decoded again
    and the job fails if the result differs from the input text.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> dict[str, Any]:
        ids, offsets = codec.encode(texts)
        if verify and codec.decode(ids, offsets) != texts.to_pylist():
            raise ValueError("the ids of a text do not decode to it")
        return {
            "n_tokens": np.diff(offsets),
            "token_ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int32)),
        }

    return _with_codec(
        docs,
        clean_text_column(text),
        ranks_file,
        encode_batch,
        "n_tokens bigint, token_ids array<int>",
    )


def decode(
    df: DataFrame, ranks_file: str | None = None, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a ``decoded`` column. A null or empty array gives an empty string.

    Null ids, unknown ids and tokens that do not form a complete character decode to U+FFFD.
    """

    def decode_batch(codec: Codec, arrays: pa.Array) -> dict[str, Any]:
        offsets = arrays.offsets.to_numpy()
        return {
            "decoded": codec.decode(
                pc.fill_null(arrays.flatten(), -1).to_numpy(), offsets - offsets[0]
            )
        }

    return _with_codec(
        df,
        coalesce(col(token_ids), array()),
        ranks_file,
        decode_batch,
        "decoded string",
    )


def round_trip(
    docs: DataFrame, ranks_file: str | None = None, text: str = "text"
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, so callers can check that tokenization is lossless.

    Adds ``n_tokens``, ``decoded`` and ``packed_ids``. The ids are packed as little-endian unsigned
    32-bit integers, the format that training data loaders memory-map.
    """

    def run(codec: Codec, texts: pa.Array) -> dict[str, Any]:
        ids, offsets = codec.encode(texts)
        packed = from_byte_buffer(ids, offsets * ID_BYTES).cast(pa.binary())
        return {
            "n_tokens": np.diff(offsets),
            "packed_ids": packed,
            "decoded": codec.decode(ids, offsets),
        }

    return _with_codec(
        docs,
        clean_text_column(text),
        ranks_file,
        run,
        "n_tokens bigint, packed_ids binary, decoded string",
    )


class Codec:
    """Encoder and decoder for one vocabulary. A batch is stored as a flat array of ids plus per-text offsets."""

    def __init__(self, ranks: Mapping[bytes, int], merges: Merges):
        self._transducer = Transducer(ranks, merges)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._stand_ins = _UnicodeFallbackTable()
        self._known_words: dict[bytes, bytes] = {}
        by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(by_rank) + 1
        self._tokens = pa.array(
            [by_rank.get(rank, "\ufffd".encode()) for rank in range(self._unknown + 1)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flat array of token ids and its per-text offsets.

        A space followed by non-whitespace always starts a new piece. Texts are split into words at
        those positions, so a repeated word goes through the pattern and the transducer only once.
        """
        data, offsets = to_byte_buffer(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == 0x20) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        get_cached = self._known_words.get
        encoded = [
            get_cached(word) or self._encode_word(word)
            for word in words.dictionary.to_numpy(False)
        ]
        packed, packed_offsets = to_byte_buffer(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            packed.view("<u4"),
            packed_offsets[np.searchsorted(word_offsets, offsets)] // ID_BYTES,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ids between each pair of consecutive offsets into one string."""
        return [
            "".join(
                self.stream(
                    ids[i : min(i + IDS_PER_STEP, end)]
                    for i in range(start, end, IDS_PER_STEP)
                )
            )
            for start, end in pairwise(offsets.tolist())
        ]

    def stream(self, id_chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush any incomplete trailing bytes."""
        decoder = Utf8Stream()
        for ids in id_chunks:
            lookup_ids = np.where(
                (ids >= 0) & (ids < self._unknown), ids, self._unknown
            )
            yield decoder.feed(
                to_byte_buffer(self._tokens.take(lookup_ids))[0].tobytes()
            )
        yield decoder.close()

    def _encode_word(self, word: bytes) -> bytes:
        ids = b"".join(
            [
                self._transducer.encode(piece.encode())
                for piece in self._pieces(word.decode())
            ]
        )
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self._known_words) < _WORD_CACHE_SIZE
        ):
            self._known_words[word] = ids
        return ids

    def _pieces(self, word: str) -> list[str]:
        if word.isascii() or (masked := word.translate(self._stand_ins)) == word:
            return self._pattern.findall(word)
        return [
            word[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


class _UnicodeFallbackTable(dict):
    """A translation table that masks letters and digits unknown to Arrow before pre-tokenization.

    The ``regex`` package adopts new Unicode versions sooner than compiled libraries do, so without
    masking it would split text containing these characters differently from other tokenizers.
    """

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        is_known = pc.utf8_is_alnum(character).as_py() or not regex.match(
            r"[\p{L}\p{N}]", character
        )
        return self.setdefault(code_point, character if is_known else "\ufffd")


def load_vocabulary(ranks_file: str | None = None) -> tuple[dict[bytes, int], Merges]:
    """Load a ranks file and return the token ranks and the merges derived from them."""
    with open(
        ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE),
        "rb",
    ) as file:
        return _compile_vocabulary(file.read())


@lru_cache(maxsize=2)
def _compile_vocabulary(content: bytes) -> tuple[dict[bytes, int], Merges]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }
    return ranks, compile_merges(ranks)


def _with_codec(
    df: DataFrame,
    values: Column,
    ranks_file: str | None,
    func: Callable[[Codec, pa.Array], dict],
    schema: str,
) -> DataFrame:
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"vocabulary": load_vocabulary(ranks_file)}
    )

    def process_batch(batch: pa.Array) -> dict[str, Any]:
        # Workers reuse broadcast values across tasks, so caching the codec there preserves its transducer states.
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(*broadcast.value["vocabulary"])
        return func(broadcast.value["codec"], batch)

    return with_computed_columns(df, values, process_batch, schema, _SLICE_SIZE)
