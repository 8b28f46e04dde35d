"""Text quality filters based on word statistics and compression ratio bands.

The compression ratio of prose depends mostly on its length. Text that compresses much better is
repetitive, and text that compresses much worse is encoded data or noise.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, when, xxhash64

from vecgroups.llm.texts import clean_text_column, with_computed_columns
from vecgroups.llm.words import (
    GOLDEN_RATIO_64,
    Hashes,
    hash_words,
    run_indices,
    positions_in_runs,
)

COMPRESSION_LEVEL = 3
REPEAT_NGRAM_SIZE = 3

CLASSES_PER_DOUBLING = 4
MIN_CLASS_TEXTS = 20
# A fitted band extends DEVIATIONS standard deviations below the median, and at least MIN_MARGIN times the
# median. The upper margin is twice as wide, because names, numbers and quotations raise the ratio of normal prose.
DEVIATIONS = 4
MIN_MARGIN = 0.08

_IQR_IN_STDDEVS = 1.349
_SMOOTHED_POOLS = 5
_SPACES = b" \t\n\v\f\r"
_SPACES_AND_CONTINUATIONS = _SPACES + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "ratio double, min_ratio double, max_ratio double, "
    "n_chunks bigint, n_repetitive_chunks bigint, n_incompressible_chunks bigint"
)


class CompressionBand(NamedTuple):
    """The allowed range of the compression ratio (compressed / uncompressed size) for a text of ``n_bytes``."""

    n_bytes: int
    min_ratio: float
    max_ratio: float


# Deliberately loose for prose in single-byte and multi-byte scripts. Random base64 approaches 0.75 from above.
DEFAULT_BANDS = (
    CompressionBand(64, 0.50, 1.30),
    CompressionBand(256, 0.36, 1.05),
    CompressionBand(1024, 0.28, 0.78),
    CompressionBand(2048, 0.25, 0.73),
    CompressionBand(16384, 0.18, 0.66),
    CompressionBand(262144, 0.12, 0.62),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio limits are interpolated between ``bands`` by log length, and clamped outside them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[CompressionBand] = DEFAULT_BANDS
    chunk_bytes: int = 2048
    max_bad_chunk_percent: int = 30

    def __post_init__(self) -> None:
        if not self.bands or self.chunk_bytes < 1:
            raise ValueError(
                "quality rules need at least one band and a positive chunk size"
            )

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratios for the given lengths."""
        sizes, min_ratios, max_ratios = zip(*sorted(self.bands))
        log_bytes = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_bytes, np.log(sizes), min_ratios), np.interp(
            log_bytes, np.log(sizes), max_ratios
        )


def fit_bands(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> QualityRules:
    """Narrow the compression bands of ``rules`` to fit a corpus, using all texts within the current bands.

    Adjacent length classes are pooled until each pool has ``MIN_CLASS_TEXTS`` distinct texts. Every class
    gets a band around the median ratio of its pool. A rolling median over adjacent pools stops many
    near-duplicates of one text from skewing their pool. The rules are returned unchanged only if there are
    too few texts for a single pool. Writing scripts compress differently, so fit each script of a
    multilingual corpus separately.
    """

    def compute_ratios(texts: pa.Array) -> dict[str, Any]:
        encoded = texts.cast(pa.large_binary()).to_numpy(False)
        n_bytes = np.array([len(data) for data in encoded])
        ratios = _compression_ratios(encoded)
        min_ratios, max_ratios = rules.limits(n_bytes)
        return {
            "n_bytes": n_bytes,
            "ratio": ratios,
            "within": (min_ratios <= ratios) & (ratios <= max_ratios),
        }

    ratios_df = with_computed_columns(
        docs.select(text),
        clean_text_column(text),
        compute_ratios,
        "n_bytes bigint, ratio double, within boolean",
    )
    size = F.pow(
        2, F.round(log2("n_bytes") * CLASSES_PER_DOUBLING) / CLASSES_PER_DOUBLING
    ).alias("size")
    ratios_df = ratios_df.filter("within AND n_bytes > 0")
    # Rounding limits each class to about a thousand distinct ratios, whose counts give exact quartiles.
    distinct_df = ratios_df.select(
        size, F.round("ratio", 3).alias("ratio"), xxhash64(text)
    ).distinct()
    histogram = np.array(
        sorted(distinct_df.groupBy("size", "ratio").count().collect())
    ).reshape(-1, 3)
    if not (pools := _pool_length_classes(histogram)):
        return rules

    sizes, median, iqr = _expected_ratios(pools, rules)
    margin = np.maximum(DEVIATIONS * iqr / _IQR_IN_STDDEVS, MIN_MARGIN * median)
    min_ratios, max_ratios = np.clip(
        [median - margin, median + 2 * margin], *rules.limits(sizes)
    )
    fitted_bands = map(
        CompressionBand,
        sizes.round().astype(int).tolist(),
        min_ratios.tolist(),
        max_ratios.tolist(),
    )
    outer_bands = [
        band
        for band in rules.bands
        if not sizes[0] / 2 <= band.n_bytes <= sizes[-1] * 2
    ]
    edge_bands = [
        CompressionBand(edge, *map(float, rules.limits(edge)))
        for edge in (int(sizes[0] / 2) + 1, int(sizes[-1] * 2))
    ]
    return replace(
        rules, bands=tuple(sorted([*fitted_bands, *edge_bands, *outer_bands]))
    )


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics for each full text, a ``kept`` flag, and the first failed check as ``reason``.

    The word statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a
    trigram that occurs more than once). Too few words or too many repeats set ``base_failed``.

    The Zstandard compression ``ratio`` must be between ``min_ratio`` and ``max_ratio``. The text is also
    split into ``n_chunks`` fixed-size chunks, which are checked against the band for that size to detect
    low-quality sections of a long text. The last chunk is aligned to the end of the text, and a text
    shorter than the chunk size has no chunks.

    All limits are inclusive. A null or empty text has no words and a ratio of 1.
    """

    def compute_metrics(texts: pa.Array) -> dict[str, Any]:
        words = hash_words(texts)
        encoded = texts.cast(pa.large_binary()).to_numpy(False)
        return {
            "n_words": words.counts,
            "word_chars": [
                len(data.translate(None, _SPACES_AND_CONTINUATIONS)) for data in encoded
            ],
            "n_symbols": [
                len(data) - len(data.translate(None, _SYMBOLS)) for data in encoded
            ],
            "n_dup_lines": [_count_duplicate_lines(data) for data in encoded],
            "n_repeat_words": _count_repeat_words(words),
            **_compression_metrics(encoded, rules),
        }

    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    n_bad_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < col("min_ratio"), "repetitive")
        .when(col("ratio") > col("max_ratio"), "incompressible")
        .when(
            100 * n_bad_chunks > rules.max_bad_chunk_percent * col("n_chunks"),
            "bad_chunks",
        )
    )
    metrics_df = with_computed_columns(
        docs, clean_text_column(text), compute_metrics, _METRICS_SCHEMA
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _pool_length_classes(histogram: np.ndarray) -> list[np.ndarray]:
    """Split sorted (size, ratio, count) rows into pools of whole length classes with enough texts.

    Any remaining rows are merged into the last pool.
    """
    ends, n_texts = [], 0
    for end, (size, _, count) in enumerate(histogram, 1):
        n_texts += count
        if n_texts >= MIN_CLASS_TEXTS and (
            end == len(histogram) or histogram[end, 0] != size
        ):
            ends.append(end)
            n_texts = 0
    return np.split(histogram, ends[:-1]) if ends else []


def _expected_ratios(pools: list[np.ndarray], rules: QualityRules) -> np.ndarray:
    """Return the size, median ratio and interquartile range of every length class.

    Ratios decrease with length, so they are normalized by the midpoint of the band in ``rules`` before pooling.
    """

    def band_midpoint(sizes: np.ndarray) -> np.ndarray:
        return np.mean(rules.limits(sizes), axis=0)

    def compute_quartiles(pool: np.ndarray) -> np.ndarray:
        sizes, ratios, counts = pool.T
        return np.quantile(
            ratios / band_midpoint(sizes),
            [0.25, 0.5, 0.75],
            weights=counts,
            method="inverted_cdf",
        )

    quartiles = np.array([compute_quartiles(pool) for pool in pools])
    expected = []
    for i, pool in enumerate(pools):
        start = max(min(i - _SMOOTHED_POOLS // 2, len(pools) - _SMOOTHED_POOLS), 0)
        (q1, median, q3), sizes = quartiles[
            start : start + _SMOOTHED_POOLS
        ].T, np.unique(pool[:, 0])
        expected.append(
            [
                sizes,
                np.median(median) * band_midpoint(sizes),
                np.median(q3 - q1) * band_midpoint(sizes),
            ]
        )
    return np.hstack(expected)


def _count_duplicate_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _count_repeat_words(words: Hashes) -> np.ndarray:
    ngrams = words.windows(REPEAT_NGRAM_SIZE)
    text_indices = run_indices(ngrams.counts)
    keys = ngrams.values + text_indices.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    ngram_starts = (np.cumsum(words.counts) - words.counts)[
        text_indices
    ] + positions_in_runs(ngrams.counts)
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[
        ngram_starts[order[np.concatenate([duplicates, duplicates + 1])], None]
        + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return np.bincount(
        run_indices(words.counts)[is_repeated], minlength=len(words.counts)
    )


def _compression_ratios(encoded: Iterable[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress
    return np.array(
        [len(compress(data)) / len(data) if data else 1.0 for data in encoded]
    )


def _compression_metrics(
    encoded: Sequence[bytes], rules: QualityRules
) -> dict[str, Any]:
    chunk_size = rules.chunk_bytes
    n_bytes = np.array([len(data) for data in encoded])
    n_chunks = np.where(n_bytes >= chunk_size, -(-n_bytes // chunk_size), 0)
    text_indices = run_indices(n_chunks)
    starts = np.minimum(
        positions_in_runs(n_chunks) * chunk_size, n_bytes[text_indices] - chunk_size
    )
    chunk_ratios = _compression_ratios(
        encoded[i][start : start + chunk_size] for i, start in zip(text_indices, starts)
    )
    (min_ratio, max_ratio), (min_chunk_ratio, max_chunk_ratio) = rules.limits(
        n_bytes
    ), rules.limits(chunk_size)
    return {
        "ratio": _compression_ratios(encoded),
        "min_ratio": min_ratio,
        "max_ratio": max_ratio,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": np.bincount(
            text_indices[chunk_ratios < min_chunk_ratio], minlength=len(encoded)
        ),
        "n_incompressible_chunks": np.bincount(
            text_indices[chunk_ratios > max_chunk_ratio], minlength=len(encoded)
        ),
    }
