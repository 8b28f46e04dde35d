"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are interleaved, with one bit
per language in every slot, so a single lookup returns a bitmask of all languages that contain an
n-gram. Each text is assigned the language that matches the most of its n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from vecgroups.functions.columns import unique_column_name
from vecgroups.llm.texts import (
    to_byte_buffer,
    pad_texts,
    iter_slices,
    clean_text_column,
    with_computed_columns,
)
from vecgroups.llm.words import uint64_windows, mix64
from vecgroups.sources.workspace import settle, tidy_step

UNDETERMINED_LANGUAGE = "und"
NGRAM_BYTES = (3, 5)
SAMPLE_BYTES_PER_LANGUAGE = 4_000_000
MAX_LANGUAGES = 256
SLOT_BITS = 21
N_PROBES = 2
# An n-gram is typical of a language if its frequency there is at least this fraction of its highest
# frequency in any language. This keeps quotations and shared boilerplate out of a filter.
MIN_RELATIVE_RATE = 0.25
# An n-gram that occurs only once is treated as noise if its frequency is below this threshold.
MIN_SINGLETON_RATE = 1e-5
# Accepts text that is mostly in one known language, but rejects an even mix of two.
MIN_SCORE = 0.6

_BATCH_BYTES = 2**22
# Sized so that a slice's n-grams fit in the CPU cache.
_SLICE_BYTES = 2**16
_SAMPLE_PART_BYTES = 2**19
# Translation table that keeps ASCII letters and non-ASCII bytes and maps everything else to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: ``languages[i]`` uses bit ``i % 8`` of ``masks[i // 8]`` (2 MB per eight languages)."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        n_set_bits = [
            np.count_nonzero(self.masks[i // 8] & (1 << i % 8))
            for i in range(len(self.languages))
        ]
        return (np.array(n_set_bits) / self.masks.shape[1]) ** N_PROBES


def train_language_filters(
    labelled_docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES_PER_LANGUAGE,
    slot_bits: int = SLOT_BITS,
    text: str = "text",
    lang: str = "lang",
) -> LanguageFilters:
    """Train the Bloom filters on a sample of about ``sample_bytes`` of untruncated texts per language.

    Sampling is by text hash, so it is deterministic, and duplicate texts count once. Rows with a null
    or ``und`` label, or with null or empty text, are ignored. Languages are ordered by total text size
    descending, then by name. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    texts = labelled_docs.select(
        col(lang).cast("string").alias("lang"), clean_text_column(text).alias("text")
    )
    texts = texts.filter((col("lang") != UNDETERMINED_LANGUAGE) & (col("text") != ""))
    texts = texts.withColumn("draw", pmod(xxhash64("text"), lit(2**52)) / 2**52)
    lang_stats = texts.groupBy("lang").agg(
        F.sum(octet_length("text")).alias("n_bytes"), F.min("draw").alias("least_draw")
    )
    lang_stats = lang_stats.orderBy(desc("n_bytes"), "lang").head(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"the column {lang} has more than {MAX_LANGUAGES} different labels"
        )
    masks = np.zeros((-(-len(lang_stats) // 8), 2**slot_bits), np.uint8)
    if lang_stats:
        lang_index = (
            array_position(lit([row.lang for row in lang_stats]), col("lang")).cast(
                "int"
            )
            - 1
        )
        sample_fractions = lit(
            [max(sample_bytes / row.n_bytes, row.least_draw) for row in lang_stats]
        )
        sample = texts.filter(col("draw") <= get(sample_fractions, lang_index)).select(
            lang_index.alias("language"), "text"
        )
        with tidy_step(labelled_docs.sparkSession):
            typical_ngrams = _select_typical_ngrams(
                sample, n_parts=-(-sample_bytes // _SAMPLE_PART_BYTES)
            )
            filter_words = _build_bloom_filters(typical_ngrams, slot_bits).toArrow()
        filters = np.zeros((len(lang_stats), 2**slot_bits // 64), "<i8")
        filters[
            filter_words["language"].to_numpy(), filter_words["word"].to_numpy()
        ] = filter_words["bits"].to_numpy()
        for language, words in enumerate(filters):
            masks[language // 8] |= np.unpackbits(
                words.view(np.uint8), bitorder="little"
            ) << (language % 8)
    return LanguageFilters(tuple(row.lang for row in lang_stats), masks)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and ``lang_score``, the fraction of the full text's n-grams matching it.

    Scores are corrected for each filter's false positive rate, so more saturated filters have no advantage.
    Ties are broken by language order in ``filters``. The result is ``und`` with score 0 if the text is
    null or has no letters, or if ``filters`` contains no languages.
    """
    return _with_language_prediction(docs, filters, text, "lang_pred", "lang_score")


def filter_known_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, for which :func:`identify_language` predicts a language with at least ``min_score``."""
    language_col = unique_column_name()
    score_col = unique_column_name()
    predictions = _with_language_prediction(
        docs, filters, text, language_col, score_col
    )
    return predictions.filter(
        (col(language_col) != UNDETERMINED_LANGUAGE) & (col(score_col) >= min_score)
    ).drop(language_col, score_col)


def _with_language_prediction(
    docs: DataFrame, filters: LanguageFilters, text: str, language: str, score: str
) -> DataFrame:
    labels = np.array([*filters.languages, UNDETERMINED_LANGUAGE], object)
    fp_rates = filters.false_positive_rates()[:, None]
    broadcast_masks = docs.sparkSession.sparkContext.broadcast(filters.masks)

    def predict_batch(texts: pa.Array) -> dict[str, Any]:
        hits, totals = _count_hits(texts, broadcast_masks.value, len(fp_rates))
        corrected_hit_rates = (hits / np.maximum(totals, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        scores = np.vstack([np.clip(corrected_hit_rates, 0, 1), np.zeros(len(texts))])
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(False)
        best_indices = np.where(has_letter, scores.argmax(axis=0), len(fp_rates))
        return {
            language: labels[best_indices],
            score: scores[best_indices, np.arange(len(texts))],
        }

    return with_computed_columns(
        docs,
        clean_text_column(text),
        predict_batch,
        f"{language} string, {score} double",
        _BATCH_BYTES,
    )


def _count_hits(
    texts: pa.Array, masks: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return Bloom filter hit counts per language and text, and the total n-gram count per text."""
    hits = np.zeros((n_languages, len(texts)), np.int64)
    totals = np.zeros(len(texts), np.int64)
    offset = 0
    for chunk in iter_slices(texts, _SLICE_BYTES):
        rows = slice(offset, offset + len(chunk))
        offset = offset + len(chunk)
        for hashes, is_valid, starts in _hash_ngrams(chunk):
            totals[rows] += np.add.reduceat(is_valid, starts, dtype=np.int32)
            probes = list(_bloom_bit_positions(hashes, masks.shape[1]))
            for lang_offset, plane in zip(range(0, n_languages, 8), masks):
                hit_masks = (
                    np.bitwise_and.reduce([plane.take(slots) for slots in probes])
                    * is_valid
                )
                for bit in range(min(8, n_languages - lang_offset)):
                    hits[lang_offset + bit, rows] += np.add.reduceat(
                        (hit_masks >> bit) & 1, starts, dtype=np.int32
                    )
    return hits, totals


def _hash_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each width, yield the n-gram hash at every position, a mask of n-grams within one text, and text offsets.

    Texts are lowercased and normalized to words of letters, with a single space around each word.
    """
    data, offsets = to_byte_buffer(pad_texts(pc.utf8_lower(texts), " ", " "))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    keep_mask = data != 0x20
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(positions, offsets)
    windows = np.ascontiguousarray(uint64_windows(data[positions]))
    for width in NGRAM_BYTES:
        is_valid = np.ones(len(positions), bool)
        is_valid[np.maximum(offsets[1:, None] - np.arange(1, width), 0)] = False
        yield mix64(windows << (64 - 8 * width) | width), is_valid, offsets[:-1]


def _bloom_bit_positions(hashes: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    return (
        (hashes >> (64 // N_PROBES * probe) & (n_slots - 1)).view(np.int64)
        for probe in range(N_PROBES)
    )


def _select_typical_ngrams(sample: DataFrame, n_parts: int) -> DataFrame:
    def count_ngrams(group: pa.Table) -> pa.Table:
        hash_chunks = [
            hashes[is_valid]
            for chunk in iter_slices(group["text"].combine_chunks())
            for hashes, is_valid, _ in _hash_ngrams(chunk)
        ]
        hashes, counts = np.unique(
            np.concatenate(hash_chunks).view(np.int64), return_counts=True
        )
        return pa.table(
            {
                "language": pa.repeat(group["language"][0], len(hashes)),
                "gram": hashes,
                "n": counts,
            }
        )

    salted = sample.distinct().withColumn("part", pmod(F.hash("text"), lit(n_parts)))
    counts = salted.groupBy("language", "part").applyInArrow(
        count_ngrams, "language int, gram bigint, n bigint"
    )
    counts = settle(counts.groupBy("language", "gram").agg(F.sum("n").alias("n")))
    # The broadcast totals and each n-gram's window partition have at most MAX_LANGUAGES rows.
    totals = broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    frequencies = counts.join(totals, "language").withColumn(
        "rate", col("n") / col("total")
    )
    frequencies = frequencies.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    is_noise = (col("n") == 1) & (col("rate") < MIN_SINGLETON_RATE)
    return frequencies.filter(
        ~is_noise & (col("rate") >= MIN_RELATIVE_RATE * col("top_rate"))
    )


def _build_bloom_filters(typical_ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Return the filter ``bits`` per ``language`` and 64-bit ``word``, set at each n-gram's :func:`_bloom_bit_positions`."""
    probes = (
        shiftrightunsigned("gram", 64 // N_PROBES * probe) for probe in range(N_PROBES)
    )
    slots = explode(
        array(*(probe.bitwiseAND(2**slot_bits - 1) for probe in probes))
    ).alias("slot")
    slots_by_word = typical_ngrams.select("language", slots).groupBy(
        "language", expr("slot DIV 64 AS word")
    )
    return slots_by_word.agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
