"""Split a batch of texts into words and compute 64-bit hashes of word n-grams.

Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from vecgroups.llm.texts import to_byte_buffer, pad_texts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Given run lengths, return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Given run lengths, return each element's offset within its run."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass(frozen=True)
class Hashes:
    """A ragged array of hashes for a batch of texts: the flattened values and the count per text."""

    values: np.ndarray
    counts: np.ndarray

    def windows(self, width: int, keep_short: bool = False) -> "Hashes":
        """Hash each text's n-grams of size ``width``. With ``keep_short``, a shorter non-empty text yields one hash."""
        padded = np.zeros(len(self.values) + width * (len(self.counts) + 1), np.uint64)
        padded[np.arange(len(self.values)) + width * run_indices(self.counts)] = (
            self.values
        )
        combined = padded[:-width]
        for shift in range(1, width):
            combined = combined * GOLDEN_RATIO_64 + padded[shift : shift - width]
        counts = np.maximum(self.counts - width + 1, keep_short & (self.counts > 0))
        starts = np.cumsum(self.counts + width) - self.counts - width
        return Hashes(
            mix64(combined[np.repeat(starts, counts) + positions_in_runs(counts)]),
            counts,
        )

    def distinct(self) -> "Hashes":
        """Return each text's distinct hashes in ascending order."""
        values = self.values.copy()
        text_indices = run_indices(self.counts)
        for start, end in pairwise([0, *np.cumsum(self.counts).tolist()]):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = (values[1:] != values[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return Hashes(
            values[is_first],
            np.bincount(text_indices[is_first], minlength=len(self.counts)),
        )


def hash_words(texts: pa.Array) -> Hashes:
    """Hash every word of non-null texts, eight bytes at a time."""
    data, offsets = to_byte_buffer(pad_texts(texts, "", " "))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    n_lanes = (lengths + 7) // 8
    lane_offsets = 8 * positions_in_runs(n_lanes)
    lane_lengths = np.minimum(np.repeat(lengths, n_lanes) - lane_offsets, 8)
    lanes = uint64_windows(data)[np.repeat(starts, n_lanes) + lane_offsets] << (
        64 - 8 * lane_lengths
    ).view(np.uint64)
    lane_hashes = mix64(
        lanes ^ ((lane_offsets + lane_lengths).view(np.uint64) * GOLDEN_RATIO_64)
    )
    prefix_sums = np.cumsum(lane_hashes)[np.cumsum(n_lanes) - 1]
    return Hashes(
        np.diff(prefix_sums, prepend=np.uint64(0)),
        np.diff(np.searchsorted(starts, offsets)),
    )
