"""Filter a fan to the triples whose total weight is within a limit.

Most triples exceed the limit by enough to be rejected from the high bits of their weights. Large fans are therefore
summed in 16 bits, using a quarter of the memory bandwidth. Borderline triples are rechecked at full precision.
"""

from collections.abc import Iterator

import numpy as np

from vecgroups.kernels.fans import Fan

# At this bit width, the sum of two weights plus its rounding error fits in 16 bits.
ROUNDED_BITS = 14
# Compute quantised sums in chunks that fit in the CPU cache.
CHUNK_SUMS = 2**18
# Quantising is only worthwhile when a fan has more than this many pairs per vector in its tile.
ROUND_FROM_PAIRS = 4
# Looking up one triple's weights costs about as much as summing this many triples with vectorised row operations.
LOOKUP_COST = 16

Members = tuple[np.ndarray, np.ndarray, np.ndarray]


def within(fan: Fan, layer: np.ndarray, limit: int) -> Iterator[Members]:
    """Yield chunks of ``(first, second, third)`` indices for triples whose weights sum to at most ``limit``.

    Every pair is combined with all of ``fan.thirds``, even if the fan is ``ordered``.
    """
    third_weights = layer.take(fan.thirds, axis=1)
    min_weights = third_weights.min(axis=1)
    fan = fan.select(_pair_lower_bounds(fan, layer, min_weights) <= limit)
    if len(fan.first) <= ROUND_FROM_PAIRS * len(layer):
        return _filter_by_full_weights(fan, layer, third_weights, limit)
    return _filter_by_quantised_weights(fan, layer, third_weights, min_weights, limit)


def _filter_by_full_weights(
    fan: Fan, layer: np.ndarray, third_weights: np.ndarray, limit: int
) -> Iterator[Members]:
    for chunk in fan.chunks():
        sums = _sum_third_weights(chunk, third_weights)
        sums += layer[chunk.first, chunk.second][:, None]
        if len(hits := np.flatnonzero(sums <= limit)):
            yield _members(chunk, hits)


def _filter_by_quantised_weights(
    fan: Fan,
    layer: np.ndarray,
    third_weights: np.ndarray,
    min_weights: np.ndarray,
    limit: int,
) -> Iterator[Members]:
    """Filter triples by comparing the excess of the third member's two weights over ``min_weights`` with the slack.

    A pair's slack is ``limit`` minus its lower bound. Both excesses and the slack are rounded down, so a sum
    above the slack fails and a sum at least 2 below it passes. The rest are rechecked at full precision.
    """
    # Clamp the limit to an upper bound on the sums, since a much larger limit would overflow the weights' dtype.
    limit = min(
        limit, int(layer[fan.first, fan.second].max()) + 2 * int(third_weights.max())
    )
    slack = limit - _pair_lower_bounds(fan, layer, min_weights)
    shift = max(0, int(slack.max()).bit_length() - ROUNDED_BITS)
    slack = _quantise(slack, shift)
    excess = _quantise(third_weights - min_weights[:, None], shift)
    step = max(1, CHUNK_SUMS // len(fan.thirds))
    for start in range(0, len(slack), step):
        chunk = fan.select(slice(start, start + step))
        chunk_slack = slack[start : start + step]
        sums = _sum_third_weights(chunk, excess)
        candidate_mask = sums <= chunk_slack[:, None]
        if np.count_nonzero(candidate_mask) * LOOKUP_COST > candidate_mask.size:
            yield from _filter_by_full_weights(chunk, layer, third_weights, limit)
        elif len(hits := _sparse_flatnonzero(candidate_mask)):
            borderline = np.flatnonzero(
                sums.take(hits) + 2 > chunk_slack[hits // len(fan.thirds)]
            )
            i, j, k = _members(chunk, hits[borderline])
            yield _members(
                chunk,
                np.delete(
                    hits, borderline[layer[i, j] + layer[i, k] + layer[j, k] > limit]
                ),
            )


def _pair_lower_bounds(
    fan: Fan, layer: np.ndarray, min_weights: np.ndarray
) -> np.ndarray:
    return (
        layer[fan.first, fan.second] + min_weights[fan.first] + min_weights[fan.second]
    )


def _quantise(values: np.ndarray, shift: int) -> np.ndarray:
    """Right-shift non-negative ``values`` in place and return them as uint16, clipped to a cap above any slack."""
    values >>= shift
    return np.minimum(values, 2**ROUNDED_BITS, out=values).astype(np.uint16)


def _sum_third_weights(fan: Fan, third_weights: np.ndarray) -> np.ndarray:
    sums = third_weights.take(fan.first, axis=0)
    sums += third_weights.take(fan.second, axis=0)
    return sums


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask, bit-packing it to skip eight false entries at a time."""
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return (byte_indices[bit_indices >> 3] << 3) | (bit_indices & 7)


def _members(fan: Fan, flat_indices: np.ndarray) -> Members:
    pair_indices = flat_indices // len(fan.thirds)
    return (
        fan.first[pair_indices],
        fan.second[pair_indices],
        fan.thirds[flat_indices - pair_indices * len(fan.thirds)],
    )
