"""Enumerate a tile's triples as fans: batches of pairs that share the same candidate third members."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

from vecgroups.kernels.weights import Weights

# Compute scores in chunks that fit in the CPU cache.
CHUNK_SCORES = 2**15
# Above this size, splitting a block in half is cheaper than filtering out its out-of-order triples.
SMALL_BLOCK_SIZE = 64


class Fan(NamedTuple):
    """A batch of index triples ``(first[p], second[p], third)``, with ``first[p] < second[p]``.

    An ``ordered`` fan only includes triples where ``third > second[p]``.
    """

    first: np.ndarray
    second: np.ndarray
    thirds: np.ndarray
    ordered: bool = False

    def select(self, indexer: np.ndarray | slice) -> "Fan":
        """Return a fan containing only the pairs selected by ``indexer``."""
        return Fan(self.first[indexer], self.second[indexer], self.thirds, self.ordered)

    def chunks(self) -> Iterator["Fan"]:
        """Split the fan into chunks of about ``CHUNK_SCORES`` triples."""
        step = max(1, CHUNK_SCORES // len(self.thirds))
        for start in range(0, len(self.first), step):
            yield self.select(slice(start, start + step))

    def sizes(self) -> np.ndarray:
        """Return the number of triples for each pair."""
        if self.ordered:
            return len(self.thirds) - np.searchsorted(
                self.thirds, self.second, side="right"
            )
        return np.full(len(self.first), len(self.thirds))

    def bound(self, layer: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        """Return a lower (``np.minimum``) or upper (``np.maximum``) bound on each pair's weight sums."""
        row_bounds = reducer.reduce(layer.take(self.thirds, axis=1), axis=1)
        return (
            layer[self.first, self.second]
            + row_bounds[self.first]
            + row_bounds[self.second]
        )

    def sums(self, layer: np.ndarray) -> Iterator[tuple["Fan", np.ndarray]]:
        """Yield each chunk with its matrix of weight sums: one row per pair, one column per third member."""
        third_weights = layer.take(self.thirds, axis=1)
        for chunk in self.chunks():
            sums = third_weights.take(chunk.first, axis=0)
            sums += third_weights.take(chunk.second, axis=0)
            sums += layer[chunk.first, chunk.second][:, None]
            yield chunk, sums

    def scores(self, weights: Weights) -> Iterator[np.ndarray]:
        """Yield the scores of all triples in chunks. The triple order is independent of ``weights``."""
        for layer_results in zip(*(self.sums(layer) for layer in weights.layers)):
            chunk = layer_results[0][0]
            scores = reduce(np.minimum, (sums for _, sums in layer_results))
            yield (
                scores[chunk.thirds > chunk.second[:, None]]
                if self.ordered
                else scores.ravel()
            )


def get_pair_indices(blocks: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and higher index of every pair within one block or across two blocks."""
    if len(blocks) == 1:
        (block,) = blocks
        first, second = np.nonzero(block[:, None] < block)
        return block[first], block[second]
    left, right = blocks
    return np.minimum.outer(left, right).ravel(), np.maximum.outer(left, right).ravel()


def iter_triple_fans(blocks: Sequence[np.ndarray]) -> Iterator[Fan]:
    """Yield fans that cover every triple with a member in each block exactly once."""
    if len(blocks) == 3:
        yield Fan(*get_pair_indices(blocks[:2]), blocks[2])
    elif len(blocks) == 2:
        yield Fan(*get_pair_indices(blocks[:1]), blocks[1])
        yield Fan(*get_pair_indices(blocks[1:]), blocks[0])
    elif len(blocks[0]) <= SMALL_BLOCK_SIZE:
        yield Fan(*get_pair_indices([blocks[0][:-1]]), blocks[0], ordered=True)
    else:
        left, right = np.array_split(blocks[0], 2)
        for sub_blocks in ([left, right], [left], [right]):
            yield from iter_triple_fans(sub_blocks)


def iter_pair_fans(blocks: Sequence[np.ndarray]) -> Iterator[Fan]:
    """Yield fans that combine every pair with all its third members, so each triple appears three times.

    ``thirds`` may include a pair's own members.
    """
    all_indices = np.arange(sum(map(len, blocks)))
    for block_pair in combinations_with_replacement(range(len(blocks)), 2):
        other_blocks = [
            block for index, block in enumerate(blocks) if index not in block_pair
        ]
        if len(other_blocks) <= 1:
            pairs = get_pair_indices(
                [blocks[index] for index in sorted(set(block_pair))]
            )
            yield Fan(*pairs, other_blocks[0] if other_blocks else all_indices)
