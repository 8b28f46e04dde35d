"""In-memory representation of a tile of vectors processed by a task."""

from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa

from vecgroups.kernels.arrow import is_sparse, rows_to_matrix, rows_to_compact_matrix
from vecgroups.kernels.weights import Weights


class Tile:
    """One to three blocks of equal-length vectors from the same set, indexed in id order.

    A tile covers the pairs or triples that have a member in each of its blocks. ``batch`` must be sorted
    by id, and may end with a null-id row whose ``context`` column holds the set's parameters.
    """

    def __init__(self, batch: pa.RecordBatch, n: int, group_blocks: int):
        self.n = n
        self.group_blocks = group_blocks
        self.context = batch["context"][-1] if batch["id"].null_count else None
        self._members = batch if self.context is None else batch[:-1]
        self.ids = self._members["id"]
        block_ids = self._members["block"].to_numpy()
        self.blocks = [
            np.flatnonzero(block_ids == block_id)
            for block_id in sorted(set(block_ids.tolist()))
        ]

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def group_tiles(self) -> int:
        """The number of tiles that the triples of this set and vector length are partitioned into."""
        return sum(comb(self.group_blocks, size) for size in (1, 2, 3))

    @cached_property
    def matrix(self) -> np.ndarray:
        """The dense matrix with one vector per row."""
        return rows_to_matrix(self._members, self.n)

    @cached_property
    def variance(self) -> Weights:
        """The pairwise weights used to compute exact variances."""
        return Weights.of(
            [
                (
                    rows_to_compact_matrix(self._members)
                    if is_sparse(self._members)
                    else self.matrix
                )
            ],
            self.n,
        )

    def named(self, member_indices: np.ndarray) -> dict[str, pa.Array]:
        """Look up the ids for each row of ``member_indices`` and return them as columns ``id1``, ``id2``, etc."""
        return {
            f"id{position}": self.ids.take(row)
            for position, row in enumerate(member_indices, start=1)
        }
