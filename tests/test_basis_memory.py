"""Tests that centring a block of vectors allocates only one copy and preserves precision."""

import tracemalloc
from types import SimpleNamespace

import numpy as np

from vecgroups.operators import basis


def test_centring_allocates_only_one_copy():
    block = SimpleNamespace(matrix=np.arange(10**6).reshape(1000, -1))
    tracemalloc.start()
    try:
        basis._centre_tile(block)
        assert tracemalloc.get_traced_memory()[1] < 1.2 * block.matrix.nbytes
    finally:
        tracemalloc.stop()


def test_centring_preserves_precision_for_large_values():
    for offset in (2**60, 2**70):
        block = SimpleNamespace(matrix=np.array([[offset, offset + 1, offset + 2]]))
        assert basis._centre_tile(block).tolist() == [[-1, 0, 1]]
