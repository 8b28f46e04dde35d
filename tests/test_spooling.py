"""Tests that spooling consumes a task's input eagerly without holding it all in memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from vecgroups.kernels.arrow import BATCH_BYTES, spool_batches


def test_spooling_preserves_row_values_and_order():
    vectors = pa.array(
        [None if k % 7 == 0 else list(range(k % 900)) for k in range(2000)]
    )
    batch = pa.record_batch(
        {
            "vec": vectors,
            "context": [{"id": str(k)} if k % 3 else None for k in range(2000)],
        }
    )
    batches = [batch[:0], batch, batch[:0], batch[5:9]]
    for limit in (0, BATCH_BYTES, 2**30):
        assert pa.Table.from_batches(
            spool_batches(batches, limit)
        ) == pa.Table.from_batches(batches)
    assert list(spool_batches([])) == []


def test_large_input_is_consumed_eagerly_and_spilled_to_disk():
    source = (pa.record_batch({"value": np.full(2**19, i)}) for i in range(32))
    tracemalloc.start()
    try:
        spooled = spool_batches(source)
        first_batch = next(spooled)
        assert next(source, None) is None
        assert len(first_batch) + sum(map(len, spooled)) == 32 * 2**19
        assert tracemalloc.get_traced_memory()[1] < 2**25
    finally:
        tracemalloc.stop()
