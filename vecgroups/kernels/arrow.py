"""Conversions between Spark's Arrow columns and NumPy arrays."""

import tempfile
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import IO, Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vecgroups.kernels.exact import magnitude, cast_for_bound

BATCH_BYTES = 2**21
MAX_RESULTS_PER_BATCH = 1024
# Large enough to buffer the entire input of a typical search task.
PREFETCH_BYTES = 2**28
SPOOL_MEMORY_BYTES = 2**23

Columns = Mapping[str, Any]
"""Result columns keyed by name. Each value is an array, a list or a scalar repeated for every row."""


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to matrix rows, upcasting integers so row sums cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    if matrix.dtype.kind == "f":
        return matrix
    if matrix.itemsize <= 4:
        return matrix.astype(np.int64)
    return cast_for_bound(matrix, magnitude(matrix) * matrix.shape[1])


def is_sparse(batch: pa.RecordBatch) -> bool:
    """Return whether the batch is sparse: ``vec`` stores the elements at ``positions`` and the rest are 0."""
    return batch.schema.get_field_index("positions") >= 0


def rows_to_matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """Convert a batch of dense or sparse vectors to a dense matrix, as in :func:`to_matrix`."""
    if not is_sparse(batch):
        return to_matrix(batch["vec"])
    return _scatter_to_dense(
        batch["vec"], batch["positions"].flatten().to_numpy(), length
    )


def rows_to_compact_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert sparse vectors to a dense matrix, dropping positions that no vector uses."""
    used_positions, column_indices = np.unique(
        batch["positions"].flatten().to_numpy(), return_inverse=True
    )
    return _scatter_to_dense(batch["vec"], column_indices, len(used_positions))


def prefetch_batches(
    batches: Iterable[pa.RecordBatch], limit: int = PREFETCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the batches unchanged, prefetching up to ``limit`` bytes.

    This lets a task read its input before writing results. Otherwise its socket to the executor
    can fill up in both directions at once, which can stall a loopback connection.
    """
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        while buffered_bytes > limit:
            buffered_bytes -= buffer[0].get_total_buffer_size()
            yield buffer.popleft()
    while buffer:
        yield buffer.popleft()


def spool_batches(
    batches: Iterable[pa.RecordBatch], limit: int = PREFETCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Prefetch like :func:`prefetch_batches`, but spill to a temporary file above ``SPOOL_MEMORY_BYTES``.

    Yields batches of about ``BATCH_BYTES``, so task memory usage does not grow with input size.
    """
    batches = iter(batches)
    while True:
        with tempfile.SpooledTemporaryFile(SPOOL_MEMORY_BYTES) as spool:
            schema, sizes = _fill_spool(spool, batches, limit)
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
            if not sizes:
                return
            spool.seek(0)
            for size in sizes:
                batch = pa.ipc.read_record_batch(pa.py_buffer(spool.read(size)), schema)
                # Copy into per-column buffers so a result that references the ids doesn't keep the vectors in memory.
                yield batch.copy_to(pa.default_cpu_memory_manager())


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict[str, Any], pa.RecordBatch]]:
    """Group rows by ``keys`` and yield ``(key, rows)`` pairs. Rows with the same key must be contiguous."""

    def split_by_key(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[dict[str, Any], pa.RecordBatch]]:
        run_ends = reduce(
            np.union1d,
            (pc.run_end_encode(batch[key]).run_ends.to_numpy() for key in keys),
        )
        group_keys = batch.select(keys).take(run_ends - 1).to_pylist()
        return zip(
            group_keys,
            (batch[start:end] for start, end in pairwise([0, *run_ends.tolist()])),
        )

    for group_key, runs in groupby(
        chain.from_iterable(map(split_by_key, batches)), key=itemgetter(0)
    ):
        slices = [rows for _, rows in runs]
        yield group_key, slices[0] if len(slices) == 1 else pa.concat_batches(slices)


def to_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack results into record batches of about ``BATCH_BYTES``; a matrix becomes an array column."""
    names, pending, lengths, pending_bytes = schema.names, [], [], 0

    def build_batch() -> pa.RecordBatch:
        columns = [
            _concat_values(values, dtype, lengths)
            for values, dtype in zip(zip(*pending), schema.types)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for result in results:
        values = [result[name] for name in names]
        pending.append(values)
        lengths.append(next((len(value) for value in values if _is_column(value)), 1))
        pending_bytes += sum(
            getattr(value, "nbytes", 8 * lengths[-1]) for value in values
        )
        if pending_bytes >= BATCH_BYTES or len(pending) >= MAX_RESULTS_PER_BATCH:
            yield build_batch()
            pending, lengths, pending_bytes = [], [], 0
    if pending:
        yield build_batch()


def _fill_spool(
    spool: IO[bytes], batches: Iterator[pa.RecordBatch], limit: int
) -> tuple[pa.Schema | None, list[int]]:
    """Write batch slices until the input ends or exceeds ``limit`` bytes. Returns the schema and slice byte sizes."""
    schema, sizes = None, []
    for batch in batches:
        schema, step = batch.schema, max(
            1, len(batch) * BATCH_BYTES // max(1, batch.nbytes)
        )
        sizes += [
            spool.write(batch.slice(start, step).serialize())
            for start in range(0, len(batch), step)
        ]
        if spool.tell() > limit:
            break
    return schema, sizes


def _scatter_to_dense(
    vectors: pa.Array, column_indices: np.ndarray, width: int
) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    matrix[
        np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy()),
        column_indices,
    ] = values
    return cast_for_bound(matrix, magnitude(values) * width)


def _is_column(value: Any) -> bool:
    return isinstance(value, (np.ndarray, pa.Array, list))


def _concat_values(
    values: Sequence[Any], dtype: pa.DataType, lengths: Sequence[int]
) -> pa.Array:
    if not any(map(_is_column, values)):
        return pa.array(values, dtype).take(np.repeat(np.arange(len(values)), lengths))
    return pa.concat_arrays(
        [_to_array(value, dtype, length) for value, length in zip(values, lengths)]
    )


def _to_array(value: Any, dtype: pa.DataType, length: int) -> pa.Array:
    if isinstance(value, pa.Array):
        return value
    if not _is_column(value):
        return pa.repeat(pa.scalar(value, dtype), length)
    if isinstance(value, np.ndarray) and value.ndim == 2:
        offsets = np.arange(length + 1, dtype=np.int32) * value.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(value.ravel(), dtype.value_type), dtype
        )
    if pa.types.is_decimal(dtype) and value.dtype != object:
        return pa.array(value).cast(dtype)
    return pa.array(value, dtype)
