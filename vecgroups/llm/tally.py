"""Compute global key counts and join them back to each chunk of a table.

There are about as many keys as words, so one row per key would be too expensive. Instead, each chunk
pre-aggregates its keys and emits one packed row per hash bucket. Each bucket sums the partial counts
and returns the totals in input order. A key is shuffled once per chunk, regardless of its frequency.
"""

from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vecgroups.kernels.arrow import Columns
from vecgroups.llm.texts import to_byte_buffer, from_byte_buffer

CHUNKS_PER_BUCKET = 2

Prepared = TypeVar("Prepared")
Keys = Sequence[np.ndarray]


def map_with_counts(
    df: DataFrame,
    n_chunks: int,
    prepare: Callable[[pa.Table], tuple[Prepared, Keys]],
    finalize: Callable[[Prepared, Sequence[np.ndarray]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``finalize`` to each ``chunk`` of ``df`` together with the global counts of its keys.

    ``prepare`` returns the chunk state that ``finalize`` needs, and one array of hashed keys per key
    type. For each array, ``finalize`` receives a matrix whose entry ``[i, j]`` is the global count of key
    ``i`` as type ``j``. Keys are truncated to 32 bits within their bucket, so hash collisions can
    occasionally inflate a count, but a count is never too low.
    """
    n_buckets = -(-n_chunks // CHUNKS_PER_BUCKET)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def count_chunk_keys(chunk: pa.Table) -> pa.Table:
        unique_keys, key_indices = _compact_keys(prepare(chunk)[1], n_buckets)
        counts = np.stack(
            [
                np.bincount(indices, minlength=len(unique_keys))
                for indices in key_indices
            ],
            axis=1,
        ).astype(np.uint32)
        starts = np.flatnonzero(np.diff(unique_keys >> 32, prepend=-1))
        bounds = np.append(starts, len(unique_keys))
        return pa.table(
            {
                "bucket": unique_keys[starts] >> 32,
                "chunk": pa.repeat(chunk["chunk"][0], len(starts)),
                "keys": from_byte_buffer(
                    unique_keys.astype(np.uint32), 4 * bounds
                ).cast(pa.binary()),
                "counts": from_byte_buffer(
                    counts.ravel(), 4 * len(key_indices) * bounds
                ).cast(pa.binary()),
            }
        )

    def finalize_chunk(chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
        prepared, keys = prepare(chunk)
        totals = _unpack_uint32(global_counts.sort_by("bucket")["counts"])[0].reshape(
            -1, len(keys)
        )
        counts = [
            totals[indices].astype(np.int64)
            for indices in _compact_keys(keys, n_buckets)[1]
        ]
        return pa.table(finalize(prepared, counts), arrow_schema)

    partial_counts_df = df.groupBy("chunk").applyInArrow(
        count_chunk_keys, "bucket bigint, chunk bigint, keys binary, counts binary"
    )
    global_counts_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, "bucket bigint, chunk bigint, counts binary"
    )
    return (
        df.groupBy("chunk")
        .cogroup(global_counts_df.groupBy("chunk"))
        .applyInArrow(finalize_chunk, schema)
    )


def _compact_keys(keys: Keys, n_buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted unique keys, packed as bucket ID and low 32 bits, and each input key's index into them."""
    all_keys = np.concatenate(keys)
    packed_keys = ((all_keys >> 32) * n_buckets >> 32 << 32) | (all_keys & 0xFFFFFFFF)
    unique_keys, key_indices = np.unique(
        packed_keys.view(np.int64), return_inverse=True
    )
    return unique_keys, np.split(
        key_indices, np.cumsum([len(key_array) for key_array in keys])[:-1]
    )


def _aggregate_bucket_counts(questions: pa.Table) -> pa.Table:
    _, key_indices = np.unique(
        _unpack_uint32(questions["keys"])[0], return_inverse=True
    )
    counts, offsets = _unpack_uint32(questions["counts"])
    totals = np.stack(
        [
            np.bincount(key_indices, type_counts)
            for type_counts in counts.reshape(len(key_indices), -1).T
        ],
        axis=1,
    )
    totals = np.minimum(totals, np.iinfo(np.uint32).max).astype(np.uint32)[key_indices]
    packed_totals = from_byte_buffer(totals.ravel(), offsets).cast(pa.binary())
    return questions.select(["bucket", "chunk"]).append_column("counts", packed_totals)


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(column.combine_chunks())
    return data.view(np.uint32), offsets
