"""Helpers for applying vectorized functions to a text column in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vecgroups.functions.columns import unique_column_name
from vecgroups.kernels.arrow import prefetch_batches

SLICE_BYTES = 2**19
READ_AHEAD_BYTES = 2**25

SliceFunction = Callable[[pa.Array], Mapping[str, Any]]


def clean_text_column(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct expression into columns, replacing any existing columns with the same names.

    Spark does not inline a generator into downstream filters or re-evaluate it for each field, so
    wrapping the struct in ``explode`` ensures it is computed once per row.
    """
    temp_col = unique_column_name()
    df = df.select("*", explode(array(struct)).alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    function: SliceFunction,
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``function`` to slices of non-null texts or arrays.

    Only ``input_col`` is sent to the Python workers, and no shuffle is needed.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in prefetch_batches(batches, READ_AHEAD_BYTES):
            for columns in map(function, iter_slices(batch, slice_size)):
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )
            # Workers are reused, so both allocators would otherwise retain the peak memory of earlier tasks.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return with_struct_fields(df, map_slices(input_col))


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or list elements, without splitting any value."""
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte buffer, and the offsets that delimit each text."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and 64-bit byte offsets. The inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a fixed prefix and suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(value, texts.type) for value in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)
