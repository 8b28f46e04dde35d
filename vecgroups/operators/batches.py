"""Apply NumPy functions to bounded batches of a DataFrame via Arrow."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vecgroups.kernels.arrow import (
    Columns,
    rows_to_matrix,
    group_consecutive_rows,
    spool_batches,
    to_batches,
)

MATRIX_ELEMENTS = 500_000
MATRIX_ROWS = 2_000

ROW = "row"
"""Result column of :func:`map_vectors` that holds the input matrix row index for each output row."""

Key = Mapping[str, Any]
MatrixFunction = Callable[[np.ndarray], Iterable[Columns]]


def map_parts(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[Key, pa.RecordBatch], Iterable[Columns]],
    schema: str,
    *,
    part: Sequence[str] = (),
    order: Sequence[str] = (),
    shuffle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Group rows by ``keys`` and ``part`` and apply ``function`` to each group. Group sizes must be bounded.

    Each group is sorted by ``order``, nulls last. The output has the ``keys`` followed by the columns of
    ``schema``. ``shuffle`` overrides the default hash partitioning and must keep each group in one partition.

    Most groups are tiny, so unlike ``applyInArrow``, this packs many of them into one Arrow batch.
    """
    output_schema = _prepend_fields(rows, keys, schema)
    group_cols = [*part, *keys]
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = group_consecutive_rows(spool_batches(batches), group_cols)
        results = (
            {**key, **columns}
            for key, group_rows in groups
            for columns in function(key, group_rows)
        )
        return to_batches(results, arrow_schema)

    shuffled = shuffle(rows) if shuffle else rows.repartition(*group_cols)
    return shuffled.sortWithinPartitions(
        *group_cols, *map(asc_nulls_last, order)
    ).mapInArrow(map_partition, output_schema)


def map_vectors(
    vectors: DataFrame, keep_cols: Sequence[str], function: MatrixFunction, schema: str
) -> DataFrame:
    """Apply ``function`` to small matrices of equal-length dense or sparse vectors, without a shuffle.

    The output has ``keep_cols``, the vector length ``n`` and then the columns of ``schema``, with one
    row per vector unless ``function`` yields a ``ROW`` column.
    """
    vectors, keep_cols = vectors.selectExpr(
        *keep_cols, "vec", *shape_columns(vectors)
    ), [*keep_cols, "n"]
    output_schema = _prepend_fields(vectors, keep_cols, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        lengths = batch["n"].to_numpy()
        for n in np.unique(lengths).tolist():
            for chunk in map(
                batch.take, iter_row_batches(np.flatnonzero(lengths == n), n)
            ):
                for columns in function(rows_to_matrix(chunk, n)):
                    passthrough = (
                        chunk.select(keep_cols).take(columns[ROW])
                        if ROW in columns
                        else chunk.select(keep_cols)
                    )
                    yield {**dict(zip(keep_cols, passthrough.columns)), **columns}

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            chain.from_iterable(map(map_batch, spool_batches(batches))), arrow_schema
        )

    return vectors.mapInArrow(map_partition, output_schema)


def shape_columns(vectors: DataFrame) -> list[str]:
    """Return SQL expressions for the vector length ``n`` and, for sparse vectors, their ``positions``."""
    return ["n", "positions"] if "positions" in vectors.columns else ["size(vec) AS n"]


def iter_row_batches(rows: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Split row indices into batches that fit the matrix size limits for vectors of the given ``length``."""
    batch_size = min(max(1, MATRIX_ELEMENTS // length), MATRIX_ROWS)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _prepend_fields(
    rows: DataFrame, leading_cols: Sequence[str], schema: str
) -> StructType:
    return StructType(
        [*(rows.schema[name] for name in leading_cols), *StructType.fromDDL(schema)]
    )
