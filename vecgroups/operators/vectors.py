"""Filter out invalid vectors, and build vectors from float embeddings or individual cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from vecgroups.functions.vectors import (
    has_negative,
    is_quantisable,
    is_valid_vector,
    quantise,
)
from vecgroups.operators.batches import map_vectors


def whole(vectors: DataFrame) -> DataFrame:
    """Keep rows whose ``vec`` is non-null, non-empty and has no null elements."""
    return vectors.filter(is_valid_vector(col("vec")))


def filter_non_negative(vectors: DataFrame) -> DataFrame:
    """Keep rows with no negative elements, as required for count-min error bounds to hold."""
    return vectors.filter(~has_negative(col("vec")))


def quantised(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantise each float ``embedding`` whose scaled elements all fit in 32 bits, returning ``vec_id, vec``."""
    embedding = col("embedding")
    valid_embeddings = embeddings.filter(is_quantisable(embedding, scale))
    return valid_embeddings.select("vec_id", quantise(embedding, scale).alias("vec"))


def sparse_from_cells(
    cells: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``n, pos, amount`` cells, one per key and position, into sparse vectors.

    The result has ``n``, ``positions`` in ascending order, the matching amounts as ``vec``, and ``aggregates``.
    """
    sorted_cells = sort_array(collect_list(struct("pos", "amount")))
    return (
        cells.groupBy(*keys, "n")
        .agg(sorted_cells.alias("cells"), *aggregates)
        .withColumns({"positions": col("cells.pos"), "vec": col("cells.amount")})
        .drop("cells")
    )


def to_dense(sparse: DataFrame) -> DataFrame:
    """Convert sparse vectors to dense vectors of length ``n``."""
    passthrough_cols = [
        column for column in sparse.columns if column not in ("n", "positions", "vec")
    ]
    return map_vectors(
        sparse, passthrough_cols, lambda matrix: [{"vec": matrix}], "vec array<bigint>"
    )
