"""Evaluate user-specified triples, given as entries with columns ``entry_id, set_id, id_a, id_b, id_c``."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, size, when

from vecgroups.functions.vectors import is_valid_vector
from vecgroups.kernels.arrow import Columns, group_consecutive_rows, to_matrix
from vecgroups.kernels.exact import divide_to_float, sums_of_squares, variances
from vecgroups.operators.batches import Key, MatrixFunction, iter_row_batches, map_parts
from vecgroups.operators.skew import broadcast_if_small, lookup_join, with_shards
from vecgroups.operators.vectors import whole

MEMBER_COLUMNS = ("id_a", "id_b", "id_c")
ENTRIES_PER_SHARD = 400


def has_three_distinct_ids() -> Column:
    """Check that an entry's three ids are non-null and distinct."""
    return expr("id_a != id_b AND id_a != id_c AND id_b != id_c")


def explode_members() -> Column:
    """Explode an entry into three rows, one per member ``id``."""
    return explode(array(*MEMBER_COLUMNS)).alias("id")


def evaluate_entries(entries: DataFrame, stored_vectors: DataFrame) -> DataFrame:
    """Return each entry's ``status`` and, if it is ``ok``, the ``mean`` and ``variance`` of its vector sum."""

    def compute_stats(sums: np.ndarray) -> Iterator[Columns]:
        totals, n = sums.sum(axis=1), sums.shape[1]
        yield {
            "status": "ok",
            "mean": divide_to_float(totals, n),
            "variance": variances(totals, sums_of_squares(sums), n),
        }

    evaluated = map_listed_sums(
        entries,
        whole(stored_vectors),
        compute_stats,
        "status string, mean double, variance double",
    )
    return evaluated.drop("set_id", "n").unionByName(
        find_invalid_entries(entries, stored_vectors), allowMissingColumns=True
    )


def find_invalid_entries(entries: DataFrame, stored_vectors: DataFrame) -> DataFrame:
    """Return ``entry_id, status`` for entries that cannot be summed, reporting the first failed check."""
    lengths = stored_vectors.select(
        "set_id",
        "id",
        when(is_valid_vector(col("vec")), size("vec")).otherwise(0).alias("n"),
    )
    status_expr = """
        CASE
            WHEN count(id) < 3 THEN 'incomplete'
            WHEN NOT different THEN 'repeated'
            WHEN count(n) < 3 THEN 'unknown'
            WHEN min(n) = 0 THEN 'broken'
            WHEN min(n) < max(n) THEN 'uneven'
        END AS status"""
    members = entries.select(
        "entry_id",
        "set_id",
        has_three_distinct_ids().alias("different"),
        explode_members(),
    )
    return (
        lookup_join(members, lengths, ["set_id", "id"], "left")
        .groupBy("entry_id", "different")
        .agg(expr(status_expr))
        .filter("status IS NOT NULL")
        .drop("different")
    )


def map_listed_sums(
    entries: DataFrame,
    vectors: DataFrame,
    function: MatrixFunction,
    schema: str,
    entries_per_shard: int = ENTRIES_PER_SHARD,
    *,
    within: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function`` to the vector sums of entries that reference three distinct valid vectors of equal length.

    The output columns are ``set_id, entry_id``, the entry columns in ``keep``, ``n`` and the columns of ``schema``.
    ``n`` defaults to the length of ``vec`` if ``vectors`` has no such column.

    Each set's entries are split into shards, and each shard receives one copy of every vector it references.
    This avoids copying vectors per entry and prevents skew from hot sets or hot vectors. Entries share a shard
    only if they match on the ``within`` columns; if such groups reference few vectors, shards can be much larger.
    """
    if "n" not in vectors.columns:
        vectors = vectors.withColumn("n", size("vec"))
    shard_keys = [*within, "shard"]
    entry_columns = ["entry_id", *keep]
    candidates = entries.filter(has_three_distinct_ids()).select(
        "set_id", *within, *entry_columns, *MEMBER_COLUMNS
    )
    candidates = with_shards(
        candidates, ["set_id", *within], ["entry_id"], entries_per_shard
    ).drop("shards")
    referenced_ids = candidates.select(
        "set_id", *shard_keys, explode_members()
    ).distinct()
    members = vectors.select("set_id", "id", "n", "vec").join(
        broadcast_if_small(referenced_ids), ["set_id", "id"]
    )

    def process_shard(_: Key, batch: pa.RecordBatch) -> Iterator[Columns]:
        *vectors_by_length, (_, entry_rows) = group_consecutive_rows([batch], ["n"])
        for length_key, vector_rows in vectors_by_length:
            indices = np.array(
                [
                    pc.index_in(entry_rows[name], vector_rows["id"]).fill_null(-1)
                    for name in MEMBER_COLUMNS
                ]
            )
            matrix = to_matrix(vector_rows["vec"])
            for matched in iter_row_batches(
                np.flatnonzero(indices.min(axis=0) >= 0), matrix.shape[1]
            ):
                for columns in function(matrix[indices[:, matched]].sum(axis=0)):
                    yield {
                        **columns,
                        **length_key,
                        **{
                            name: entry_rows[name].take(matched)
                            for name in entry_columns
                        },
                    }

    rows = members.unionByName(candidates, allowMissingColumns=True)
    fields = [
        "entry_id bigint",
        *(f"{name} {dict(candidates.dtypes)[name]}" for name in keep),
        "n int",
        schema,
    ]
    return map_parts(
        rows, ["set_id"], process_shard, ", ".join(fields), part=shard_keys, order=["n"]
    )
