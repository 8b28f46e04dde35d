"""Extend given pairs to triples with every other vector of the same set and length.

Each group's pairs are split into shards and its vectors into blocks. A task compares one shard with
one block at a time, so the total cost is O(pairs * vectors).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    struct,
)

from vecgroups.kernels.arrow import Columns, to_matrix
from vecgroups.kernels.exact import order_keys, divide_to_float
from vecgroups.kernels.weights import pair_scaled_variances
from vecgroups.operators.batches import Key, map_parts
from vecgroups.operators.pairs import PAIR_COLUMNS
from vecgroups.operators.skew import lookup_join, salted_join, sized_lookup, with_shards
from vecgroups.operators.tiling import MAX_BLOCK_ELEMENTS, MAX_BLOCK_VECTORS, Tiling
from vecgroups.sources.workspace import settle, checkpoint_and_count

# Takes n and a pair-by-candidate matrix of scaled variances (-1 where the candidate is already in the pair).
# Yields the row and column indices to keep.
CompletionSelector = Callable[
    [int, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]


def find_best_completions(pairs: DataFrame, tiling: Tiling) -> DataFrame:
    """Return ``pairs`` with the best third member (``best_id``) for ``id_a, id_b`` and the resulting ``variance``.

    Both are null if the pair is not two complete vectors of the same length, or has no candidate.
    Pairs are deduplicated so that each is evaluated once.
    """

    def select_min_variance(
        _: int, scaled_variances: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        valid_rows = np.flatnonzero(scaled_variances.max(axis=1) >= 0)
        scaled_variances[scaled_variances < 0] = scaled_variances.max() + 1
        yield valid_rows, scaled_variances.argmin(axis=1)[valid_rows]

    join_keys = [*tiling.keys, *PAIR_COLUMNS]
    ordered_pairs = pairs.selectExpr(
        "*", "least(id_a, id_b) AS id1", "greatest(id_a, id_b) AS id2"
    )
    best = (
        complete_pairs(
            ordered_pairs.select(join_keys).filter("id1 < id2").distinct(),
            tiling,
            select_min_variance,
        )
        .groupBy(join_keys)
        .agg(F.min(struct("order_key", "third", "variance")).alias("best"))
    )
    return lookup_join(ordered_pairs, best, join_keys, "left").selectExpr(
        *pairs.columns, "best.third AS best_id", "best.variance"
    )


def complete_pairs(
    pairs: DataFrame, tiling: Tiling, selector: CompletionSelector
) -> DataFrame:
    """Return ``id1, id2, third, variance, order_key`` for the completions of distinct pairs kept by ``selector``."""

    def score_completions(key: Key, batch: pa.RecordBatch) -> Iterator[Columns]:
        n_candidates = batch.num_rows - batch["id"].null_count
        candidates = batch[:n_candidates]
        query_pairs = batch[n_candidates:]
        if not (query_pairs.num_rows and candidates.num_rows):
            return
        scaled_variances = pair_scaled_variances(
            to_matrix(query_pairs["vec1"]) + to_matrix(query_pairs["vec2"]),
            to_matrix(candidates["vec"]),
        )
        for id_col in PAIR_COLUMNS:
            positions = (
                pc.index_in(query_pairs[id_col], candidates["id"])
                .fill_null(-1)
                .to_numpy()
            )
            scaled_variances[positions >= 0, positions[positions >= 0]] = -1
        for pair_idx, candidate_idx in selector(key["n"], scaled_variances):
            yield {
                **{
                    id_col: query_pairs[id_col].take(pair_idx)
                    for id_col in PAIR_COLUMNS
                },
                "third": candidates["id"].take(candidate_idx),
                "variance": divide_to_float(
                    scaled_variances[pair_idx, candidate_idx], key["n"] ** 2
                ),
                "order_key": order_keys(
                    scaled_variances[pair_idx, candidate_idx], key["n"] ** 2
                ),
            }

    group_cols = tiling.group
    shard_size = least(lit(MAX_BLOCK_VECTORS), ceil(MAX_BLOCK_ELEMENTS / col("n")))
    sharded_pairs = with_shards(
        settle(_with_vectors(pairs, tiling)), group_cols, PAIR_COLUMNS, shard_size
    )
    grid = (
        sharded_pairs.select(*group_cols, "shards")
        .distinct()
        .join(tiling.groups.select(*group_cols, "blocks"), group_cols)
    )
    grid, n_groups = checkpoint_and_count(grid)
    pair_rows = sized_lookup(
        sharded_pairs.drop("shards"), grid, n_groups, group_cols
    ).withColumn("block", _explode_range("blocks"))
    candidate_rows = sized_lookup(
        tiling.members().drop("blocks"), grid, n_groups, group_cols
    )
    candidate_rows = candidate_rows.withColumn("shard", _explode_range("shards"))
    rows = pair_rows.unionByName(candidate_rows, allowMissingColumns=True)
    schema = (
        f"{tiling.id_fields(*PAIR_COLUMNS, 'third')}, variance double, order_key binary"
    )
    return map_parts(
        rows,
        group_cols,
        score_completions,
        schema,
        part=["shard", "block"],
        order=["id"],
    )


def _with_vectors(pairs: DataFrame, tiling: Tiling) -> DataFrame:
    """Join each pair to its vectors as ``vec1, vec2`` (in either order), keeping pairs of equal length ``n``."""
    members = pairs.withColumn("id", explode(array(*PAIR_COLUMNS)))
    return (
        salted_join(
            members, tiling.vectors, [*tiling.keys, "id"], identity=PAIR_COLUMNS
        )
        .groupBy(*tiling.group, *PAIR_COLUMNS)
        .agg(collect_list("vec").alias("vectors"))
        .filter("size(vectors) = 2")
        .selectExpr(
            *tiling.group, *PAIR_COLUMNS, "vectors[0] AS vec1", "vectors[1] AS vec2"
        )
    )


def _explode_range(count: str) -> Column:
    return expr(f"explode(sequence(0, {count} - 1))")
