"""Top-k searches for the lowest-variance triples per set or per vector, without a threshold.

Each task emits only its local best candidates, which Spark then ranks by their exact order keys.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.fans import iter_pair_fans
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import iter_triple_scores, find_top_k_triples
from vecgroups.kernels.weights import Condition
from vecgroups.operators.search import TRIPLE_COLUMNS
from vecgroups.operators.tiling import Tiling


def lowest_triples(tiling: Tiling, count: int) -> DataFrame:
    """Return each set's ``count`` lowest-variance triples with their rank ``place``, breaking ties by smallest ids."""

    def kernel(tile: Tile) -> Iterator[Columns]:
        weights = tile.variance
        # The k-th smallest score of any sample is an upper bound for the top k, which lets the search prune the rest.
        sample_scores = np.empty(0, dtype=np.int64)
        for scores in iter_triple_scores(tile, weights):
            sample_scores = np.concatenate([sample_scores, scores])
            if len(sample_scores) >= count:
                break
        kth_index = min(count, len(sample_scores)) - 1
        upper_bound = int(np.partition(sample_scores, kth_index)[kth_index])
        triples = find_top_k_triples(
            tile, Condition(weights, upper_bound, low=True), count
        )
        scores = weights.scores(triples)
        yield {
            **tile.named(triples),
            "variance": weights.values(scores),
            "order_key": weights.order_keys(scores),
        }

    rank_window = Window.partitionBy(tiling.keys).orderBy("order_key", *TRIPLE_COLUMNS)
    return (
        tiling.map(
            kernel,
            f"{tiling.id_fields(*TRIPLE_COLUMNS)}, variance double, order_key binary",
        )
        .select(
            *tiling.keys,
            row_number().over(rank_window).alias("place"),
            *TRIPLE_COLUMNS,
            "variance",
        )
        .filter(col("place") <= count)
    )


def best_partners(tiling: Tiling) -> DataFrame:
    """Return the other two members (``partner1 < partner2``) of each vector's lowest-variance triple."""
    schema = f"{tiling.id_fields('id', 'partner1', 'partner2')}, variance double, order_key binary"
    return (
        tiling.map(_best_partners_in_tile, schema)
        .groupBy(*tiling.keys, "id")
        .agg(
            F.min(struct("order_key", "partner1", "partner2", "variance")).alias("best")
        )
        .select(*tiling.keys, "id", "best.partner1", "best.partner2", "best.variance")
    )


def _best_partners_in_tile(tile: Tile) -> Iterator[Columns]:
    """Find the best third member for every pair, then select each vector's best triple from its pairs."""
    layer = tile.variance.layers[0].copy()
    sentinel_score = 3 * layer.max() + 1
    np.fill_diagonal(layer, sentinel_score - 2 * layer.min())
    best_scores = np.full(len(tile), sentinel_score, dtype=layer.dtype)
    candidates = []
    for fan in iter_pair_fans(tile.blocks):
        for chunk, sums in fan.sums(layer):
            min_indices = sums.argmin(axis=1)
            scores = sums[np.arange(len(min_indices)), min_indices]
            thirds = fan.thirds[min_indices]
            for member, partner in (
                (chunk.first, chunk.second),
                (chunk.second, chunk.first),
            ):
                np.minimum.at(best_scores, member, scores)
                is_best = (scores == best_scores[member]) & (scores < sentinel_score)
                candidates.append(
                    np.array([member[is_best], partner[is_best], thirds[is_best]])
                )
    triples = np.hstack(candidates)
    triples[1:].sort(axis=0)
    scores = tile.variance.scores(triples)
    order = np.lexsort((triples[2], triples[1], scores, triples[0]))
    best_indices = order[np.unique(triples[0, order], return_index=True)[1]]
    yield {
        **dict(
            zip(
                ("id", "partner1", "partner2"),
                map(tile.ids.take, triples[:, best_indices]),
            )
        ),
        "variance": tile.variance.values(scores[best_indices]),
        "order_key": tile.variance.order_keys(scores[best_indices]),
    }
