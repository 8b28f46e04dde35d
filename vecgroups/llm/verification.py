"""Exact verification for the Jaccard similarity join, in bounded tiles and without materialising pairs as rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from vecgroups.kernels.arrow import Columns
from vecgroups.llm.segment_index import SimilarityConfig
from vecgroups.llm.words import run_indices
from vecgroups.operators.batches import Key, map_parts
from vecgroups.operators.components import union_components
from vecgroups.operators.skew import sized_lookup
from vecgroups.sources.workspace import settle, checkpoint_with_metrics

# Target number of shingles on each side of a tile, including a fixed overhead per text.
SHARD_SHINGLES = 100_000
SHINGLES_PER_TEXT = 150

_COLUMNS_AT_ONCE = 4096
_SIDES = ("guest", "host")


class Meetings:
    """Candidate groups keyed by ``leader``, each comparing its left side (guests) with its right side (hosts).

    ``members`` has the ``node``, its approximate ``size``, the ``root`` of its current component, and the flags
    ``is_guest`` and ``is_host``. Both sides of a large group are sharded, and each pair of a left and a right
    shard forms a tile. ``n_copies`` is the replication factor: the average number of tiles a text is sent to.
    """

    def __init__(self, members: DataFrame):
        members = settle(
            members.select("leader", "node", "size", "root", "is_guest", "is_host")
        )
        weights = (
            f"sum(if(is_{side}, size + {SHINGLES_PER_TEXT}, 0)) AS {side}_weight"
            for side in _SIDES
        )
        shard_counts = (
            f"ceil({side}_weight / {SHARD_SHINGLES}) AS {side}_shards"
            for side in _SIDES
        )
        group_sizes = (
            members.groupBy("leader")
            .agg(*map(expr, weights))
            .selectExpr("*", *shard_counts)
        )
        replicated_weight = "sum(double(guest_weight) * host_shards + double(host_weight) * guest_shards)"
        group_sizes, metrics = checkpoint_with_metrics(
            group_sizes,
            n_meetings=count("*"),
            n_copies=expr(f"{replicated_weight} / sum(guest_weight + host_weight)"),
        )
        self._members = sized_lookup(
            members, group_sizes, metrics["n_meetings"], ["leader"], identity=["node"]
        )
        self.n_copies = metrics["n_copies"]

    def links(self, texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
        """Return enough edges between components, with ``id > root``, to connect every similar candidate pair.

        ``texts`` has the ``text`` of each ``node``. The comparison uses the actual words, not their hashes.
        """

        def verify_tile(_: Key, tile: pa.RecordBatch) -> Iterator[Columns]:
            is_left = tile["as_guest"].to_numpy(False)
            roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
            shingle_sets = np.array(
                [
                    _shingles(text, similarity.width)
                    for text in tile["text"].to_pylist()
                ],
                object,
            )
            intersection_sizes = _intersection_sizes(
                shingle_sets[is_left], shingle_sets[~is_left]
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            union_sizes = sizes[is_left, None] + sizes[~is_left] - intersection_sizes
            left, right = np.nonzero(
                100 * intersection_sizes >= similarity.percent * union_sizes
            )
            new_roots = roots[
                union_components(
                    np.arange(len(roots)),
                    labels[is_left][left],
                    labels[~is_left][right],
                )
            ]
            yield {
                "id": roots[new_roots != roots],
                "root": new_roots[new_roots != roots],
            }

        def build_tiles_sql(side: str, other_side: str) -> str:
            shards = {side: f"pmod(xxhash64(node), {side}_shards)", other_side: "shard"}
            entry = f"struct({side == 'guest'} AS as_guest, {shards['guest']} * host_shards + {shards['host']} AS tile)"
            return f"if(is_{side}, transform(sequence(0, {other_side}_shards - 1), shard -> {entry}), array())"

        tiled = self._members.join(texts.hint("merge"), "node").selectExpr(
            "leader",
            "root",
            "text",
            f"inline(concat({build_tiles_sql('guest', 'host')}, {build_tiles_sql('host', 'guest')}))",
        )
        return settle(
            map_parts(
                tiled,
                [],
                verify_tile,
                "id bigint, root bigint",
                part=["leader", "tile"],
            )
        )


def _shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(width)))) or {tuple(words)}


def _intersection_sizes(
    left_sets: Sequence[set], right_sets: Sequence[set]
) -> np.ndarray:
    """Return the left-by-right matrix of intersection sizes, the product of the two sides' incidence matrices."""
    if min(len(left_sets), len(right_sets)) <= 4:
        return np.array([len(a & b) for a in left_sets for b in right_sets]).reshape(
            len(left_sets), len(right_sets)
        )
    common = set().union(*left_sets) & set().union(*right_sets)
    shingle_index = dict(zip(common, range(len(common))))

    def iter_incidence_chunks(sets: Sequence[set]) -> Iterator[np.ndarray]:
        indices = [
            [shingle_index[shingle] for shingle in shingles & common]
            for shingles in sets
        ]
        rows = run_indices(np.array([len(row) for row in indices]))
        columns = np.concatenate(indices).astype(np.int64)
        for start in range(0, len(common), _COLUMNS_AT_ONCE):
            matrix = np.zeros((len(sets), _COLUMNS_AT_ONCE), np.float32)
            in_chunk = (start <= columns) & (columns < start + _COLUMNS_AT_ONCE)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix[:, : len(common) - start]

    products = (
        (a @ b.T).astype(np.int64)
        for a, b in zip(
            iter_incidence_chunks(left_sets), iter_incidence_chunks(right_sets)
        )
    )
    return sum(products, np.zeros((len(left_sets), len(right_sets)), np.int64))
