"""Vector comparisons in bounded-size tiles for the neighbour search in :mod:`vecgroups.llm.neighbours`.

Each node is a row with the columns ``node``, ``n_copies``, ``vector`` and ``space``. Nodes with the same
label and vector dimension share a ``space``.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, posexplode

from vecgroups.kernels.arrow import Columns, prefetch_batches, to_matrix
from vecgroups.llm.texts import READ_AHEAD_BYTES, with_computed_columns
from vecgroups.operators.batches import Key, map_parts
from vecgroups.operators.components import union_components
from vecgroups.operators.skew import lookup_join, salted_join
from vecgroups.sources.workspace import settle

TILE_ROWS = 512
CODE_BITS = 62

_AUDIT_ROWS = 1024
# Safety margin for cosines, well above floating-point rounding error.
_CORE_MARGIN = 1e-9
# Safety margin for angles, whose rounding error is largest near 0.
_REACH_MARGIN = 1e-5
_EDGE_COLUMNS = ["node", "other", "cosine", "n_copies"]


def with_lsh_codes(nodes: DataFrame, seeds: range) -> DataFrame:
    """Return one row per node and ``seed``, with its random-hyperplane LSH ``code`` for that seed.

    Sorting by code is like traversing the leaves of a random projection tree: similar vectors tend to stay close.
    """

    def compute_codes(vectors: pa.Array) -> dict[str, pa.Array]:
        dims = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), len(seeds)), np.int64)
        for dim in np.unique(dims):
            row_indices = np.flatnonzero(dims == dim)
            matrix = _to_scaled_matrix(vectors.take(row_indices))
            for seed_idx, seed in enumerate(seeds):
                hyperplanes = np.random.default_rng(seed).standard_normal(
                    (dim, CODE_BITS)
                )
                codes[row_indices, seed_idx] = (
                    matrix @ hyperplanes > 0
                ) @ 2 ** np.arange(CODE_BITS)
        return {
            "codes": pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * len(seeds), codes.ravel()
            )
        }

    hashed = with_computed_columns(
        nodes, col("vector"), compute_codes, "codes array<bigint>"
    )
    return hashed.select(*nodes.columns, posexplode("codes").alias("seed", "code"))


def propose_edges(
    sorted_nodes: DataFrame, min_cosine: float, n_nearest: int, max_links: int
) -> DataFrame:
    """Generate candidate edges between nearby rows of each partition. Nodes in one ``cell`` are always compared.

    Returns edges from ``node`` to ``other``, with their ``cosine`` and the ``n_copies`` of ``other``. Each node
    gets its top ``max_links`` links and ``n_nearest`` nearest nodes, if they are closer than its ``worst`` neighbour.
    Any link may be pruned from a neighbour list, so *bridge* edges with a null cosine preserve connectivity.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(prefetch_batches(batches, READ_AHEAD_BYTES)):
            node_ids, first_indices = np.unique(
                tile["node"].to_numpy(), return_index=True
            )
            tile = tile.take(first_indices)
            cosines = _pairwise_cosines(tile["vector"])
            is_linked = cosines >= min_cosine
            is_closer = cosines > tile["worst"].to_numpy()[:, None]
            if is_linked.any():
                roots = node_ids[
                    union_components(np.arange(len(node_ids)), *np.nonzero(is_linked))
                ]
                src = node_ids[node_ids != roots]
                dst = roots[node_ids != roots]
                yield pa.record_batch(
                    [src, dst, pa.nulls(len(src), pa.float64()), np.zeros_like(src)],
                    _EDGE_COLUMNS,
                )
            if is_linked.sum(axis=1).max() > max_links:
                is_linked &= _top_k_per_row(cosines, max_links)
            src, dst = np.nonzero(
                is_closer & (is_linked | _top_k_per_row(cosines, n_nearest))
            )
            yield pa.record_batch(
                [
                    node_ids[src],
                    node_ids[dst],
                    cosines[src, dst],
                    tile["n_copies"].take(dst),
                ],
                _EDGE_COLUMNS,
            )

    input_df = sorted_nodes.select(
        "space", "cell", "node", "n_copies", "worst", "vector"
    )
    edges = input_df.mapInArrow(
        generate_edges, "node bigint, other bigint, cosine double, n_copies bigint"
    )
    return edges.withColumn("is_bridge", isnull("cosine"))


def find_cross_component_links(
    members: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Return all pairs of linked components, as a ``root`` from ``members`` and an ``other`` root from ``nodes``.

    By the triangle inequality, a node can link to a member only if its angle to the component's centroid is at most
    the component's radius plus the threshold angle. Only these candidates are compared with the members, in tiles.
    """

    def select_candidates(
        node_batch: pa.RecordBatch, component_batch: pa.RecordBatch, cosines: np.ndarray
    ) -> Columns:
        max_angle = (
            np.arccos(component_batch["closeness"].to_numpy().clip(-1, 1))
            + math.acos(min_cosine)
            + _REACH_MARGIN
        )
        in_range = (max_angle >= math.pi) | (cosines >= np.cos(max_angle))
        node_idx, root_idx = np.nonzero(
            in_range
            & (
                node_batch["root"].to_numpy()[:, None]
                != component_batch["root"].to_numpy()
            )
        )
        return {
            "node": node_batch["node"].take(node_idx),
            "root": component_batch["root"].take(root_idx),
        }

    def find_linked_roots(
        candidate_batch: pa.RecordBatch,
        member_batch: pa.RecordBatch,
        cosines: np.ndarray,
    ) -> Columns:
        linked_roots = np.unique(
            candidate_batch["other"].to_numpy()[(cosines >= min_cosine).any(axis=1)]
        )
        return {
            "root": np.full(len(linked_roots), member_batch["root"][0].as_py()),
            "other": linked_roots,
        }

    centroids = _compute_centroids(members)
    components = (
        _with_centroid_similarity(members, centroids)
        .groupBy("space", "root")
        .agg(F.min("closeness").alias("closeness"))
    )
    components = components.join(centroids.hint("merge"), "root").withColumnRenamed(
        "centre", "vector"
    )
    components = settle(components.withColumn("node", col("root")))
    nodes = nodes.select("space", "node", "root", "vector")
    candidate_ids = _compare_shard_pairs(
        nodes, components, "space", select_candidates, "node bigint, root bigint"
    )
    candidates = settle(
        candidate_ids.join(
            nodes.selectExpr("node", "root AS other", "vector").hint("merge"), "node"
        )
    )
    return _compare_shard_pairs(
        candidates,
        members.select("root", "node", "vector"),
        "root",
        find_linked_roots,
        "root bigint, other bigint",
    )


def count_intra_component_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """Count exactly how many nodes (``n_found``) and rows (``n_rows``) each node links to within its component.

    Nodes within half the threshold angle of the centroid form the component's *core*. By the triangle inequality
    they are all linked, so they are counted without being compared. Only pairs involving a non-core (*fringe*)
    node are compared in tiles, and each tile emits only counts. A tight cluster of any size therefore takes linear time.
    """

    def count_tile_links(key: Key, tile: pa.RecordBatch) -> Iterator[Columns]:
        shards = tile["shard"].to_numpy()
        belongs_to_tile = (shards[:, None] != shards) | (key["low"] == key["high"])
        is_linked = (_pairwise_cosines(tile["vector"]) >= min_cosine) & belongs_to_tile
        yield {
            "node": tile["node"],
            "n_found": is_linked.sum(axis=1),
            "n_rows": is_linked @ tile["n_copies"].to_numpy(),
        }

    members = settle(_with_core_flag(members, min_cosine))
    component_sizes = members.groupBy("root").agg(
        expr("count_if(in_core) AS core_nodes"),
        expr("sum(if(in_core, n_copies, 0)) AS core_rows"),
        expr(f"ceil(count_if(in_core) / {TILE_ROWS}) AS core_shards"),
        expr(f"ceil(count_if(NOT in_core) / {TILE_ROWS}) AS fringe_shards"),
    )
    members = lookup_join(members, component_sizes, ["root"])
    schema = "node bigint, n_found bigint, n_rows bigint"
    tile_counts = map_parts(
        _fringe_tiles(members),
        [],
        count_tile_links,
        schema,
        part=["root", "low", "high"],
    )
    counts = tile_counts.union(
        members.filter("in_core").selectExpr(
            "node", "core_nodes - 1", "core_rows - n_copies"
        )
    )
    return counts.groupBy("node").agg(
        F.sum("n_found").alias("n_found"), F.sum("n_rows").alias("n_rows")
    )


def count_true_links(
    nodes: DataFrame, queries: pa.Table, min_cosine: float
) -> DataFrame:
    """Count links (``n_true``) for a small set of ``queries`` by brute force, omitting queries with no links."""
    queries_bc = nodes.sparkSession.sparkContext.broadcast(queries)

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spaces = queries_bc.value["space"].to_numpy()
        ids = queries_bc.value["node"].to_numpy()
        query_indices = {
            space: np.flatnonzero(spaces == space) for space in set(spaces)
        }
        matrices = {
            space: _to_scaled_matrix(
                queries_bc.value["vector"].take(idx).combine_chunks()
            )
            for space, idx in query_indices.items()
        }
        counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for space in query_indices.keys() & batch["space"].unique().to_pylist():
                space_batch = batch.filter(pc.equal(batch["space"], space))
                for block in (
                    space_batch[start : start + _AUDIT_ROWS]
                    for start in range(0, len(space_batch), _AUDIT_ROWS)
                ):
                    is_linked = (
                        _cosines(matrices[space], _to_scaled_matrix(block["vector"]))
                        >= min_cosine
                    )
                    is_other_node = (
                        ids[query_indices[space], None] != block["node"].to_numpy()
                    )
                    counts[query_indices[space]] += (is_linked & is_other_node).sum(
                        axis=1
                    )
        yield pa.record_batch([ids[counts > 0], counts[counts > 0]], ["node", "n_true"])

    partial_counts = nodes.select("space", "node", "vector").mapInArrow(
        count_partition_links, "node bigint, n_true bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("n_true").alias("n_true"))


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add the ``in_core`` flag. Any centroid gives correct counts, provided the whole component uses the same one."""
    in_core = col("closeness") >= math.sqrt((1 + min_cosine) / 2) + _CORE_MARGIN
    return _with_centroid_similarity(members, _compute_centroids(members)).select(
        *members.columns, in_core.alias("in_core")
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    elements = members.select("root", posexplode(_max_abs_scaled_vector()))
    means = elements.groupBy("root", "pos").agg(expr("float(avg(col)) AS mean"))
    return settle(
        means.groupBy("root").agg(
            expr("array_sort(collect_list(struct(pos, mean))).mean AS centre")
        )
    )


def _with_centroid_similarity(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``closeness``: each node's cosine similarity to its component's centroid, or -1 if the centroid is zero."""

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)"

    cosine = f"try_divide({dot('scaled', 'centre')}, sqrt({dot('scaled', 'scaled')} * {dot('centre', 'centre')}))"
    joined = salted_join(members, centroids, ["root"], identity=["node"]).withColumn(
        "scaled", _max_abs_scaled_vector()
    )
    return joined.selectExpr(*members.columns, f"coalesce({cosine}, -1D) AS closeness")


def _max_abs_scaled_vector() -> Column:
    max_abs = "array_repeat(greatest(double(array_max(vector)), -double(array_min(vector))), size(vector))"
    return expr(f"zip_with(vector, {max_abs}, (x, peak) -> x / peak)")


def _compare_shard_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each pair of ``left`` and ``right`` shards sharing a ``key``, with their cosine matrix."""

    def compare_tile(_: Key, tile: pa.RecordBatch) -> Iterator[Columns]:
        left_batch = tile.filter(tile["is_left"])
        right_batch = tile.filter(pc.invert(tile["is_left"]))
        if len(left_batch) and len(right_batch):
            yield compare(
                left_batch,
                right_batch,
                _cosines(
                    _to_scaled_matrix(left_batch["vector"]),
                    _to_scaled_matrix(right_batch["vector"]),
                ),
            )

    combined = left.selectExpr("*", "true AS is_left")
    combined = combined.unionByName(
        right.selectExpr("*", "false AS is_left"), allowMissingColumns=True
    )
    shard_counts = combined.groupBy(key).agg(
        expr(f"ceil(count_if(is_left) / {TILE_ROWS}) AS left_shards"),
        expr(f"ceil(count_if(NOT is_left) / {TILE_ROWS}) AS right_shards"),
    )
    shard = "pmod(xxhash64(node), if(is_left, left_shards, right_shards)) AS shard"
    partner = (
        "explode(sequence(0, if(is_left, right_shards, left_shards) - 1)) AS partner"
    )
    replicated = lookup_join(
        combined, shard_counts.filter("left_shards > 0 AND right_shards > 0"), [key]
    ).selectExpr("*", shard, partner)
    tiles = replicated.selectExpr(
        "*",
        "if(is_left, shard, partner) AS down",
        "if(is_left, partner, shard) AS across",
    )
    return map_parts(tiles, [], compare_tile, schema, part=[key, "down", "across"])


def _fringe_tiles(members: DataFrame) -> DataFrame:
    """Replicate each node to every shard pair ``(low, high)`` that includes its ``shard`` and has a fringe shard."""
    shard = "if(in_core, fringe_shards + pmod(xxhash64(node), core_shards), pmod(xxhash64(node), fringe_shards))"
    partner = "explode(sequence(0, fringe_shards + if(in_core, 0, core_shards) - 1))"
    replicated = members.filter("fringe_shards > 0").selectExpr(
        "*", f"{shard} AS shard", f"{partner} AS partner"
    )
    tile_keys = "least(shard, partner) AS low", "greatest(shard, partner) AS high"
    return replicated.selectExpr(
        "root", *tile_keys, "shard", "node", "n_copies", "vector"
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield tiles of whole cells from a single space, ending each once it has at least ``TILE_ROWS`` rows."""
    pending = None
    for batch in batches:
        rows, start = pa.concat_batches([pending, batch]) if pending else batch, 0
        space_ends, cell_ends = (
            pc.run_end_encode(rows[name]).run_ends.to_numpy()
            for name in ("space", "cell")
        )
        for start, space_end in pairwise([0, *space_ends]):
            while (
                end := cell_ends[
                    np.searchsorted(cell_ends, min(start + TILE_ROWS, len(rows)))
                ]
            ) < space_end:
                yield rows[start:end]
                start = end
            if space_end < len(rows):
                yield rows[start:space_end]
        pending = rows[start:]
    if pending:
        yield pending


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two to keep their squares in range without rounding."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosines(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        rows
        @ columns.T
        / np.sqrt(np.outer((rows * rows).sum(axis=1), (columns * columns).sum(axis=1)))
    )


def _pairwise_cosines(vectors: pa.Array) -> np.ndarray:
    """Return an exactly symmetric cosine similarity matrix, with ``-inf`` on the diagonal to exclude self-matches."""
    cosines = _cosines(matrix := _to_scaled_matrix(vectors), matrix)
    np.fill_diagonal(cosines, -np.inf)
    return np.minimum(cosines, cosines.T)


def _top_k_per_row(matrix: np.ndarray, count: int) -> np.ndarray:
    mask = np.zeros(matrix.shape, bool)
    kth = max(matrix.shape[1] - count, 0)
    np.put_along_axis(mask, np.argpartition(matrix, kth)[:, kth:], True, axis=1)
    return mask
