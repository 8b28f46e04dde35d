"""Detect near-duplicate embeddings with NN-descent.

Each vector has a list of its nearest known neighbours, initialised from random projections. A neighbour
of a neighbour is likely to be close, so each pass refines the lists by comparing vectors that share a
neighbour (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures", 2011). A *link* is a pair whose cosine similarity meets the threshold. A list
containing only links may be truncated, so its capacity doubles until links no longer fill it. A recall
audit against brute-force ground truth determines when to stop.

List capacity is capped so that large near-duplicate clusters do not produce an edge for every pair.
Every discovered link merges its components, even if it is pruned from the lists. A component that still
has a full list is also compared with all vectors within its search radius and merged with any that link to it.
Its links are then counted exactly: by the triangle inequality near the centroid, and in tiles elsewhere.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from vecgroups.functions.columns import unique_column_name
from vecgroups.llm.duplicate_classes import with_component_ids
from vecgroups.llm.neighbour_tiles import (
    TILE_ROWS,
    count_intra_component_links,
    count_true_links,
    find_cross_component_links,
    propose_edges,
    with_lsh_codes,
)
from vecgroups.operators.components import merge_components_by_joins
from vecgroups.operators.skew import lookup_join, sized_lookup, with_shards
from vecgroups.sources.workspace import (
    release_checkpoints,
    save_with_metrics,
    settle,
    checkpoint_and_count,
    settle_as_table,
    tidy_step,
)

logger = logging.getLogger(__name__)

_NO_NEIGHBOUR = -2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Neighbour lists have a capacity between ``n_neighbours`` and ``max_neighbours`` and are initialised from
    ``n_projections`` random projections. Each pass uses ``n_pivots`` entries per list. The recall audit compares
    hash-sampled batches of ``audit_size`` vectors with all others, until ``audit_linked`` of them have links but
    too few to fill a list, or the vectors are exhausted. If a pass ends below ``target_recall``, the next adds
    ``n_projections`` new projections. The search stops once the target is met and a pass adds at most a
    ``tolerance`` fraction of the links, or after ``max_passes``. It fails if the final recall is below ``min_recall``.
    """

    min_cosine: float = 0.98
    n_neighbours: int = 8
    max_neighbours: int = 64
    n_pivots: int = 4
    n_projections: int = 6
    audit_size: int = 2000
    target_recall: float = 0.99
    min_recall: float = 0.9
    tolerance: float = 0.001
    max_passes: int = 30
    # This sample size detects a 1% miss rate among linked vectors with 95% probability.
    audit_linked: int = 300

    def __post_init__(self) -> None:
        if (
            not -1 <= self.min_cosine <= 1
            or min(self.n_neighbours, self.n_pivots, self.n_projections) < 1
        ):
            raise ValueError(
                "the cosine must be from -1 to 1, with at least one neighbour, pivot and projection"
            )
        if self.max_neighbours < self.n_neighbours:
            raise ValueError("lists cannot start longer than max_neighbours")
        if min(self.audit_size, self.audit_linked) < 1:
            raise ValueError("the audit needs at least one vector")


def near_duplicate_vectors(
    df: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Link vectors with the same ``label`` and dimension whose double-precision cosine similarity meets the threshold.

    Adds ``n_links``, the number of other directly linked rows; ``component_id``, the minimum id in the connected
    component; ``kept``, whether that equals the row's id; and ``audited_recall``, the estimated recall of the whole
    search, which is null if no two distinct vectors link. The threshold is inclusive, and pairs below it are never
    linked. Without a ``label``, vectors are grouped by dimension only.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains a null or
    non-finite element. Identical vectors, including duplicate rows, are all linked to each other but are
    deduplicated for the search. Ids need not be unique; ``component_id`` is null only if all of the component's ids are.
    """
    vector_col = col(vector)
    label_col = col(label).cast("string") if label else lit("")
    is_finite = forall(
        vector_col, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = label_col.isNotNull() & is_finite & exists(vector_col, lambda x: x != 0)
    digest = concat_ws(
        ":",
        *(
            F.hex(xxhash64(lit(salt), is_valid, label_col, vector_col))
            for salt in range(2)
        ),
    )
    valid_df = df.filter(is_valid).select(
        digest.alias("digest"),
        concat_ws(":", size(vector_col), label_col).alias("space"),
        vector_col.alias("vector"),
        col(id_column).alias("id"),
    )
    with tidy_step(df.sparkSession) as retain:
        nodes = valid_df.groupBy("digest", "space", "vector")
        nodes = nodes.agg(
            F.min("id").alias("least_id"), count("*").alias("n_copies")
        ).sortWithinPartitions("digest")
        nodes = settle_as_table(nodes.withColumn("node", monotonically_increasing_id()))
        components, degrees, recall = _search(
            nodes.select("space", "node", "n_copies", "vector"), config
        )
        nodes = nodes.drop("space", "vector").join(degrees, "node", "left")
        duplicates, n_duplicates = checkpoint_and_count(
            with_component_ids(nodes.filter("n_rows > 0 OR n_copies > 1"), components)
        )
        retain(duplicates)

    key_col = unique_column_name()
    match_col = unique_column_name()
    link_info = struct(
        expr("coalesce(n_rows, 0) + n_copies - 1 AS n_links"), "component_id"
    )
    lookup_df = duplicates.select(
        col("digest").alias(key_col), link_info.alias(match_col)
    )
    component_id = coalesce(col(match_col).component_id, col(id_column))
    output_columns = {
        "n_links": coalesce(col(match_col).n_links, lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col(id_column)),
        "audited_recall": lit(recall).cast("double"),
    }
    # The digest makes a lookup row about twice as wide as a row with a few numeric columns.
    df = sized_lookup(
        df.withColumn(key_col, digest), lookup_df, 2 * n_duplicates, [key_col], "left"
    )
    return df.withColumns(output_columns).drop(key_col, match_col)


def _search(
    nodes: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return the ``id``-to-``root`` component mapping, node degrees (``n_found``, ``n_rows``) and estimated recall."""
    ground_truth = _sample_ground_truth(nodes, config)
    if ground_truth.isEmpty():
        empty_df = ground_truth.select("node")
        components = empty_df.selectExpr("node AS id", "node AS root")
        return (
            components,
            empty_df.selectExpr("node", "0L AS n_found", "0L AS n_rows"),
            None,
        )
    for graph in _run_nn_descent(nodes, ground_truth, config):
        components, degrees = _find_components(graph, nodes, config)
        if (recall := _estimate_recall(degrees, ground_truth)) >= config.target_recall:
            break
    if recall < config.min_recall:
        raise RuntimeError(
            f"the audited recall is only {recall:.3f}; allow more passes, or more projections"
        )
    return components, degrees.drop("is_recounted"), recall


def _sample_ground_truth(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Sample linked nodes with their exact degree (``n_true``) and whether it fills a neighbour list (``fills_list``).

    Sparser graphs require more batches. The result is empty only if no node has a link.
    """
    remaining = keyed_nodes = nodes.withColumn(
        "turn", struct(xxhash64("vector").alias("hash"), "space", "node")
    )
    sparse, dense = [], []
    while len(sparse) < config.audit_linked and len(
        batch := remaining.orderBy("turn").limit(config.audit_size).toArrow()
    ):
        link_counts = count_true_links(
            nodes, batch.drop_columns("turn"), config.min_cosine
        ).collect()
        sparse += [
            (*row, False) for row in link_counts if row.n_true < config.max_neighbours
        ]
        if len(dense) < config.audit_linked:
            dense += [
                (*row, True)
                for row in link_counts
                if row.n_true >= config.max_neighbours
            ]
        last_key = struct(
            *(
                lit(value).alias(name)
                for name, value in batch["turn"][-1].as_py().items()
            )
        )
        remaining = keyed_nodes.filter(col("turn") > last_key)
    ground_truth = nodes.sparkSession.createDataFrame(
        sparse + dense, "node bigint, n_true bigint, fills_list boolean"
    )
    return settle(ground_truth.coalesce(1))


def _find_components(
    graph: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Return connected components and node degrees, recounting exactly in components with a full neighbour list."""
    endpoints = "greatest(node, other) AS id", "least(node, other) AS root"
    components = merge_components_by_joins(
        graph.filter("is_bridge").selectExpr(*endpoints)
    )

    degrees = _compute_degrees(graph, config).filter("n_found > 0")
    is_full = col("n_found") >= config.max_neighbours
    degrees, metrics = save_with_metrics(degrees, settle, {"n_full": count_if(is_full)})
    if not metrics["n_full"]:
        return components, degrees
    dense_nodes = _filter_to_components(degrees.filter(is_full), nodes, components)
    cross_links, n_cross_links = checkpoint_and_count(
        find_cross_component_links(
            dense_nodes, _with_roots(nodes, components), config.min_cosine
        )
    )
    if n_cross_links:
        components = merge_components_by_joins(
            components.unionByName(
                cross_links.withColumnRenamed("root", "node").selectExpr(*endpoints)
            )
        )
        dense_nodes = _filter_to_components(degrees.filter(is_full), nodes, components)
    exact_degrees = count_intra_component_links(
        dense_nodes, config.min_cosine
    ).withColumn("is_recounted", lit(True))
    return components, settle(
        degrees.join(dense_nodes.select("node"), "node", "left_anti").unionByName(
            exact_degrees
        )
    )


def _with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components.withColumnRenamed("id", "node"), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _filter_to_components(
    selected: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the nodes in the same component as any ``selected`` node."""
    return settle(
        lookup_join(
            _with_roots(nodes, components),
            _with_roots(selected, components).select("root").distinct(),
            ["root"],
        )
    )


def _run_nn_descent(
    nodes: DataFrame, ground_truth: DataFrame, config: NNDescentConfig
) -> Iterator[DataFrame]:
    """Yield the neighbour graph as ``node``-to-``other`` edges each time it converges, and after the final pass."""
    capped_truth = ground_truth.withColumn(
        "n_true", least("n_true", lit(config.max_neighbours))
    )
    graph, n_links = _prune_neighbour_lists(
        _random_projection_edges(
            nodes.withColumn("worst", lit(_NO_NEIGHBOUR)), 0, config
        ),
        config,
    )
    below_target = False
    for pass_number in range(1, config.max_passes + 1):
        prev_graph, prev_n_links = graph, n_links
        with tidy_step(nodes.sparkSession) as retain:
            pivots = settle(_select_pivots(graph, pass_number, config))
            edges = graph.drop("capacity").unionByName(
                _common_neighbour_edges(nodes, pivots, config)
            )
            if below_target:
                nodes_with_cutoff = nodes.join(
                    pivots.drop("pivots"), "node", "left"
                ).fillna({"worst": _NO_NEIGHBOUR})
                edges = edges.unionByName(
                    _random_projection_edges(nodes_with_cutoff, pass_number, config)
                )
            graph, n_links = _prune_neighbour_lists(edges, config)
            retain(graph)
        release_checkpoints(prev_graph)
        recall = _estimate_recall(
            _compute_degrees(
                graph.join(broadcast(ground_truth), "node", "left_semi"), config
            ),
            capped_truth,
        )
        logger.info(
            "pass %d: the lists hold %d links, with an audited recall of %.4f",
            pass_number,
            n_links,
            recall,
        )
        below_target = recall < config.target_recall
        if not below_target and n_links - prev_n_links <= config.tolerance * n_links:
            yield graph
            below_target = True
    yield graph


def _random_projection_edges(
    nodes: DataFrame, number: int, config: NNDescentConfig
) -> DataFrame:
    """Propose edges between nodes with nearby LSH codes. Range partitioning avoids skew from a single large label."""
    hashed = with_lsh_codes(
        nodes, range(number * config.n_projections, (number + 1) * config.n_projections)
    )
    sort_keys = ["space", "seed", "code", "node"]
    sorted_nodes = (
        hashed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("cell", col("node"))
    )
    # Across all projections, each list receives twice as many candidates as its initial capacity.
    n_nearest = -(-2 * config.n_neighbours // config.n_projections)
    return propose_edges(
        sorted_nodes, config.min_cosine, n_nearest, config.max_neighbours
    )


def _select_pivots(graph: DataFrame, number: int, config: NNDescentConfig) -> DataFrame:
    """Return each node's ``worst`` cosine and the ``pivots`` from its list used to find candidates in this pass.

    Linked neighbours and the node itself take priority. All nodes rank by the same hash, so nodes with
    similar lists select the same pivots. Expanded lists overlap enough to need only half as many pivots.
    """
    worst_cosine = when(count("cosine") < col("capacity"), _NO_NEIGHBOUR).otherwise(
        F.min("cosine")
    )
    self_edges = (
        graph.groupBy("node", "capacity")
        .agg(worst_cosine.alias("worst"))
        .withColumn("other", col("node"))
    )
    below_threshold = coalesce(col("cosine") < config.min_cosine, lit(False))
    rank = row_number().over(
        Window.partitionBy("node").orderBy(
            below_threshold, xxhash64("other", lit(number))
        )
    )
    n_pivots = when(
        col("capacity") > config.n_neighbours, -(-config.n_pivots // 2)
    ).otherwise(config.n_pivots)
    candidates = graph.unionByName(self_edges, allowMissingColumns=True).withColumn(
        "is_pivot", rank <= n_pivots
    )
    pivots = collect_list(when(col("is_pivot"), col("other")))
    return candidates.groupBy("node").agg(
        F.max("worst").alias("worst"), pivots.alias("pivots")
    )


def _common_neighbour_edges(
    nodes: DataFrame, pivots: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Propose edges between nodes that share a pivot. High-degree pivots are processed one shard pair at a time."""
    members = pivots.select("node", "worst", explode("pivots").alias("pivot"))
    members = with_shards(members, ["pivot"], ["node"], TILE_ROWS)
    partners = "filter(sequence(0, shards - 1), other -> other != shard OR shards = 1)"
    cells = f"transform({partners}, other -> xxhash64(pivot, least(shard, other), greatest(shard, other)))"
    members = members.join(nodes.hint("merge"), "node").withColumn(
        "cell", explode(expr(cells))
    )
    sorted_nodes = members.repartition("cell").sortWithinPartitions("space", "cell")
    return propose_edges(
        sorted_nodes, config.min_cosine, config.n_neighbours, config.max_neighbours
    )


def _prune_neighbour_lists(
    edges: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, int]:
    """Keep each node's nearest neighbours up to its ``capacity``, and return the graph and its link count.

    Capacity doubles while links fill the list. Bridge edges beyond the capacity are kept with a null cosine.
    """
    aggregations = (
        F.max(name).alias(name) for name in ("cosine", "n_copies", "is_bridge")
    )
    edges = edges.repartition("node").groupBy("node", "other").agg(*aggregations)
    node_window = Window.partitionBy("node").orderBy(desc("cosine"), "other")
    n_links = _count_links(config).over(
        node_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    doublings = greatest(ceil(log2((n_links + 1) / config.n_neighbours)), lit(0))
    capacity = least(
        config.n_neighbours * F.pow(2, doublings), lit(config.max_neighbours)
    ).cast("bigint")
    ranked = edges.withColumns(
        {"capacity": capacity, "rank": row_number().over(node_window)}
    )
    pruned = ranked.filter("rank <= capacity OR is_bridge")
    pruned = pruned.withColumn(
        "cosine", expr("if(rank <= capacity, cosine, NULL)")
    ).drop("rank")
    graph, metrics = save_with_metrics(
        pruned, settle_as_table, {"n_links": _count_links(config)}
    )
    return graph, metrics["n_links"]


def _compute_degrees(graph: DataFrame, config: NNDescentConfig) -> DataFrame:
    n_rows = F.sum(when(col("cosine") >= config.min_cosine, col("n_copies")))
    degrees = graph.groupBy("node").agg(
        _count_links(config).alias("n_found"), n_rows.alias("n_rows")
    )
    return degrees.withColumn("is_recounted", lit(False))


def _estimate_recall(degrees: DataFrame, ground_truth: DataFrame) -> float:
    """Return the lowest micro- or macro-averaged recall, computed separately for dense components and other nodes.

    Nodes in dense components always have a recall of 1, so a pooled metric would mask misses elsewhere.
    """
    sampled_degrees = degrees.join(broadcast(ground_truth), "node", "left_semi")
    joined = ground_truth.join(sampled_degrees, "node", "left").fillna(
        {"n_found": 0, "is_recounted": False}
    )
    recall = expr(
        "least(sum(n_found) / sum(n_true), avg(n_found / n_true), 1D) AS recall"
    )
    return min(
        row.recall
        for row in joined.groupBy(expr("fills_list OR is_recounted"))
        .agg(recall)
        .collect()
    )


def _count_links(config: NNDescentConfig) -> Column:
    return count(when(col("cosine") >= config.min_cosine, True))
