"""Near-duplicate text clustering using an exact Jaccard similarity join on word shingles.

The pigeonhole index (:mod:`vecgroups.llm.segment_index`) generates candidate pairs, which are verified
against the text. Every pair in a near-duplicate cluster is a candidate, but only enough edges to
connect the cluster are needed. Each text is therefore first compared with one leader from the posting
lists it probes. After that, only cross-cluster pairs in lists that still span multiple clusters are verified.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from vecgroups.functions.columns import unique_column_name
from vecgroups.llm.duplicate_classes import with_component_ids
from vecgroups.llm.segment_index import (
    BYTES_PER_TEXT,
    NODE_BITS,
    SimilarityConfig,
    build_index_entries,
    prefilter_candidates,
)
from vecgroups.llm.texts import clean_text_column
from vecgroups.llm.verification import Meetings
from vecgroups.operators.components import merge_components_by_joins
from vecgroups.operators.skew import lookup_join, sized_lookup
from vecgroups.sources.workspace import (
    Metrics,
    save_with_metrics,
    settle,
    checkpoint_with_metrics,
    settle_as_table,
    tidy_step,
)

# Retry with new leaders while verifying the remaining posting lists would replicate each text more than
# this many times, as long as each attempt reduces the replication factor by at least 25%.
MAX_COPIES = 8

_HAS_DUPLICATES_TO_DROP = "n_shingles > 0 AND (n_copies > 1 OR NOT leads)"


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id in the row's connected component.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text's shingle set contains its
    distinct sequences of ``similarity.width`` words, or a single shingle of all its words if it is shorter.
    There are no false negatives, and the similarity threshold is inclusive. A text that is null or has
    no words has an empty shingle set, matches nothing, and keeps its own id.

    Ids do not affect matching and need not be unique. A component's id is null only if all its ids are null.
    """
    clusters, metrics = _cluster_texts(docs, similarity, id_column, text)
    joined, cluster_col = _join_on_digest(
        docs,
        text,
        clusters.select("digest", "n_shingles", "component_id"),
        metrics["n_texts"],
    )
    component_id = when(
        col(cluster_col).n_shingles > 0, col(cluster_col).component_id
    ).otherwise(col(id_column))
    return joined.withColumns(
        {"n_shingles": col(cluster_col).n_shingles, "component_id": component_id}
    ).drop(cluster_col)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each :func:`near_duplicate_classes` cluster to one row with the minimum id, even if ids repeat.

    Rows without words belong to no cluster and are always kept.
    """
    clusters, metrics = _cluster_texts(docs, similarity, id_column, text)
    duplicates = clusters.filter(_HAS_DUPLICATES_TO_DROP).select(
        "digest", "node", "leads", "component_id"
    )
    joined, cluster_col = _join_on_digest(docs, text, duplicates, metrics["n_thinned"])
    representatives = joined.filter(
        col(cluster_col).leads
        & col(cluster_col).component_id.eqNullSafe(col(id_column))
    )
    return (
        joined.filter(isnull(cluster_col))
        .union(representatives.dropDuplicates([cluster_col]))
        .drop(cluster_col)
    )


def _digest(text: str) -> Column:
    return substring(sha2(clean_text_column(text), 256), 1, 32)


def _join_on_digest(
    docs: DataFrame, text: str, lookup: DataFrame, n_rows: int
) -> tuple[DataFrame, str]:
    """Left join ``lookup`` on the text digest as a struct column; return the result and that column's name."""
    join_key = unique_column_name()
    struct_col = unique_column_name()
    lookup = lookup.select(
        col("digest").alias(join_key),
        struct(lookup.drop("digest").columns).alias(struct_col),
    )
    # The digest makes a lookup row about twice as wide as a row with a few numeric columns.
    return (
        sized_lookup(
            docs.withColumn(join_key, _digest(text)),
            lookup,
            2 * n_rows,
            [join_key],
            "left",
        ).drop(join_key),
        struct_col,
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text: str
) -> tuple[DataFrame, Metrics]:
    """Return one row per distinct text, plus metrics ``n_texts`` (row count) and ``n_thinned`` (texts with rows to drop)."""
    texts = docs.select(
        col(id_column).alias("id"),
        _digest(text).alias("digest"),
        clean_text_column(text).alias("text"),
    )
    estimated_bytes = (octet_length("text") + BYTES_PER_TEXT).cast("bigint")
    with tidy_step(docs.sparkSession) as keep:
        digest_stats = texts.groupBy("digest").agg(
            F.min("id").alias("least_id"),
            F.count("*").alias("n_copies"),
            F.max(estimated_bytes).alias("weight"),
        )
        digest_stats, metrics = checkpoint_with_metrics(
            digest_stats, n_bytes=F.sum("weight")
        )
        prefiltered = prefilter_candidates(
            texts.drop("id"), metrics["n_bytes"], similarity
        )
        nodes, metrics = save_with_metrics(
            prefiltered, settle_as_table, {"n_bytes": F.sum(estimated_bytes)}
        )
        candidates = nodes.filter("text IS NOT NULL").select("node", "text")
        entries = settle_as_table(
            build_index_entries(candidates, metrics["n_bytes"], similarity)
        )
        components = _find_connected_components(entries, candidates, similarity)
        clusters = with_component_ids(
            nodes.drop("text").join(digest_stats, "digest"), components
        )
        clusters, metrics = checkpoint_with_metrics(
            clusters,
            n_texts=F.count("*"),
            n_thinned=count_if(expr(_HAS_DUPLICATES_TO_DROP)),
        )
        return keep(clusters), metrics


def _find_connected_components(
    entries: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from each node ``id`` to ``root``, the minimum node in its connected component."""
    components = entries.sparkSession.createDataFrame(
        [], "id bigint, root bigint"
    ).limit(0)
    prev_n_copies = float("inf")
    for attempt in count():
        components = _merge_components(
            components,
            _plan_leader_comparisons(entries, attempt).links(texts, similarity),
        )
        entries = _filter_cross_cluster_entries(entries, components, similarity)
        remaining = _plan_exhaustive_comparisons(entries)
        if (
            remaining.n_copies <= MAX_COPIES
            or remaining.n_copies > 0.75 * prev_n_copies
        ):
            return _merge_components(components, remaining.links(texts, similarity))
        prev_n_copies = remaining.n_copies


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        components
        if edges.isEmpty()
        else merge_components_by_joins(edges.unionByName(components))
    )


def _leader_rank_key(attempt: int) -> Column:
    """Build a sort key with the leader rank in the high bits and the node id in the low bits.

    The first attempt prefers nodes with the fewest unshared shingles, since the original that other
    texts were copied from tends to have none. Later attempts rank pseudo-randomly.
    """
    n_ranks = 2 ** (63 - NODE_BITS)
    n_unshared = least(col("size") - col("n_shared"), lit(n_ranks - 1))
    rank = pmod(xxhash64("node", lit(attempt)), lit(n_ranks)) if attempt else n_unshared
    return shiftleft(rank, NODE_BITS) + col("node")


def _plan_leader_comparisons(entries: DataFrame, attempt: int) -> Meetings:
    """Pair each node with the top-ranked node across all the posting lists it probes."""
    leader = F.min(when(col("listed"), _leader_rank_key(attempt))).alias("leader")
    leaders = (
        entries.groupBy("list")
        .agg(leader, F.max("probes").alias("probed"))
        .filter("probed")
        .drop("probed")
    )
    assignments = lookup_join(
        entries.filter("probes").select("list", "node", "size"), leaders, ["list"]
    )
    assignments = assignments.groupBy("node", "size").agg(
        (F.min("leader") % 2**NODE_BITS).alias("leader")
    )
    unpivot_expr = (
        "stack(2, node, size, true, leader, 0L, false) AS (node, size, is_guest)"
    )
    members = (
        assignments.filter("node != leader")
        .selectExpr("leader", unpivot_expr)
        .distinct()
    )
    return Meetings(members.selectExpr("*", "node AS root", "NOT is_guest AS is_host"))


def _plan_exhaustive_comparisons(entries: DataFrame) -> Meetings:
    """Compare lists with the same leader as one group, as they mostly overlap. Skip pairs within its largest cluster."""
    members = settle(entries.select("leader", "node", "size", "root").distinct())
    clusters_by_leader = members.groupBy("leader", "root").count().groupBy("leader")
    largest_clusters = clusters_by_leader.agg(
        expr("max_by(root, count) AS main_root"), F.count("*").alias("n_classes")
    )
    members = lookup_join(members, largest_clusters.filter("n_classes > 1"), ["leader"])
    return Meetings(
        members.selectExpr("*", "root != main_root AS is_guest", "true AS is_host")
    )


def _filter_cross_cluster_entries(
    entries: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep entries that could still merge two clusters, adding their cluster ``root`` and posting list ``leader``."""
    entries = entries.select("list", "listed", "probes", "node", "size", "n_shared")
    entries = lookup_join(
        entries, components.withColumnRenamed("id", "node"), ["node"], "left"
    )
    entries = entries.withColumn("root", coalesce("root", "node"))
    list_stats = entries.groupBy("list").agg(
        expr("min(root) < max(root) AND max(probes) AS is_mixed"),
        F.min("size").alias("least_size"),
        F.min(_leader_rank_key(0)).alias("leader"),
    )
    meets_min_overlap = f"{100 + similarity.percent} * n_shared >= {similarity.percent} * (size + least_size)"
    entries = lookup_join(
        entries, list_stats.filter("is_mixed").drop("is_mixed"), ["list"]
    ).filter(meets_min_overlap)
    return settle_as_table(entries.drop("least_size"))
