"""Inserts, updates and deletes of stored vectors, and incremental updates to search results.

A *version* is a stored row or a revision. A vector's current version is the one with the latest
``revised_at``, with ties broken by the highest ``revision_id``; a stored row is older than any revision.
Deletes are kept as tombstones so that a late-arriving older revision cannot undo them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from vecgroups.functions.vectors import is_valid_vector
from vecgroups.operators.counting import count_by_search
from vecgroups.operators.search import TRIPLE_COLUMNS, Search, find_triples
from vecgroups.operators.skew import range_pruned_semi_join
from vecgroups.operators.tiling import Tiling
from vecgroups.sources.workspace import settle

VERSION_SCHEMA = (
    "set_id bigint, id string, vec array<int>, revision_id bigint, revised_at timestamp_ntz, "
    "deleted boolean"
)


def stored_versions(stored: DataFrame) -> DataFrame:
    """Convert stored rows to the version schema."""
    return stored.selectExpr(
        "set_id",
        "id",
        "vec",
        "cast(NULL AS bigint) AS revision_id",
        "cast(NULL AS timestamp_ntz) AS revised_at",
        "false AS deleted",
    )


def revised_versions(revisions: DataFrame) -> DataFrame:
    """Convert valid revisions (deletes, or upserts of a valid vector) to the version schema."""
    valid_revisions = revisions.filter(_is_valid_revision())
    return valid_revisions.select(
        "set_id", "id", "vec", "revision_id", "revised_at", "deleted"
    )


def ignored_revisions(revisions: DataFrame) -> DataFrame:
    """Return the invalid revisions, deduplicated by ``revision_id``."""
    return revisions.filter(~_is_valid_revision()).dropDuplicates(["revision_id"])


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each vector. Spark prunes older versions before and after the shuffle."""
    newest_first = Window.partitionBy("set_id", "id").orderBy(
        desc_nulls_last("revised_at"), desc_nulls_last("revision_id")
    )
    ranked = versions.withColumn("place", row_number().over(newest_first))
    return ranked.filter("place = 1").drop("place")


def live_vectors(latest: DataFrame) -> DataFrame:
    """Return ``set_id, id, vec, revision_id`` for the vectors that have not been deleted."""
    return latest.filter("NOT deleted").select("set_id", "id", "vec", "revision_id")


def build_affected_tiling(
    existing: DataFrame, incoming: DataFrame, block_size: int | None = None
) -> Tiling:
    """Build a tiling of the triples with a member changed by applying ``incoming`` versions to ``existing`` ones.

    Each affected set appears twice, keyed by ``set_id, revised``: before and after the changes.
    """
    affected = range_pruned_semi_join(existing, incoming, ["set_id"])
    versions = affected.withColumn("known", lit(True)).unionByName(
        incoming.withColumn("known", lit(False))
    )
    vec = when(~col("deleted") & is_valid_vector(col("vec")), col("vec"))
    version_order = struct("revised_at", "revision_id")
    states = settle(
        versions.withColumn("vec", vec)
        .groupBy("set_id", "id")
        .agg(
            max_by("vec", when(col("known"), version_order)).alias("old"),
            max_by("vec", version_order).alias("new"),
        )
    )
    unpivoted = states.selectExpr(
        "set_id",
        "id",
        "NOT old <=> new AS changed",
        "stack(2, false, old, true, new) AS (revised, vec)",
    )
    valid_vectors = unpivoted.filter("vec IS NOT NULL")
    return Tiling(
        valid_vectors, ["set_id", "revised"], fresh="changed", block_size=block_size
    )


def triple_changes(affected: Tiling, search: Search) -> DataFrame:
    """Return the triples that are added to or removed from the search result, or whose variance changes."""
    revised = col("revised")
    change_expr = """
        CASE
            WHEN old_variance IS NULL THEN 'added'
            WHEN new_variance IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change"""
    return (
        find_triples(affected, search, order_key=True)
        .groupBy("set_id", *TRIPLE_COLUMNS)
        .agg(
            F.max(when(~revised, col("variance"))).alias("old_variance"),
            F.max(when(revised, col("variance"))).alias("new_variance"),
            expr("count(*) = 1 OR min(order_key) != max(order_key)").alias("differs"),
        )
        .filter("differs")
        .selectExpr(
            "set_id", *TRIPLE_COLUMNS, change_expr, "old_variance", "new_variance"
        )
    )


def apply_triple_changes(triples: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of :func:`triple_changes` into a saved search result."""
    join_keys = ["set_id", *TRIPLE_COLUMNS]
    upserts = changes.filter("change != 'removed'").selectExpr(
        *join_keys, "new_variance AS variance"
    )
    return triples.join(changes, join_keys, "left_anti").unionByName(upserts)


def count_changes(affected: Tiling, searches: Sequence[Search]) -> DataFrame:
    """Return ``set_id, tau, n_triples`` deltas to add to the searches' previous counts."""
    return count_by_search(affected, searches).selectExpr(
        "set_id", "tau", "if(revised, n_triples, -n_triples) AS n_triples"
    )


def _is_valid_revision() -> Column:
    return col("deleted") | is_valid_vector(col("vec"))
