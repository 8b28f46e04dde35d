"""Jobs that apply revisions to the stored vectors and to search results saved from them."""

from pyspark.sql import DataFrame, SparkSession

from vecgroups import defaults
from vecgroups.operators import revisions
from vecgroups.operators.history import variance_history
from vecgroups.operators.search import Search, find_triples
from vecgroups.operators.tiling import Tiling
from vecgroups.operators.vectors import whole
from vecgroups.sources.output import OutputWriter
from vecgroups.sources.parts import VersionedTable
from vecgroups.sources.tables import read_table


def upsert_vector_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the vector table, and return the updated table.

    The versioned table ``vectors`` is initialised from the stored vectors; later runs on the same
    ``output_dir`` merge into its current version. Revisions with an invalid vector are written to ``ignored``.

    Returns ``set_id, id, vec, revision_id`` for every remaining vector; ``revision_id`` is null if it was
    never revised.
    """
    output = OutputWriter(spark, "upsert_vector_store", output_dir)
    target = VersionedTable(spark, output.path("vectors"))
    current = target.read()
    if current is None:
        current = target.replace(
            revisions.stored_versions(read_table(spark, data_dir, "stored_vectors"))
        )
    incoming_revisions = read_table(spark, data_dir, "vector_revisions")
    VersionedTable(spark, output.path("ignored")).replace(
        revisions.ignored_revisions(incoming_revisions)
    )
    merged = revisions.latest_versions(
        current.unionByName(revisions.revised_versions(incoming_revisions))
    )
    return revisions.live_vectors(target.replace(merged))


def refresh_low_triples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tau: float = defaults.LOW_TAU
) -> DataFrame:
    """Apply the revisions to the saved triples with variance at most ``tau``, and return the changes.

    The versioned table ``triples`` is first written from the stored vectors, then updated by merging
    in the ``changes``. Only triples with a revised member are recomputed.

    Returns ``set_id, id1, id2, id3, change, old_variance, new_variance`` for every triple that was added,
    removed or changed.
    """
    output = OutputWriter(spark, "refresh_low_triples", output_dir)
    search = Search(tau)
    stored = read_table(spark, data_dir, "stored_vectors")
    triples_table = VersionedTable(spark, output.path("triples"))
    baseline = triples_table.replace(find_triples(Tiling(whole(stored)), search))
    affected_tiling = revisions.build_affected_tiling(
        revisions.stored_versions(stored),
        revisions.revised_versions(read_table(spark, data_dir, "vector_revisions")),
    )
    changes = revisions.triple_changes(affected_tiling, search)
    changes = VersionedTable(spark, output.path("changes")).replace(changes)
    triples_table.replace(revisions.apply_triple_changes(baseline, changes))
    return changes


def listed_triple_history(
    spark: SparkSession, data_dir: str, *, tau: float = defaults.LOW_TAU
) -> DataFrame:
    """Replay the revisions to build each listed triple's history, showing when its variance was low.

    Returns ``entry_id, period_no, valid_from, valid_to, variance, is_low`` for each maximal period in which
    an entry's variance is constant, numbered from 1. A null ``valid_from`` means from the start, and a null
    ``valid_to`` means the period is still open.
    """
    stored = revisions.stored_versions(
        whole(read_table(spark, data_dir, "stored_vectors"))
    )
    versions = stored.unionByName(
        revisions.revised_versions(read_table(spark, data_dir, "vector_revisions"))
    )
    return variance_history(
        read_table(spark, data_dir, "listed_triples"), versions, tau
    )
