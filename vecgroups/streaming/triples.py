"""Incremental triple search over new and updated vectors.

Both jobs search only the triples with a member inserted or changed by the current batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from vecgroups import defaults
from vecgroups.operators import revisions
from vecgroups.operators.counting import count_by_search
from vecgroups.operators.search import Search, find_triples
from vecgroups.operators.skew import range_pruned_semi_join
from vecgroups.operators.tiling import Tiling
from vecgroups.operators.vectors import whole
from vecgroups.sources.tables import SCHEMAS
from vecgroups.streaming.job import StreamJob, sum_by_key


class TripleReporter(StreamJob):
    """Appends each triple with variance at most ``tau`` in the batch where its last member arrives.

    Each vector must arrive exactly once. Vectors are retained indefinitely.
    """

    def __init__(self, spark: SparkSession, folder: str, tau: float = defaults.LOW_TAU):
        super().__init__(spark, folder)
        self.search = Search(tau)
        self.vectors = self.table("vectors", SCHEMAS["stored_vectors"])
        self.triples = self.table(
            "triples",
            "set_id bigint, id1 string, id2 string, id3 string, variance double",
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        new_vectors = self.vectors.append(number, whole(batch_df))
        old_vectors = range_pruned_semi_join(
            self.vectors.log(before=number), new_vectors, ["set_id"]
        )
        combined = new_vectors.withColumn("new", lit(True)).unionByName(
            old_vectors.withColumn("new", lit(False))
        )
        self.triples.append(
            number, find_triples(Tiling(combined, fresh="new"), self.search)
        )

    def current(self) -> DataFrame:
        return self.triples.read()


class CountTracker(StreamJob):
    """Maintains per-set triple counts for each variance threshold in ``taus`` from a stream of revisions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        taus: Sequence[int] = defaults.EXACT_TAUS,
    ):
        super().__init__(spark, folder)
        self.taus = sorted(set(taus))
        self.searches = [Search(tau) for tau in self.taus]
        self.versions = self.table(
            "versions", revisions.VERSION_SCHEMA, revisions.latest_versions
        )
        self.counts = self.table(
            "counts",
            "set_id bigint, tau int, n_triples bigint",
            sum_by_key(["set_id", "tau"]),
        )

    def start_from(self, stored_vectors: DataFrame) -> None:
        """Initialize the state from ``stored_vectors`` before the first batch. No-op if already initialized."""
        if self.counts.has_change(0):
            return
        versions = self.versions.append(0, revisions.stored_versions(stored_vectors))
        counts = count_by_search(Tiling(whole(versions)), self.searches, versions)
        self.counts.append(0, counts.select("set_id", "tau", "n_triples"))

    def apply(self, batch_df: DataFrame, number: int) -> None:
        new_versions = self.versions.append(
            number, revisions.revised_versions(batch_df)
        )
        affected_tiling = revisions.build_affected_tiling(
            self.versions.log(before=number), new_versions
        )
        zero_counts = batch_df.select(
            "set_id", explode(lit(self.taus)).alias("tau"), lit(0).alias("n_triples")
        )
        count_deltas = revisions.count_changes(
            affected_tiling, self.searches
        ).unionByName(zero_counts)
        self.counts.append(number, self.counts.merge(count_deltas))

    def current(self) -> DataFrame:
        return self.counts.read()
