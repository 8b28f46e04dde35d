"""Jobs that rank, select and group triples of stored vectors by variance."""

from pyspark.sql import DataFrame, SparkSession

from vecgroups import defaults
from vecgroups.operators import ranking
from vecgroups.operators.arrangement import arrange
from vecgroups.operators.completion import find_best_completions
from vecgroups.operators.disjoint import disjoint_triples
from vecgroups.operators.pools import find_pools
from vecgroups.operators.search import Search
from vecgroups.operators.tiling import Tiling
from vecgroups.plans.inputs import stored_vectors
from vecgroups.sources.tables import read_table


def lowest_triples_per_set(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Find each stored set's ``count`` lowest-variance triples, without requiring a threshold.

    Returns ``set_id, place, id1, id2, id3, variance``, ranked from 1; ties are broken by smallest ids.
    """
    return ranking.lowest_triples(Tiling(stored_vectors(spark, data_dir)), count)


def best_triple_per_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored vector, find the two partners that minimise the triple's variance.

    Returns ``set_id, id, partner1, partner2, variance`` for every vector that is in a triple; ties are
    broken by smallest ids.
    """
    return ranking.best_partners(Tiling(stored_vectors(spark, data_dir)))


def best_third_for_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each listed entry that lacks a third id with the vector that minimises its variance.

    Returns ``entry_id, best_id, variance`` for every such entry, with nulls if its pair is invalid or has no
    candidate; ties are broken by smallest id.
    """
    pairs = read_table(spark, data_dir, "listed_triples").filter("id_c IS NULL")
    completed = find_best_completions(pairs, Tiling(stored_vectors(spark, data_dir)))
    return completed.select("entry_id", "best_id", "variance")


def low_triple_components(
    spark: SparkSession, data_dir: str, *, tau: float = defaults.VERY_LOW_TAU
) -> DataFrame:
    """Find each stored set's connected components, where triples with variance at most ``tau`` link vectors.

    Returns ``set_id, id, pool_id, pool_size`` for every vector; ``pool_id`` is the component's smallest id.
    """
    return find_pools(Tiling(stored_vectors(spark, data_dir)), Search(tau))


def disjoint_low_triples(
    spark: SparkSession, data_dir: str, *, tau: float = defaults.LOW_TAU
) -> DataFrame:
    """Greedily select disjoint stored triples with variance at most ``tau``, lowest variance first.

    Returns ``set_id, id1, id2, id3, variance`` for every selected triple.
    """
    return disjoint_triples(Tiling(stored_vectors(spark, data_dir)), tau)


def partition_into_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all stored vectors into triples so that no single swap noticeably reduces their variance.

    Returns ``set_id, id, triple_id, variance`` for every vector. ``triple_id`` is the triple's smallest id,
    and unassigned vectors have nulls.
    """
    return arrange(stored_vectors(spark, data_dir))
