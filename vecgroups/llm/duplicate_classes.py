"""Label each cluster of duplicates with its minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, struct

from vecgroups.operators.skew import lookup_join
from vecgroups.sources.workspace import settle


def with_component_ids(nodes: DataFrame, component_roots: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component_id`` and a ``leads`` flag marking the component's representative.

    A node represents all exact duplicates of one value, and holds their ``least_id`` and the value's
    ``digest``. ``component_roots`` maps each node ``id`` to the ``root`` of its connected component. Each
    component has exactly one representative: the node with the minimum id (nulls last), with ties
    broken by the smallest digest.
    """
    nodes_with_roots = nodes.join(
        component_roots.withColumnRenamed("id", "node"), "node", "left"
    )
    nodes_with_roots = settle(
        nodes_with_roots.withColumn("root", coalesce("root", "node"))
    )
    leader = F.min(struct(isnull("least_id"), "least_id", "digest")).alias("leader")
    leaders = (
        nodes_with_roots.groupBy("root")
        .agg(leader, count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
    )
    leaders = leaders.selectExpr(
        "root", "leader.least_id AS leading_id", "leader.digest AS leading_digest"
    )
    return lookup_join(nodes_with_roots, leaders, ["root"], "left").selectExpr(
        *nodes.columns,
        "coalesce(leading_id, least_id) AS component_id",
        "coalesce(leading_digest = digest, true) AS leads",
    )
