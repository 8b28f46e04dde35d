"""Compute connected components from an edge list."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from vecgroups.operators.skew import materialise_and_measure, sized_lookup
from vecgroups.sources.workspace import (
    release_checkpoints,
    checkpoint_with_metrics,
    tidy_step,
)


def merge_components_by_joins(
    edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rewrite checkpointed edges (``id > root``) until each id points only to the minimum id in its component.

    In each pass, an id takes its minimum root as its parent and is repointed to its grandparent, and its
    other edges move to the parents of their endpoints. This is the connect, shortcut and alter scheme of
    Liu and Tarjan, "Simple Concurrent Connected Components Algorithms" (2022), which halves path lengths
    in each pass. Edges of a high-degree node are only aggregated or looked up, so no task receives them all.
    """
    merged, n_moved = _one_pass(edges, group_cols)
    while n_moved:
        previous, (merged, n_moved) = merged, _one_pass(merged, group_cols)
        release_checkpoints(previous)
    return merged.drop("moved")


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left[e]`` with ``right[e]`` and return the minimum node of each node's component."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _one_pass(edges: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, int]:
    with tidy_step(edges.sparkSession) as retain:
        parents, n_rows = materialise_and_measure(
            edges.groupBy(*group_cols, "id").agg(F.min("root").alias("parent"))
        )
        root_parents = parents.selectExpr(
            *group_cols, "id AS root", "parent AS above_root"
        )
        edges = sized_lookup(
            edges, parents, n_rows, [*group_cols, "id"], identity=["root"]
        )
        edges = sized_lookup(
            edges, root_parents, n_rows, [*group_cols, "root"], "left", identity=["id"]
        )
        endpoints_sql = "if(root = parent, id, parent), coalesce(above_root, root)"
        moved_sql = "root != parent OR above_root IS NOT NULL AS moved"
        edges = edges.selectExpr(
            *group_cols,
            f"greatest({endpoints_sql}) AS id",
            f"least({endpoints_sql}) AS root",
            moved_sql,
        )
        edges = (
            edges.filter("id != root")
            .groupBy(*group_cols, "id", "root")
            .agg(F.max("moved").alias("moved"))
        )
        merged, metrics = checkpoint_with_metrics(edges, n_moved=count_if("moved"))
        return retain(merged), metrics["n_moved"]
