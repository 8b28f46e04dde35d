"""Partition the vectors of each set and length into low-variance triples using swap-based local search."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr, least, lit

from vecgroups.kernels.arrow import Columns, to_matrix
from vecgroups.kernels.weights import Weights
from vecgroups.operators.batches import Key, map_parts
from vecgroups.operators.skew import sized_lookup
from vecgroups.operators.tiling import MAX_BLOCK_ELEMENTS, Tiling
from vecgroups.sources.workspace import (
    IterationResults,
    release_checkpoints,
    settle,
    checkpoint_with_metrics,
)

BLOCK_VECTORS = 1200
# A swap is applied only if it reduces the variance of the affected triples by more than 1 / GAIN_PARTS of its value.
GAIN_PARTS = 125

_RESULT_COLUMNS = ("id", "triple_id", "variance")


def arrange(vectors: DataFrame, block_size: int | None = None) -> DataFrame:
    """Assign each vector to a triple, returning its ``triple_id`` (the smallest member id) and ``variance``.

    Both are null for the one or two vectors that may remain unassigned in a group. The result is locally
    optimal: no swap of two vectors reduces the variance of the affected triples by 1 percent or more.

    Each group is split into blocks that are paired on a round-robin schedule. A group has converged once
    a single block pair has covered all of it, or a full cycle of pairings has produced no change.
    """
    size = least(lit(block_size or BLOCK_VECTORS), ceil(MAX_BLOCK_ELEMENTS / col("n")))
    tiling = Tiling(vectors, block_size=size)
    results = IterationResults(vectors.sparkSession, "arrangement")
    assignments = tiling.members().withColumns(
        {"triple_id": lit(None).cast(tiling.id_type), "changed_at": lit(0)}
    )
    stale_checkpoints = []
    for step in count(1):
        assignments = settle(_meet(assignments, step, tiling))
        is_active = expr(
            f"max(blocks) > 2 AND {step} - max(changed_at) < max(blocks) AS stays"
        )
        groups = assignments.groupBy(tiling.group).agg(is_active)
        groups, metrics = checkpoint_with_metrics(
            groups, n_groups=F.count("*"), n_staying=count_if("stays")
        )
        release_checkpoints(*stale_checkpoints)
        stale_checkpoints = [assignments, groups]
        if not metrics["n_staying"]:
            break
        if metrics["n_staying"] < metrics["n_groups"]:
            flagged = sized_lookup(
                assignments, groups, metrics["n_groups"], tiling.group
            )
            results.add(
                flagged.filter("NOT stays").select(*tiling.keys, *_RESULT_COLUMNS)
            )
            assignments = flagged.filter("stays").drop("stays")
    results.add(assignments.select(*tiling.keys, *_RESULT_COLUMNS))
    release_checkpoints(*stale_checkpoints)
    return results.read()


def _meet(seats: DataFrame, step: int, tiling: Tiling) -> DataFrame:
    """Reassign triples within each pair of blocks whose indices sum to ``step``, modulo the number of blocks."""
    result_schema = f"{tiling.id_fields('id', 'triple_id')}, variance double"
    vec_type = seats.schema["vec"].dataType.simpleString()
    return map_parts(
        seats.withColumn("host", expr(f"least(block, pmod({step} - block, blocks))")),
        tiling.group,
        partial(_reassign_triples, step=step),
        f"{result_schema}, vec {vec_type}, blocks int, block int, changed_at int",
        part=["host", "blocks"],
        order=["triple_id", "block", "id"],
        shuffle=lambda df: df.repartition(tiling.tasks(2), *tiling.group, "host"),
    )


def _reassign_triples(key: Key, rows: pa.RecordBatch, step: int) -> Iterator[Columns]:
    """Group consecutive vectors into triples, existing triples first, and improve them by local search.

    Unassigned vectors go to the lower-numbered block (``host``), so they are eventually processed together.
    """
    weights = Weights.of([to_matrix(rows["vec"])], key["n"])
    permutation = _optimise_by_swaps(weights.layers[0])

    slots = np.arange(len(permutation))
    is_unassigned = slots >= len(slots) - len(slots) % 3
    triples = permutation[
        np.minimum(slots - slots % 3 + np.arange(3)[:, None], slots[-1])
    ]
    id_ranks = pc.rank(rows["id"]).to_numpy()
    min_id_rows = triples[id_ranks[triples].argmin(axis=0), slots]
    old_blocks = rows["block"].to_numpy()
    blocks = np.where(is_unassigned, key["host"], old_blocks[slots - slots % 3])
    changed = (
        (permutation != slots).any()
        or (blocks != old_blocks).any()
        or rows["triple_id"].null_count >= 3
    )
    yield {
        "id": rows["id"].take(permutation),
        "vec": rows["vec"].take(permutation) if key["blocks"] > 2 else None,
        "triple_id": rows["id"].take(pa.array(min_id_rows, mask=is_unassigned)),
        "variance": pa.array(
            weights.values(weights.scores(triples)), mask=is_unassigned
        ),
        "block": blocks,
        "changed_at": step if changed else pc.max(rows["changed_at"]).as_py(),
    }


def _optimise_by_swaps(layer: np.ndarray) -> np.ndarray:
    """Return the row index in each slot once local search converges. Slots ``3t`` to ``3t + 2`` form triple ``t``."""
    permutation = np.arange(len(layer))
    triple_indices = permutation // 3
    assigned = np.arange(len(layer) - len(layer) % 3)
    peer_slots = [
        assigned - assigned % 3 + (assigned + offset) % 3 for offset in (1, 2)
    ]
    while True:
        peer_a = permutation[peer_slots[0]]
        peer_b = permutation[peer_slots[1]]
        # Entry [s, t] is the score of slot s's triple if the vector in slot t moved to s; unassigned slots score zero.
        swap_scores = np.zeros_like(layer)
        swap_scores[assigned] = (
            layer[peer_a, peer_b][:, None] + layer[peer_a] + layer[peer_b]
        ).take(permutation, 1)
        current_scores = swap_scores.diagonal()[:, None] + swap_scores.diagonal()
        gains = current_scores - swap_scores - swap_scores.T
        gains[
            (gains <= current_scores // GAIN_PARTS)
            | (triple_indices[:, None] == triple_indices)
        ] = 0
        targets = gains.argmax(axis=1)
        best_gains = gains.max(axis=1)
        if not best_gains.any():
            return permutation
        swapped_triples = set()
        for slot in np.argsort(-best_gains, kind="stable")[
            : np.count_nonzero(best_gains)
        ].tolist():
            target = int(targets[slot])
            if swapped_triples.isdisjoint((slot // 3, target // 3)):
                swapped_triples.update((slot // 3, target // 3))
                permutation[slot], permutation[target] = (
                    permutation[target],
                    permutation[slot],
                )
