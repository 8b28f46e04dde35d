"""Greedily select disjoint low-variance triples, using each vector at most once."""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    to_json,
)

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.exact import to_decimal_fraction
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import find_top_k_triples
from vecgroups.kernels.weights import Condition
from vecgroups.operators.batches import Key, map_parts
from vecgroups.operators.search import TRIPLE_COLUMNS
from vecgroups.operators.skew import broadcast_if_few_rows, lookup_join
from vecgroups.operators.tiling import MAX_BLOCK_ELEMENTS, MAX_BLOCK_VECTORS, Tiling
from vecgroups.sources.workspace import (
    IterationResults,
    release_checkpoints,
    settle,
    checkpoint_with_metrics,
    tidy_step,
)

CANDIDATES_PER_PASS = 1_000_000
_SCAN_BATCH_SIZE = 256
_MEMBER_BATCH_SIZE = 32
_FIRST_TWIN_IDS = 256
_DUPLICATE_IDS_GROWTH = 64
_PICKS_PER_CHUNK = 10_000
# In triple k of a run, a slot with a shape holds the duplicate ranked ``place + k * step``; other slots hold a fixed id.
_SLOTS = (1, 2, 3)
_SLOT_TYPES = {"shape": "string", "place": "bigint", "step": "bigint"}
_RUN_TYPES = {
    "run": "bigint",
    "n_picks": "bigint",
    **{
        f"{name}{slot}": dtype for slot in _SLOTS for name, dtype in _SLOT_TYPES.items()
    },
}
_FITS_IN_TILE_SQL = f"n_vectors <= {3 * MAX_BLOCK_VECTORS} AND n_vectors * n <= {3 * MAX_BLOCK_ELEMENTS}"


def disjoint_triples(
    tiling: Tiling, tau: float, candidates_per_pass: int = CANDIDATES_PER_PASS
) -> DataFrame:
    """Scan triples with variance <= ``tau`` by variance, then ids, selecting each whose members are all unused.

    Each pass collects and processes only a bounded prefix of that order per group. If the candidates
    were truncated, the next pass searches the vectors that are still unused, so the result matches
    a full greedy scan.

    Vectors that are equal up to a constant offset are *duplicates*, and their triples tie. Only the first
    three duplicates are searched; the rest are queued and selected by rank, in runs. Other ties can limit
    a pass to few selections, so once the unused vectors fit in one tile they are processed there to completion.
    """
    next_block_size = (
        expr(f"if({_FITS_IN_TILE_SQL}, n_vectors, NULL)")
        if tiling.block_size is None
        else tiling.block_size
    )
    unused = tiling.vectors
    results = IterationResults(tiling.vectors.sparkSession, "disjoint")
    while True:
        with tidy_step(unused.sparkSession) as retain:
            selected = _one_pass(tiling, tau, candidates_per_pass)
            selected, metrics = checkpoint_with_metrics(
                selected, n_unfinished=count_if("unfinished")
            )
            results.add(selected.select(*tiling.keys, *TRIPLE_COLUMNS, "variance"))
            if not (n_unfinished := metrics["n_unfinished"]):
                release_checkpoints(unused)
                return results.read()
            unfinished = selected.filter("unfinished")
            remaining = tiling.restricted_to(
                broadcast_if_few_rows(unfinished.select(tiling.group), n_unfinished)
            )
            used_ids = unfinished.select(
                *tiling.group, explode(array(*TRIPLE_COLUMNS)).alias("id")
            )
            previous, unused = unused, retain(
                settle(remaining.vectors.join(used_ids, used_ids.columns, "left_anti"))
            )
        release_checkpoints(previous)
        tiling = Tiling(unused, tiling.keys, block_size=next_block_size)


def _rank_duplicate_vectors(tiling: Tiling) -> DataFrame:
    """Rank by id the vectors that have at least three other duplicates in a multi-block group.

    ``shape`` is the hash shared by the duplicates, ``place`` the rank, ``n_twins`` their count, and ``share`` their
    fraction of all such vectors in the group. Ranking within a shape is distributed across range partitions.
    """
    deltas = expr("transform(vec, element -> bigint(element) - vec[0])")
    multi_block_members = tiling.members().filter("blocks > 1")
    shapes = settle(
        multi_block_members.select(
            *tiling.group, "id", sha2(to_json(deltas), 256).alias("shape")
        )
    )
    key = [*tiling.group, "shape"]
    duplicate_counts = (
        shapes.groupBy(key).agg(count("*").alias("n_twins")).filter("n_twins > 3")
    )
    duplicate_counts = duplicate_counts.withColumn(
        "share",
        col("n_twins") / F.sum("n_twins").over(Window.partitionBy(tiling.group)),
    )
    duplicates = (
        lookup_join(shapes, duplicate_counts, key)
        .repartitionByRange(*key, "id")
        .sortWithinPartitions(*key, "id")
    )
    duplicates = settle(
        duplicates.withColumns(
            {"range": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    partition_stats = duplicates.groupBy(*key, "range").agg(
        count("*").alias("n_rows"), F.max("row").alias("last_row")
    )
    last_rank = F.sum("n_rows").over(Window.partitionBy(key).orderBy("range"))
    offsets = partition_stats.select(
        *key, "range", (last_rank - col("last_row")).alias("offset")
    )
    return lookup_join(duplicates, offsets, [*key, "range"]).selectExpr(
        *key, "id", "n_twins", "share", "row + offset AS place"
    )


def _one_pass(tiling: Tiling, tau: float, budget: int) -> DataFrame:
    def generate_candidates(tile: Tile) -> Iterator[Columns]:
        """Yield the tile's top candidates, flagging the last as ``unfinished`` if the list was truncated.

        A single-tile group is processed to completion, unless its context indicates queued duplicates.
        """
        weights = tile.variance
        quota = max(1, budget // tile.group_tiles)
        condition = weights.at_most(to_decimal_fraction(tau))
        unfinished = False
        if is_final := tile.group_tiles == 1 and tile.context is None:
            triples = _select_in_single_tile(tile, condition, budget)
        elif (triples := find_top_k_triples(tile, condition, quota + 1)).shape[
            1
        ] > quota:
            triples = triples[:, :quota]
            unfinished = np.arange(quota) == quota - 1
        scores = weights.scores(triples)
        yield {
            **tile.named(triples),
            "variance": weights.values(scores),
            "unfinished": unfinished,
            "order_key": weights.order_keys(scores),
            "decided": is_final,
        }

    group_cols = tiling.group
    duplicates = settle(_rank_duplicate_vectors(tiling))
    context = None
    if not duplicates.isEmpty():
        search_vectors = settle(
            tiling.vectors.join(
                duplicates.filter("place > 3"), [*group_cols, "id"], "left_anti"
            )
        )
        tiling = Tiling(search_vectors, tiling.keys, block_size=tiling.block_size)
        context = duplicates.groupBy(group_cols).count()
    schema = f"{tiling.id_fields(*TRIPLE_COLUMNS)}, variance double, unfinished boolean"
    candidates = settle(
        tiling.map(
            generate_candidates,
            f"{schema}, order_key binary, decided boolean",
            context=context,
        )
    )
    pending = candidates.filter("NOT decided")
    if context is None:
        selected = map_parts(
            pending,
            group_cols,
            _select_candidates,
            schema,
            order=["order_key", *TRIPLE_COLUMNS],
        )
    else:
        selected = _expand_runs(
            _runs(pending, duplicates, group_cols, schema, budget),
            duplicates,
            group_cols,
        )
    return selected.unionByName(candidates.filter("decided").select(selected.columns))


def _runs(
    offers: DataFrame,
    duplicates: DataFrame,
    group_cols: list[str],
    schema: str,
    budget: int,
) -> DataFrame:
    """Compute each group's run-length encoded selections from its duplicate counts and a subset of their ids.

    Ids are only needed when tied candidates compete for a vector. A group missing a required id is retried
    with more ids, up to ``budget`` across all its shapes. Beyond that, it continues in the next pass.
    """
    schema = ", ".join(
        [
            schema,
            "lacks_ids boolean",
            *(f"{name} {dtype}" for name, dtype in _RUN_TYPES.items()),
        ]
    )
    completed_runs = []
    n_ids = min(_FIRST_TWIN_IDS, budget)
    while True:
        # Include the last two duplicates, since a run can leave them unused.
        duplicate_subset = duplicates.filter(
            f"place <= 3 + {n_ids} * share OR place > n_twins - 2"
        )
        rows = offers.unionByName(duplicate_subset, allowMissingColumns=True)
        runs = map_parts(
            rows,
            group_cols,
            _select_candidate_runs,
            schema,
            order=["order_key", *TRIPLE_COLUMNS, "id"],
        )
        runs, metrics = checkpoint_with_metrics(runs, n_lacking=count_if("lacks_ids"))
        if not metrics["n_lacking"] or n_ids >= budget:
            return reduce(DataFrame.unionByName, completed_runs, runs)
        completed_runs.append(runs.filter("NOT lacks_ids"))
        retry_groups = broadcast_if_few_rows(
            runs.filter("lacks_ids").select(group_cols).distinct(), metrics["n_lacking"]
        )
        offers, duplicates = (
            df.join(retry_groups, group_cols, "left_semi")
            for df in (offers, duplicates)
        )
        n_ids = min(n_ids * _DUPLICATE_IDS_GROWTH, budget)


def _expand_runs(
    runs: DataFrame, duplicates: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Explode runs into one row per triple and resolve its ids. Long runs are chunked and repartitioned first."""
    passthrough_cols = [*group_cols, "variance", "unfinished"]
    n_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    has_duplicates = coalesce(*(f"shape{slot}" for slot in _SLOTS)).isNotNull()
    chunks = runs.filter(has_duplicates).selectExpr(
        "*", f"explode(sequence(0, n_picks - 1, {_PICKS_PER_CHUNK})) AS start"
    )
    explode_sql = f"explode(sequence(start, least(start + {_PICKS_PER_CHUNK}, n_picks) - 1)) AS pick"
    selected = chunks.repartition(n_partitions, *group_cols, "run", "start").selectExpr(
        "*", explode_sql
    )
    slot_structs = (
        f"struct(id{s} AS single, shape{s} AS shape, place{s} + pick * step{s} AS place)"
        for s in _SLOTS
    )
    members = selected.selectExpr(
        *passthrough_cols, "run", "pick", f"inline(array({', '.join(slot_structs)}))"
    )
    join_keys = ["shape", "place"]
    members = members.join(
        duplicates.select(*group_cols, *join_keys, "id").hint("merge"),
        [*group_cols, *join_keys],
        "left",
    )
    triples = members.groupBy(*passthrough_cols, "run", "pick").agg(
        expr("sort_array(collect_list(coalesce(id, single))) AS ids")
    )
    triples = triples.select(
        *passthrough_cols,
        *(col("ids")[i].alias(name) for i, name in enumerate(TRIPLE_COLUMNS)),
    )
    return triples.unionByName(runs.filter(~has_duplicates).select(triples.columns))


def _select_in_single_tile(tile: Tile, condition: Condition, budget: int) -> np.ndarray:
    """Run greedy selection on a single-tile group, enumerating its triples only if they fit in ``budget``.

    Otherwise a heap holds, for each member, the best triple that starts with it. Removing members can only
    make that triple worse, so it is recomputed lazily, when it is popped and contains a used member.
    """
    if math.comb(len(tile), 3) <= budget:
        triples = find_top_k_triples(tile, condition, budget)
        return triples[:, _greedy_select(triples)]
    (pair_weights,), is_unused, selected = (
        condition.weights.layers,
        np.ones(len(tile), dtype=bool),
        [],
    )
    heap = sorted(
        (lower_bound, first, [])
        for first, lower_bound in enumerate(
            (2 * pair_weights.min(axis=1) + pair_weights.min()).tolist()
        )
    )
    while heap and heap[0][0] <= condition.limit:
        lower_bound, first, other_members = heapq.heappop(heap)
        if other_members and is_unused[[first, *other_members]].all():
            selected.append([first, *other_members])
            is_unused[selected[-1]] = False
        elif is_unused[first] and (
            best := _best_triple_from(
                first, pair_weights, is_unused, lower_bound, condition.limit
            )
        ):
            heapq.heappush(heap, best)
    return np.array(selected, dtype=np.intp).reshape(-1, 3).T


def _best_triple_from(
    first: int,
    pair_weights: np.ndarray,
    is_unused: np.ndarray,
    lower_bound: int,
    limit: int,
) -> tuple | None:
    """Find the lowest-scoring triple within the bounds that combines ``first`` with two later unused members.

    Return ``(score, first, [second, third])``, or None if there is no such triple.
    """
    best = None
    candidates = first + 1 + np.flatnonzero(is_unused[first + 1 :])
    for start in range(0, len(candidates), _MEMBER_BATCH_SIZE):
        seconds = candidates[start : start + _MEMBER_BATCH_SIZE]
        thirds = candidates[start:]
        scores = (
            pair_weights[seconds].take(thirds, axis=1)
            + pair_weights[first, thirds]
            + pair_weights[first, seconds, None]
        )
        if len(
            matches := np.flatnonzero((scores <= limit) & (seconds[:, None] < thirds))
        ):
            second, third = divmod(
                matches[scores.ravel()[matches].argmin()], len(thirds)
            )
            best = int(scores[second, third]), first, [seconds[second], thirds[third]]
            if (limit := best[0] - 1) < lower_bound:
                break
    return best


def _select_candidates(_: Key, offers: pa.RecordBatch) -> Iterator[Columns]:
    """Select disjoint triples from the candidates of a group with no queued duplicates."""
    offers, unfinished = _truncate_to_complete_prefix(offers)
    members = pa.concat_arrays([offers[column] for column in TRIPLE_COLUMNS])
    selected = offers.take(
        _greedy_select(members.dictionary_encode().indices.to_numpy().reshape(3, -1))
    )
    yield {
        **{column: selected[column] for column in (*TRIPLE_COLUMNS, "variance")},
        "unfinished": unfinished,
    }


def _select_candidate_runs(key: Key, rows: pa.RecordBatch) -> Iterator[Columns]:
    """Select runs for one group. ``rows`` holds its candidates, followed by a subset of its duplicates, if any."""
    candidates, duplicates = (
        rows[: rows["id"].null_count],
        rows[rows["id"].null_count :],
    )
    if not len(duplicates):
        yield from (
            {**selected, **dict.fromkeys(_RUN_TYPES), "lacks_ids": False}
            for selected in _select_candidates(key, candidates)
        )
        return
    candidates, unfinished = _truncate_to_complete_prefix(candidates)
    queues = _DuplicateQueues(candidates, duplicates)
    lacks_ids = not _greedy_select_with_duplicates(candidates, queues, unfinished)
    yield {
        **queues.runs(),
        "unfinished": unfinished or lacks_ids,
        "lacks_ids": lacks_ids,
    }


def _truncate_to_complete_prefix(offers: pa.RecordBatch) -> tuple[pa.RecordBatch, bool]:
    """Return the candidates up to the earliest cutoff of any tile, and whether any tile was truncated."""
    cutoff = pc.index(offers["unfinished"], True).as_py()
    return (offers[: cutoff + 1], True) if cutoff >= 0 else (offers, False)


class _DuplicateQueues:
    """One queue per shape and per vector with no queued duplicates. A *choice* is a sorted triple of queue indices."""

    def __init__(self, offers: pa.RecordBatch, duplicates: pa.RecordBatch):
        ids, shapes, ranks, sizes = (
            duplicates[column].to_pylist()
            for column in ("id", "shape", "place", "n_twins")
        )
        singleton_ids = sorted(
            {
                vector_id
                for column in TRIPLE_COLUMNS
                for vector_id in offers[column].unique().to_pylist()
            }
            - set(ids)
        )
        size_by_shape = dict(zip(shapes, sizes))
        queue_by_shape = {shape: queue for queue, shape in enumerate(size_by_shape)}
        self._ids = {
            (queue_by_shape[shape], rank): vector_id
            for vector_id, shape, rank in zip(ids, shapes, ranks)
        }
        self._ids |= {
            (queue, 1): vector_id
            for queue, vector_id in enumerate(singleton_ids, len(queue_by_shape))
        }
        self._queue_of = {
            vector_id: queue for (queue, _), vector_id in self._ids.items()
        }
        self._shapes = [*size_by_shape, *[None] * len(singleton_ids)]
        self._sizes = [*size_by_shape.values(), *[1] * len(singleton_ids)]
        self._taken = [0] * len(self._sizes)
        self._runs = []

    def choice_of(self, ids: tuple) -> tuple:
        return tuple(sorted(map(self._queue_of.get, ids)))

    def n_possible(self, choice: tuple) -> int:
        return min(
            (self._sizes[queue] - self._taken[queue]) // choice.count(queue)
            for queue in choice
        )

    def first_free(self, choice: tuple) -> tuple | None:
        """Return the sorted ids of the next triple for ``choice``, or None if any id is unknown."""
        ids = [self._ids.get(position) for position in self._seats(choice)]
        return None if None in ids else tuple(sorted(ids))

    def take(self, choice: tuple, n_picks: int, variance: float) -> None:
        if not self._runs or self._runs[-1]["choice"] != choice:
            run = {
                "choice": choice,
                "run": len(self._runs),
                "n_picks": 0,
                "variance": variance,
            }
            for slot, (queue, rank) in zip(_SLOTS, self._seats(choice)):
                shape = self._shapes[queue]
                run[f"id{slot}"] = None if shape else self._ids[queue, rank]
                run |= {
                    f"shape{slot}": shape,
                    f"place{slot}": rank,
                    f"step{slot}": choice.count(queue),
                }
            self._runs.append(run)
        self._runs[-1]["n_picks"] += n_picks
        for queue in choice:
            self._taken[queue] += n_picks

    def runs(self) -> Columns:
        return {
            name: [run[name] for run in self._runs]
            for name in (*TRIPLE_COLUMNS, "variance", *_RUN_TYPES)
        }

    def _seats(self, choice: tuple) -> list[tuple[int, int]]:
        return [
            (queue, self._taken[queue] + choice[:slot].count(queue))
            for slot, queue in zip(_SLOTS, choice)
        ]


def _greedy_select_with_duplicates(
    offers: pa.RecordBatch, queues: _DuplicateQueues, unfinished: bool
) -> bool:
    """Run greedy selection where each candidate represents all triples of its members' duplicates.

    A choice that shares no queue with another of equal variance is selected as often as its queues allow.
    Conflicting choices are ordered by the smallest unused ids in their queues. Those ids only increase as
    queues are consumed, so a lazily updated heap preserves the order. Return False if a required id is missing.
    """
    rows = list(
        zip(
            *(
                offers[column].to_pylist()
                for column in ("order_key", "variance", *TRIPLE_COLUMNS)
            )
        )
    )
    for (order_key, variance), tied_rows in groupby(rows, lambda row: row[:2]):
        ties_truncated = unfinished and order_key == rows[-1][0]
        choices = sorted(
            filter(queues.n_possible, {queues.choice_of(row[2:]) for row in tied_rows})
        )
        heap, ref_counts = [((), choice) for choice in choices], Counter(
            queue for choice in choices for queue in set(choice)
        )
        while heap and not (ties_truncated and heap[0][0] > rows[-1][2:]):
            ids, choice = heapq.heappop(heap)
            if not (n_picks := queues.n_possible(choice)):
                ref_counts.subtract(set(choice))
            elif not ties_truncated and all(ref_counts[queue] == 1 for queue in choice):
                queues.take(choice, n_picks, variance)
            elif next_ids := queues.first_free(choice):
                heapq.heappush(heap, (next_ids, choice))
                if next_ids == ids:
                    queues.take(choice, 1, variance)
            else:
                return False
    return True


def _greedy_select(triples: np.ndarray) -> np.ndarray:
    """Return the indices of the triples that share no member with a previously selected triple."""
    used = np.zeros(triples.max(initial=0) + 1, dtype=bool)
    selected = []
    for start in range(0, triples.shape[1], _SCAN_BATCH_SIZE):
        batch = triples[:, start : start + _SCAN_BATCH_SIZE]
        while len(available := np.flatnonzero(~used[batch].any(axis=0))):
            selected.append(start + available[0])
            used[batch[:, available[0]]] = True
    return np.array(selected, dtype=np.intp)
