"""Listing and counting the triples that a tile owns.

Triples are passed around as a matrix of three rows of member numbers, ascending in each column.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

from vecgroups.kernels.exact import magnitude, cast_for_bound
from vecgroups.kernels.fans import iter_pair_fans, iter_triple_fans
from vecgroups.kernels.sieve import within
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.weights import Condition, Weights

BATCH_TRIPLES = 2**14
# Sorting scores costs about as much as comparing them with this many limits.
MIN_CONDITIONS_TO_SORT = 64


def find_matching_triples(tile: Tile, condition: Condition) -> Iterator[np.ndarray]:
    """All triples that meet ``condition``, in batches of bounded size."""
    found, size = [], 0
    for triples in _expand_low_weight_pairs(tile, condition):
        if len(condition.weights.layers) > 1:
            triples = triples[:, condition.accepts(condition.weights.scores(triples))]
        found.append(triples)
        size += triples.shape[1]
        if size >= BATCH_TRIPLES:
            yield np.hstack(found)
            found, size = [], 0
    if size:
        yield np.hstack(found)


def _expand_low_weight_pairs(tile: Tile, condition: Condition) -> Iterator[np.ndarray]:
    """Three weights stay within a limit only if one stays within a third of it.

    Only such light pairs are completed, which skips most triples and loses none. A triple with
    several light pairs is reported by the first of them.
    """
    layer = reduce(np.minimum, condition.weights.layers)
    limit = condition.limit
    if not condition.low:
        layer, limit = -layer, -limit
    light = layer <= limit // 3
    if not light.any():
        return
    for fan in iter_pair_fans(tile.blocks):
        fan = fan.select(light[fan.first, fan.second])
        if not len(fan.first):
            continue
        for i, j, k in within(fan, layer, limit):
            earlier = ((k < j) & light[i, k]) | ((k < i) & light[j, k])
            own = np.flatnonzero((k != i) & (k != j) & ~earlier)
            i, j, k = i[own], j[own], k[own]
            least = np.minimum(i, k)
            greatest = np.maximum(j, k)
            yield np.array([least, i + j + k - least - greatest, greatest])


def find_top_k_triples(
    tile: Tile, condition: Condition, count: int, is_tight: bool = False
) -> np.ndarray:
    """The first ``count`` triples that meet a low condition, in the order of their scores, then of their ids.

    Scoring a triple costs far less than listing it. So where many more pass, the listing starts again with
    the limit lowered to the last score that is needed, unless it ``is_tight`` already.
    """

    def first(batches: list[np.ndarray]) -> np.ndarray:
        triples = np.hstack(batches)
        by_ids = np.ravel_multi_index(triples, (len(tile),) * 3)
        return triples[
            :, np.lexsort((by_ids, condition.weights.scores(triples)))[:count]
        ]

    kept = [np.empty((3, 0), dtype=np.intp)]
    for triples in find_matching_triples(tile, condition):
        kept.append(triples)
        if len(kept) * BATCH_TRIPLES > 2 * (count + BATCH_TRIPLES):
            if not is_tight:
                return find_top_k_triples(
                    tile,
                    _tighten_condition(tile, condition, count),
                    count,
                    is_tight=True,
                )
            kept = [first(kept)]
    return first(kept)


def _tighten_condition(tile: Tile, condition: Condition, count: int) -> Condition:
    """The strictest condition that ``count`` triples meet, given one that at least as many do."""
    limit, kept, size = condition.limit, [], 0
    for scores in iter_triple_scores(tile, condition.weights):
        kept.append(scores[scores <= limit])
        if (size := size + len(kept[-1])) > 2 * count:
            kept = [np.partition(np.concatenate(kept), count - 1)[:count]]
            size = count
            limit = kept[0][-1]
    return Condition(
        condition.weights,
        int(np.partition(np.concatenate(kept), count - 1)[count - 1]),
        low=True,
    )


def count_matches_per_clause(
    tile: Tile, clauses: Sequence[Sequence[Condition]]
) -> np.ndarray:
    """For each clause, the number of triples that meet all its conditions.

    A pair whose floor and ceiling get the same verdicts is counted without visiting its triples.
    """
    conditions = {condition for clause in clauses for condition in clause}
    measures = list({condition.weights for condition in conditions})

    def judge(scores: Sequence[np.ndarray]) -> dict[Condition, np.ndarray]:
        by_measure = dict(zip(measures, scores))
        return {each: each.accepts(by_measure[each.weights]) for each in conditions}

    def met(verdicts: dict[Condition, np.ndarray]) -> Iterator[np.ndarray]:
        return (reduce(np.logical_and, map(verdicts.get, clause)) for clause in clauses)

    counts = np.zeros(len(clauses), dtype=np.int64)
    for fan in iter_triple_fans(tile.blocks):
        at_floor, at_ceiling = (
            judge(
                [fan.bound(reduce(extreme, each.layers), extreme) for each in measures]
            )
            for extreme in (np.minimum, np.maximum)
        )
        unsure = reduce(
            np.logical_or, (at_floor[each] != at_ceiling[each] for each in conditions)
        )
        sure_sizes = np.where(unsure, 0, fan.sizes())
        counts += [sure_sizes @ passed for passed in met(at_floor)]
        for scores in zip(*map(fan.select(unsure).scores, measures)):
            counts += [np.count_nonzero(passed) for passed in met(judge(scores))]
    return counts


def count_matches_per_condition(
    tile: Tile, conditions: Sequence[Condition]
) -> np.ndarray:
    """For each of any number of conditions on the same weights, the number of triples that meet it."""
    if len(conditions) < MIN_CONDITIONS_TO_SORT:
        return count_matches_per_clause(tile, [[condition] for condition in conditions])
    weights = conditions[0].weights
    low = np.array([condition.low for condition in conditions])
    reach = 3 * max(map(magnitude, weights.layers)) + 1
    last_below = np.array(
        [each.limit if each.low else each.limit - 1 for each in conditions],
        dtype=object,
    )
    last_below = cast_for_bound(last_below.clip(-reach, reach), reach)
    counts = np.zeros(len(conditions), dtype=np.int64)
    for scores in iter_triple_scores(tile, weights):
        below = np.searchsorted(np.sort(scores), last_below, side="right")
        counts += np.where(low, below, len(scores) - below)
    return counts


def iter_triple_scores(tile: Tile, weights: Weights) -> Iterator[np.ndarray]:
    """The score of every triple, in chunks and in an order that all weights share."""
    for fan in iter_triple_fans(tile.blocks):
        yield from fan.scores(weights)
