"""Backtest whether triples with low variance over the first half of the positions keep it over the second half."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.exact import to_decimal_fraction
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import count_matches_per_clause
from vecgroups.kernels.weights import Weights
from vecgroups.operators.counting import with_search_parameters, sum_counts
from vecgroups.operators.search import Search
from vecgroups.operators.tiling import Tiling

_COUNT_COLUMNS = ("n_early", "n_late", "n_both")


def backtest(tiling: Tiling, taus: Sequence[float]) -> DataFrame:
    """For each set and ``tau``, count how many of the ``n_all`` triples have variance <= ``tau`` in each half and both.

    Each half uses its own mean. For odd lengths, the middle element belongs to the second half. Vectors need
    at least two elements. Both halves are evaluated with a single shuffle and a single pass over the triples.
    """
    taus = list(dict.fromkeys(taus))

    def kernel(tile: Tile) -> Iterator[Columns]:
        halves = [
            Weights.of([half], half.shape[1])
            for half in np.hsplit(tile.matrix, [tile.n // 2])
        ]
        early, late = (
            [half.at_most(to_decimal_fraction(tau)) for tau in taus] for half in halves
        )
        counts = count_matches_per_clause(
            tile, [*zip(early), *zip(late), *zip(early, late)]
        )
        yield {
            "line": np.arange(len(taus)),
            **dict(zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), -1))),
        }

    tile_counts = tiling.map(
        kernel, ", ".join(["line int", *(f"{name} bigint" for name in _COUNT_COLUMNS)])
    )
    counts = with_search_parameters(
        sum_counts(tile_counts, [*tiling.keys, "line"], _COUNT_COLUMNS, None),
        list(map(Search, taus)),
    )
    rates = [
        "try_divide(n_both, n_early) AS hold_rate",
        "n_late / n_all AS chance_rate",
    ]
    return counts.join(tiling.set_sizes(), tiling.keys).selectExpr(
        *tiling.keys, "tau", "n_all", *_COUNT_COLUMNS, *rates
    )
