"""Count matching triples for multiple searches in a single pass, without materialising the triples."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, posexplode

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import count_matches_per_clause
from vecgroups.operators.search import (
    Search,
    build_conditions,
    map_searches,
    iter_matching_triples,
    to_sketch_tiling,
)
from vecgroups.operators.tiling import Tiling

Clause = Sequence[Search]
"""A conjunction of searches: a triple must match all of them."""


def count_triples(
    tiling: Tiling, searches: Mapping[str, Search], sets: DataFrame | None = None
) -> DataFrame:
    """Return one row per set, with a count column named after each search.

    Sets with no triples get a row of zeros if their keys appear in ``sets``, which may contain duplicates.
    """
    return count_clauses(
        tiling, [{name: [search] for name, search in searches.items()}], sets
    ).drop("line")


def count_by_search(
    tiling: Tiling, searches: Sequence[Search], sets: DataFrame | None = None
) -> DataFrame:
    """Like :func:`count_triples`, but return one ``tau, width, epsilon, n_triples`` row per set and search."""
    searches = list(dict.fromkeys(searches))
    return with_search_parameters(
        count_clauses(tiling, [{"n_triples": [search]} for search in searches], sets),
        searches,
    )


def count_marked(
    triples: DataFrame, searches_by_flag: Mapping[str, Search], sets: DataFrame
) -> DataFrame:
    """Compute the same result as :func:`count_by_search` from the flag columns of precomputed triples.

    Columns of ``sets`` that are not in ``triples`` are summed per set and included with its counts.
    """
    keys = [column for column in sets.columns if column in triples.columns]
    totals = [
        F.sum(column).alias(column) for column in sets.columns if column not in keys
    ]
    return with_search_parameters(
        triples.unionByName(sets, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            *totals,
            array(*(count_if(flag_col) for flag_col in searches_by_flag)).alias(
                "counts"
            ),
        )
        .select(*sets.columns, posexplode("counts").alias("line", "n_triples")),
        list(searches_by_flag.values()),
    )


def count_by_member(tiling: Tiling, searches: Mapping[str, Search]) -> DataFrame:
    """Return one row per vector, with the number of matching triples that contain it for each named search."""

    def kernel(tile: Tile) -> Iterator[Columns]:
        counts = {name: np.zeros(len(tile), dtype=np.int64) for name in searches}
        for name, search in searches.items():
            for triples in iter_matching_triples(tile, search):
                counts[name] += np.bincount(triples.ravel(), minlength=len(tile))
        yield {"id": tile.ids, **counts}

    schema = ", ".join(
        [tiling.id_fields("id"), *(f"{name} bigint" for name in searches)]
    )
    tile_counts = map_searches(tiling, searches.values(), kernel, schema)
    return sum_counts(tile_counts, [*tiling.keys, "id"], list(searches), tiling.vectors)


def count_clauses(
    tiling: Tiling,
    clause_rows: Sequence[Mapping[str, Clause]],
    sets: DataFrame | None = None,
) -> DataFrame:
    """Count matches per set, with a row per entry of ``clause_rows`` (indexed by ``line``) and a column per clause name."""
    count_cols = list(clause_rows[0])
    clauses = [row[name] for name in count_cols for row in clause_rows]
    searches = [search for clause in clauses for search in clause]

    def kernel(tile: Tile) -> Iterator[Columns]:
        conditions = build_conditions(tile, searches)
        counts = count_matches_per_clause(
            tile, [[conditions[search] for search in clause] for clause in clauses]
        )
        yield {
            "line": np.arange(len(clause_rows)),
            **dict(zip(count_cols, counts.reshape(len(count_cols), -1))),
        }

    schema = ", ".join(["line int", *(f"{name} bigint" for name in count_cols)])
    if sets is not None:
        sets = sets.selectExpr(
            *tiling.keys, f"explode(sequence(0, {len(clause_rows) - 1})) AS line"
        )
    tile_counts = map_searches(
        to_sketch_tiling(tiling, searches), searches, kernel, schema
    )
    return sum_counts(tile_counts, [*tiling.keys, "line"], count_cols, sets)


def sum_counts(
    counts: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    required_keys: DataFrame | None,
) -> DataFrame:
    """Sum ``count_cols`` grouped by ``keys``, filling in 0 for keys that appear only in ``required_keys``."""
    if required_keys is not None:
        counts = counts.unionByName(
            required_keys.select(*keys), allowMissingColumns=True
        )
    return counts.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols)
    )


def with_search_parameters(counts: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Replace the ``line`` index column with the ``tau``, ``width`` and ``epsilon`` of the corresponding search."""

    def to_struct_sql(search: Search) -> str:
        width, epsilon = (
            (search.sketch.width, search.sketch.epsilon)
            if search.sketch
            else ("NULL", "NULL")
        )
        return f"struct({search.tau} AS tau, int({width}) AS width, double({epsilon}) AS epsilon)"

    labelled_counts = counts.withColumn(
        "line", expr(f"array({', '.join(map(to_struct_sql, searches))})[line]")
    )
    return labelled_counts.select(
        *("line.*" if column == "line" else column for column in counts.columns)
    )
