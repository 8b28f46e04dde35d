"""Process a table of search requests, each with its own set and parameters, in a single pass."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, struct, when

from vecgroups.functions.countmin import CountMin
from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import count_matches_per_condition
from vecgroups.operators.search import SIDES, Search, build_conditions
from vecgroups.operators.skew import lookup_join, sized_lookup, with_shards
from vecgroups.operators.tiling import Tiling
from vecgroups.sources.workspace import checkpoint_and_count

SEARCHES_PER_TILE = 4096
_PARAMETER_COLUMNS = ["side", "tau", "epsilon"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a ``valid`` flag to each request and set ``epsilon`` to 0 for exact searches."""
    is_exact = col("approach") == "exact"
    is_sketch = expr("approach = 'sketch' AND epsilon > 0 AND epsilon < 1")
    is_valid = (
        (is_exact | is_sketch) & col("side").isin(*SIDES) & col("tau").isNotNull()
    )
    return requests.withColumns(
        {
            "valid": coalesce(is_valid, lit(False)),
            "epsilon": when(is_exact, 0.0).otherwise(col("epsilon")),
        }
    )


def process_requests(
    requests: DataFrame,
    vectors: DataFrame,
    *,
    searches_per_tile: int = SEARCHES_PER_TILE,
    block_size: int | None = None,
) -> DataFrame:
    """Run the requested searches and return ``request_id, valid, n_triples``; the count is null for invalid requests.

    Duplicate searches run once, and searches on the same set share its tiles. If a set has more than
    ``searches_per_tile`` searches, they are sharded and the set is tiled once per shard.
    """
    requests = validate_requests(requests)
    searches = requests.filter("valid").select("set_id", *_PARAMETER_COLUMNS).distinct()
    shards, n_shards = checkpoint_and_count(
        with_shards(searches, ["set_id"], _PARAMETER_COLUMNS, searches_per_tile)
        .groupBy("set_id", "shard")
        .agg(collect_list(struct(*_PARAMETER_COLUMNS)).alias("searches"))
    )
    sharded_vectors = sized_lookup(
        vectors, shards.select("set_id", "shard"), n_shards, ["set_id"]
    )
    tiling = Tiling(
        sharded_vectors, ["set_id", "shard"], weigh=True, block_size=block_size
    )
    schema = "side string, tau bigint, epsilon double, n_triples bigint"
    counts = (
        tiling.map(
            _count_requested,
            schema,
            context=shards.join(tiling.set_masses(), tiling.keys),
        )
        .groupBy("set_id", *_PARAMETER_COLUMNS)
        .agg(F.sum("n_triples").alias("n_triples"))
    )
    return lookup_join(
        requests, counts, ["set_id", *_PARAMETER_COLUMNS], "left"
    ).selectExpr(
        "request_id", "valid", "if(valid, coalesce(n_triples, 0), NULL) AS n_triples"
    )


def _count_requested(tile: Tile) -> Iterator[Columns]:
    """Count each search's matching triples, one measure at a time so only one sketch's weights are in memory."""
    searches_by_measure = defaultdict(list)
    for params in tile.context["searches"].as_py():
        sketch = CountMin(params["epsilon"]) if params["epsilon"] else None
        search = Search(params["tau"], params["side"], sketch)
        searches_by_measure[search.measure(tile.n)].append(search)
    for searches in searches_by_measure.values():
        conditions = build_conditions(tile, searches)
        yield {
            "side": [search.side for search in searches],
            "tau": [search.tau for search in searches],
            "epsilon": [
                search.sketch.epsilon if search.sketch else 0.0 for search in searches
            ],
            "n_triples": count_matches_per_condition(
                tile, [conditions[search] for search in searches]
            ),
        }
