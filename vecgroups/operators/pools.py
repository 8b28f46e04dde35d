"""Find pools: connected components of the vectors linked by a search's matching triples."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.tile import Tile
from vecgroups.operators.batches import Key, map_parts
from vecgroups.operators.components import merge_components_by_joins, union_components
from vecgroups.operators.search import Search, map_searches, iter_matching_triples
from vecgroups.operators.skew import lookup_join
from vecgroups.operators.tiling import Tiling
from vecgroups.sources.workspace import settle

# The tiles of a group with this many blocks produce at most about two million links.
MAX_LOCAL_BLOCKS = 16


def find_pools(
    tiling: Tiling, search: Search, max_local_blocks: int = MAX_LOCAL_BLOCKS
) -> DataFrame:
    """Return each vector's ``pool_id`` (the smallest id in its pool) and ``pool_size``.

    Triples are never shuffled: each tile reduces them to one link from each member to the smallest member
    of its local component. Links are merged in a single task for groups of up to ``max_local_blocks`` blocks,
    and with joins for larger groups.
    """

    def kernel(tile: Tile) -> Iterator[Columns]:
        roots = np.arange(len(tile))
        for i, j, k in iter_matching_triples(tile, search):
            roots = union_components(
                roots, np.concatenate([i, i]), np.concatenate([j, k])
            )
        yield {**_to_link_columns(tile.ids, roots), "blocks": tile.group_blocks}

    group_keys = tiling.group
    schema = tiling.id_fields("id", "root")
    n_blocks = col("blocks")
    links = settle(map_searches(tiling, [search], kernel, f"{schema}, blocks int"))
    components = links.filter(n_blocks == 1).drop("blocks")
    if tiling.most_blocks > 1:
        small_group_links = (
            links.filter(n_blocks.between(2, max_local_blocks))
            .drop("blocks")
            .distinct()
        )
        components = components.unionByName(
            map_parts(small_group_links, group_keys, _merge_in_task, schema)
        )
    if tiling.most_blocks > max_local_blocks:
        large_group_links = settle(
            links.filter(n_blocks > max_local_blocks).drop("blocks").distinct()
        )
        components = components.unionByName(
            merge_components_by_joins(large_group_links, group_keys)
        )

    members = tiling.vectors.join(components, [*group_keys, "id"], "left")
    members = settle(
        members.select(*tiling.keys, "id", coalesce("root", "id").alias("pool_id"))
    )
    pool_keys = [*tiling.keys, "pool_id"]
    sizes = members.groupBy(pool_keys).count().filter("count > 1")
    return lookup_join(members, sizes, pool_keys, "left").selectExpr(
        *members.columns, "coalesce(count, 1) AS pool_size"
    )


def _merge_in_task(_: Key, links: pa.RecordBatch) -> Iterator[Columns]:
    ids = pa.concat_arrays([links["id"], links["root"]]).unique().sort()
    left, right = (
        pc.index_in(links[column], ids).to_numpy() for column in ("id", "root")
    )
    yield _to_link_columns(ids, union_components(np.arange(len(ids)), left, right))


def _to_link_columns(ids: pa.Array, roots: np.ndarray) -> Columns:
    non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
    return {"id": ids.take(non_root_indices), "root": ids.take(roots[non_root_indices])}
