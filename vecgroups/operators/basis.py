"""Principal components: the orthonormal directions that explain most of the variance of each set's vectors.

Each vector is centred on its own mean. The directions are then the leading eigenvectors of the
group's scatter matrix, the sum of the outer products of its vectors.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.tile import Tile
from vecgroups.operators.batches import Key, map_parts
from vecgroups.operators.skew import broadcast_if_few_rows
from vecgroups.operators.tiling import Tiling
from vecgroups.operators.vectors import sparse_from_cells
from vecgroups.sources.workspace import (
    IterationResults,
    release_checkpoints,
    settle,
    checkpoint_with_metrics,
)

logger = logging.getLogger(__name__)

BLOCK_ELEMENTS = 8_000_000
# Up to this vector length, a large group uses the full space as its trial subspace, so one pass is exact.
FULL_SPACE_LENGTH = 1024
# Tracking extra directions speeds up convergence of the requested ones.
OVERSAMPLING_DIRECTIONS = 27
RESIDUAL_TOLERANCE = 1e-6
RANK_TOLERANCE = 1e-14
MAX_PASSES = 500

_DIRECTIONS_SCHEMA = "k int, direction array<double>, kept_share double"


def basis_tiling(vectors: DataFrame) -> Tiling:
    """Build a tiling with the largest blocks that a single task can decompose."""
    return Tiling(vectors, block_size=ceil(BLOCK_ELEMENTS / col("n")))


def fit_directions(
    tiling: Tiling, count: int, full_space_length: int = FULL_SPACE_LENGTH
) -> DataFrame:
    """Fit each group's ``k``-th ``direction`` (1-based) and its cumulative explained variance ratio, ``kept_share``.

    The number of directions is capped at the group's rank. Single-block groups are decomposed within one task.
    """

    def decompose(tile: Tile) -> Iterator[Columns]:
        if tile.group_blocks > 1:
            return
        centred = _centre_tile(tile)
        if len(centred) < tile.n:
            eigenvalues, eigenvectors = _eigenpairs(centred @ centred.T, count)
            directions = eigenvectors @ centred
        else:
            eigenvalues, directions = _eigenpairs(centred.T @ centred, count)
        yield _to_direction_columns(eigenvalues, directions, np.vdot(centred, centred))

    directions = tiling.map(decompose, _DIRECTIONS_SCHEMA, arity=1)
    if tiling.most_blocks > 1:
        directions = directions.unionByName(
            _fit_split_groups(tiling, count, full_space_length)
        )
    return directions


def explained_variance_ratios(
    tiling: Tiling, directions: DataFrame, count: int
) -> DataFrame:
    """Return ``k, n_vectors, kept_share`` for ``k`` from 1 to ``count``. The ratio is 1 beyond a group's rank."""
    ratios = sort_array(collect_list("kept_share")).alias("shares")
    return (
        directions.groupBy(tiling.group)
        .agg(ratios)
        .join(tiling.groups, tiling.group)
        .withColumn("k", explode(sequence(lit(1), lit(count))))
        .selectExpr(
            *tiling.group,
            "k",
            "n_vectors",
            "coalesce(get(shares, k - 1), 1D) AS kept_share",
        )
    )


def project(tiling: Tiling, directions: DataFrame) -> DataFrame:
    """Project each vector onto its group's directions as ``coordinates``, skipping groups without directions."""

    def kernel(tile: Tile) -> Iterator[Columns]:
        if tile.context is not None:
            yield {
                "id": tile.ids,
                "coordinates": _centre_tile(tile) @ _directions_from_context(tile).T,
            }

    schema = f"{tiling.id_fields('id')}, coordinates array<double>"
    return tiling.map(
        kernel,
        schema,
        arity=1,
        context=_directions_to_context(directions, tiling.group),
    )


def _fit_split_groups(tiling: Tiling, count: int, full_space_length: int) -> DataFrame:
    """Fit multi-block groups with LOBPCG (Knyazev, 2001), distributing the blocks across tasks.

    Each pass multiplies a small trial subspace by the scatter matrix, block by block. The next subspace
    is spanned by the current best directions, their residuals and the directions from the previous pass.
    A group finishes when it converges, or after ``MAX_PASSES`` with its best directions so far.
    """
    group = tiling.group
    width = count + OVERSAMPLING_DIRECTIONS
    schema = f"{_DIRECTIONS_SCHEMA}, done boolean"

    def init_trial_space(key: Key, _: pa.RecordBatch) -> Iterator[Columns]:
        n = key["n"]
        size = n if n <= full_space_length else 3 * width
        yield _trial_space(np.random.default_rng(0).standard_normal((size, n)))

    state = settle(
        map_parts(tiling.groups.filter("blocks > 1"), group, init_trial_space, schema)
    )
    results = IterationResults(state.sparkSession, "directions")
    n_active = state.filter("k = 1").count()
    for passes_left in reversed(range(MAX_PASSES)):
        previous_state = state
        trial = state.filter("NOT done")
        active_groups = broadcast_if_few_rows(
            trial.filter("k = 1").select(group), n_active
        )
        products = _multiply_by_scatter_matrix(
            tiling.restricted_to(active_groups), trial
        )
        refine = partial(
            _refine_directions, count=count, width=width, is_last=not passes_left
        )
        state, metrics = checkpoint_with_metrics(
            map_parts(
                trial.join(products, [*group, "k"]), group, refine, schema, order=["k"]
            ),
            n_open=count_if(expr("k = 1 AND NOT done")),
            n_done=count_if("done"),
        )
        if metrics["n_done"]:
            results.add(state.filter("done").drop("done"))
        release_checkpoints(previous_state)
        if not passes_left:
            logger.warning(
                "%d groups used all %d passes; their kept shares may be a little low",
                n_active,
                MAX_PASSES,
            )
        if not (n_active := metrics["n_open"]):
            break
    release_checkpoints(state)
    return results.read()


def _multiply_by_scatter_matrix(tiling: Tiling, trial: DataFrame) -> DataFrame:
    """Multiply each trial direction by the scatter matrix, returning ``vec`` and the matrix trace as ``energy``."""

    def kernel(tile: Tile) -> Iterator[Columns]:
        centred = _centre_tile(tile)
        directions = _directions_from_context(tile)
        yield {
            "k": np.arange(1, len(directions) + 1),
            "image": directions @ centred.T @ centred,
            "energy": np.vdot(centred, centred),
        }

    context = _directions_to_context(trial, tiling.group)
    cells = (
        tiling.map(
            kernel,
            "k int, image array<double>, energy double",
            arity=1,
            context=context,
        )
        .select("*", posexplode("image").alias("pos", "amount"))
        .groupBy(*tiling.group, "k", "pos")
        .agg(F.sum("amount").alias("amount"), F.sum("energy").alias("energy"))
    )
    return sparse_from_cells(
        cells, [*tiling.keys, "k"], F.max("energy").alias("energy")
    )


def _refine_directions(
    key: Key, rows: pa.RecordBatch, count: int, width: int, is_last: bool
) -> Iterator[Columns]:
    trial, products = (
        rows[name].flatten().to_numpy().reshape(-1, key["n"])
        for name in ("direction", "vec")
    )
    eigenvalues, eigenvectors = _eigenpairs(trial @ products.T, width)
    directions = eigenvectors @ trial
    residuals = eigenvectors @ products - eigenvalues[:, None] * directions
    if (
        is_last
        or np.linalg.norm(residuals[:count], axis=1).max()
        <= RESIDUAL_TOLERANCE * eigenvalues[0]
    ):
        total = rows["energy"][0].as_py()
        yield {
            **_to_direction_columns(eigenvalues[:count], directions[:count], total),
            "done": True,
        }
    else:
        yield _trial_space(np.vstack([directions, residuals, trial[:width]]))


def _trial_space(spanning_vectors: np.ndarray) -> Columns:
    directions = np.linalg.qr(spanning_vectors.T).Q.T
    indices = np.arange(1, len(directions) + 1)
    return {"k": indices, "direction": directions, "kept_share": None, "done": False}


def _to_direction_columns(
    eigenvalues: np.ndarray, directions: np.ndarray, total: float
) -> Columns:
    rank = np.count_nonzero(eigenvalues > RANK_TOLERANCE * total)
    ratios = np.cumsum(eigenvalues[:rank]) / total
    return {
        "k": np.arange(1, rank + 1),
        "direction": np.linalg.qr(directions[:rank].T).Q.T,
        "kept_share": np.where(ratios > 1 - RANK_TOLERANCE, 1.0, ratios),
    }


def _eigenpairs(
    symmetric_matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their eigenvectors as rows."""
    values, vectors = np.linalg.eigh(symmetric_matrix)
    return values[::-1][:count], np.ascontiguousarray(vectors.T[::-1][:count])


def _centre_tile(tile: Tile) -> np.ndarray:
    """Mean-centre each row, copying the block once. Its first element is subtracted as an integer to keep precision."""
    rows = np.subtract(
        tile.matrix,
        tile.matrix[:, :1],
        out=np.empty(tile.matrix.shape),
        casting="unsafe",
    )
    rows -= rows.mean(axis=1, keepdims=True)
    return rows


def _directions_to_context(directions: DataFrame, group: list[str]) -> DataFrame:
    sorted_directions = sort_array(collect_list(struct("k", "direction")))
    return directions.groupBy(group).agg(
        flatten(sorted_directions["direction"]).alias("directions")
    )


def _directions_from_context(tile: Tile) -> np.ndarray:
    return tile.context["directions"].values.to_numpy().reshape(-1, tile.n)
