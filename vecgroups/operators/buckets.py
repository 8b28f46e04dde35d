"""Find very low-variance triples in subcubic time using locality-sensitive hashing (LSH).

After mean-centring, a triple has low variance if its third vector lies near the negated sum of the
other two. Every such triple contains a low-weight pair (:mod:`vecgroups.kernels.triples`), so only those
pairs are queried. Buckets are defined by random hyperplanes, which separate two points with a probability
determined by their angle. Each query probes enough tables to keep the false-negative probability
within ``MISS_PROBABILITY``, or falls back to a brute-force scan of the candidates if that is cheaper.

For blocks of roughly a thousand vectors or more, the cost of a tile is slightly above quadratic in its size.
Block size grows with the square root of group size, so a large search over N vectors costs about O(N^2.6).
"""

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.exact import to_decimal_fraction, divide_to_float
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.weights import triple_scaled_variances
from vecgroups.operators.search import TRIPLE_COLUMNS
from vecgroups.operators.tiling import MAX_BLOCK_ELEMENTS, Tiling

MISS_PROBABILITY = 1e-6
# A group of this size fits in one block. For larger groups, block size is the geometric mean of this and group size.
BASE_BLOCK = 1024
MAX_TABLES = 64
# A lookup in one table costs about as much as this many direct comparisons.
LOOKUP_COST = 60

_BATCH_SIZE = 2**18
# Safety margin for the floating-point distance prefilter. Candidates are then verified with exact integer arithmetic.
_SHRINK_FACTOR = 1 - 1e-9


def find_rare_triples(
    vectors: DataFrame, tau: float, block_size: int | None = None
) -> DataFrame:
    """Return ``set_id``, member ids and exact ``variance`` for triples with variance at most ``tau``.

    Results are deterministic for a given input.
    """

    def kernel(tile: Tile) -> Iterator[Columns]:
        for triples in _candidate_triples(
            tile, (max(tau, 0) * tile.n + 1e-3) / _SHRINK_FACTOR
        ):
            scaled_vars = triple_scaled_variances(tile.matrix, triples)
            is_match = scaled_vars <= to_decimal_fraction(tau) * tile.n**2 // 1
            yield {
                **tile.named(triples[:, is_match]),
                "variance": divide_to_float(scaled_vars[is_match], tile.n**2),
            }

    default_block_size = expr(
        f"least(ceil(sqrt({BASE_BLOCK} * n_vectors)), ceil({MAX_BLOCK_ELEMENTS} / n))"
    )
    tiling = Tiling(vectors, block_size=block_size or default_block_size)
    # Deduplicate: a triple may be found through each of its low-weight pairs, and in multiple hash tables.
    return (
        tiling.map(kernel, f"{tiling.id_fields(*TRIPLE_COLUMNS)}, variance double")
        .drop("n")
        .distinct()
    )


def _candidate_triples(tile: Tile, radius_sq: float) -> Iterator[np.ndarray]:
    """Yield candidate triples whose centred sum has an approximate squared norm of at most ``radius_sq``."""
    shifted = (tile.matrix - tile.matrix[:, :1]).astype(np.float64)
    points = shifted - shifted.mean(axis=1, keepdims=True)
    if tile.n > len(tile):
        points = np.linalg.qr(points.T, mode="r").T
    for block_pair in combinations_with_replacement(range(len(tile.blocks)), 2):
        other_blocks = [
            block
            for block_idx, block in enumerate(tile.blocks)
            if block_idx not in block_pair
        ]
        if len(other_blocks) <= 1:
            index = _ThirdMemberIndex(
                points,
                other_blocks[0] if other_blocks else np.arange(len(tile)),
                radius_sq,
            )
            for i, j in _low_weight_pairs(
                points, *(tile.blocks[block_idx] for block_idx in block_pair), radius_sq
            ):
                for pair_idx, k in index.near(-points[i] - points[j]):
                    triples = np.sort([i[pair_idx], j[pair_idx], k], axis=0)[
                        :, (k != i[pair_idx]) & (k != j[pair_idx])
                    ]
                    if triples.size:
                        yield triples


def _low_weight_pairs(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, radius_sq: float
) -> Iterator[np.ndarray]:
    """Yield batches of pairs, across two blocks or within one, with weight at most a third of the threshold."""
    right_points, batch_rows, buffer = points[right], _BATCH_SIZE // len(right) + 1, []
    upper_bounds = (
        2 * radius_sq / 3 - _SHRINK_FACTOR * _squared_norms(right_points)
    ) / 4
    for start in range(0, len(left), batch_rows):
        batch = left[start : start + batch_rows]
        products = points[batch] @ right_points.T
        products -= upper_bounds
        i, j = np.divmod(
            np.flatnonzero(
                products <= -_SHRINK_FACTOR / 4 * _squared_norms(points[batch])[:, None]
            ),
            len(right),
        )
        pairs = np.array([batch[i], right[j]])
        buffer.append(pairs[:, pairs[0] < pairs[1]] if left is right else pairs)
        if (
            start + batch_rows >= len(left)
            or sum(pairs.shape[1] for pairs in buffer) * points.shape[1] >= _BATCH_SIZE
        ):
            pairs, buffer = np.hstack(buffer), []
            yield from np.array_split(
                pairs, pairs.shape[1] * points.shape[1] // (2 * _BATCH_SIZE) + 1, axis=1
            )


class _ThirdMemberIndex:
    """Radius-search index over a subset of a tile's members, sorted by ascending norm, with lazily built LSH tables."""

    def __init__(self, points: np.ndarray, members: np.ndarray, radius_sq: float):
        self._members = members[
            np.argsort(_squared_norms(points[members]), kind="stable")
        ]
        self._points = points[self._members]
        self._reach = radius_sq
        self._bits = len(members).bit_length()
        self._halves = _SHRINK_FACTOR / 2 * _squared_norms(self._points)

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, member indices) for members found within the search radius."""
        sq_norms = _squared_norms(queries)
        lower_bounds = (_SHRINK_FACTOR * sq_norms - self._reach) / 2
        n_tables = self._tables_needed(sq_norms)
        n_candidates = np.searchsorted(
            2 * self._halves, (np.sqrt(sq_norms) + math.sqrt(self._reach)) ** 2
        )
        use_lsh = (n_tables <= MAX_TABLES) & (LOOKUP_COST * n_tables < n_candidates)

        scan_idx, batch_rows = (
            np.flatnonzero(~use_lsh),
            _BATCH_SIZE // len(self._members) + 1,
        )
        scan_idx = scan_idx[np.argsort(n_candidates[scan_idx])]
        for batch in (
            scan_idx[start : start + batch_rows]
            for start in range(0, len(scan_idx), batch_rows)
        ):
            end = max(n_candidates[batch[-1]], 1)
            products = queries[batch] @ self._points[:end].T
            products -= self._halves[:end]
            query_idx, point_idx = np.divmod(
                np.flatnonzero(products >= lower_bounds[batch, None]), end
            )
            yield batch[query_idx], self._members[point_idx]

        lsh_idx = np.flatnonzero(use_lsh)
        lsh_idx = lsh_idx[np.argsort(-n_tables[lsh_idx])]
        lsh_queries = queries[lsh_idx]
        for table_idx in range(int(n_tables[lsh_idx].max(initial=0))):
            for query_idx, point_idx in self._bucket_mates(
                table_idx,
                lsh_queries[: np.count_nonzero(n_tables[lsh_idx] > table_idx)],
            ):
                products = np.einsum(
                    "ij,ij->i",
                    lsh_queries.take(query_idx, 0),
                    self._points.take(point_idx, 0),
                )
                in_radius = (
                    products - self._halves[point_idx]
                    >= lower_bounds[lsh_idx[query_idx]]
                )
                yield lsh_idx[query_idx[in_radius]], self._members[point_idx[in_radius]]

    def _tables_needed(self, sq_norms: np.ndarray) -> np.ndarray:
        """Return each query's table count to meet ``MISS_PROBABILITY`` at the widest angle within the radius."""
        sine = np.sqrt(self._reach / np.maximum(sq_norms, self._reach))
        collision_prob = (
            np.where(sine < 1, 1 - np.arcsin(sine) / np.pi, 0) ** self._bits
        )
        return np.ceil(
            math.log(MISS_PROBABILITY)
            / np.log1p(-np.clip(collision_prob, MISS_PROBABILITY, 1 - MISS_PROBABILITY))
        )

    def _bucket_mates(
        self, number: int, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        planes, sorted_idx, bucket_starts = self._tables[number]
        codes = _lsh_codes(queries, planes)
        counts = bucket_starts[codes + 1] - bucket_starts[codes]
        split_idx = np.flatnonzero(
            np.diff(np.cumsum(counts) * len(planes) // _BATCH_SIZE)
        )
        for batch in np.split(np.arange(len(queries)), split_idx):
            query_idx = np.repeat(batch, counts[batch])
            offsets = np.repeat(
                bucket_starts[codes[batch] + 1] - np.cumsum(counts[batch]),
                counts[batch],
            )
            yield query_idx, sorted_idx[offsets + np.arange(len(query_idx))]

    @cached_property
    def _tables(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        tables = []
        for planes in np.random.default_rng(0).standard_normal(
            (MAX_TABLES, self._points.shape[1], self._bits)
        ):
            codes = _lsh_codes(self._points, planes)
            bucket_starts = np.cumsum(
                np.bincount(codes + 1, minlength=2**self._bits + 1)
            )
            tables.append((planes, np.argsort(codes), bucket_starts))
        return tables


def _lsh_codes(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return ((points @ planes > 0) @ 2.0 ** np.arange(planes.shape[1])).astype(np.intp)


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
