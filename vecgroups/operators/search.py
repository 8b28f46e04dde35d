"""Threshold searches over all triples of every set, using exact variances or count-min sketches."""

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vecgroups.functions.countmin import CountMin
from vecgroups.kernels.arrow import Columns
from vecgroups.kernels.exact import to_decimal_fraction
from vecgroups.kernels.tile import Tile
from vecgroups.kernels.triples import find_matching_triples
from vecgroups.kernels.weights import Condition, Weights
from vecgroups.operators.tiling import MAX_BLOCK_ELEMENTS, Kernel, Tiling

LOW = "low"
HIGH = "high"
SIDES = (LOW, HIGH)

SET_MASS = "set_mass"
OWN_MASS = "own_mass"
NO_MARGIN = "none"
MARGINS = (SET_MASS, OWN_MASS, NO_MARGIN)

TRIPLE_COLUMNS = ("id1", "id2", "id3")


@dataclass(frozen=True)
class Search:
    """A search for triples whose sum has a variance of at most (``low``) or at least (``high``) ``tau``.

    With a ``sketch``, its estimate replaces the variance and the margin ``epsilon * S^2 / n``
    is added to ``tau``. ``S`` is three times the mean element sum of the set's vectors
    (``set_mass``), the element sum of the triple itself (``own_mass``), or 0 (``none``).
    Comparisons use exact fractions, and the threshold is inclusive.
    """

    tau: float
    side: str = LOW
    sketch: CountMin | None = None
    margin: str = SET_MASS

    def __post_init__(self) -> None:
        if self.side not in SIDES:
            raise ValueError(f"side must be one of {SIDES}, not {self.side!r}")
        if self.margin not in MARGINS:
            raise ValueError(f"margin must be one of {MARGINS}, not {self.margin!r}")

    @property
    def needs_set_mass(self) -> bool:
        """Whether the tile context must include the set's ``mass`` and ``n_vectors``."""
        return self.sketch is not None and self.margin == SET_MASS

    def cutoff(self, n: int, context: pa.StructScalar | None) -> Fraction:
        """Return ``tau`` plus the set-level margin, if any, for vectors of length ``n``."""
        cutoff = to_decimal_fraction(self.tau)
        if self.needs_set_mass:
            mean_mass = Fraction(
                int(context["mass"].as_py()), context["n_vectors"].as_py()
            )
            cutoff += (
                to_decimal_fraction(self.sketch.epsilon) * (3 * mean_mass) ** 2 / n
            )
        return cutoff

    def condition(self, weights: Weights, cutoff: Fraction) -> Condition:
        """Build the threshold condition for this search's ``side``."""
        return weights.at_most(cutoff) if self.side == LOW else weights.at_least(cutoff)

    def measure(self, n: int) -> tuple[CountMin, Fraction] | None:
        """Return the sketch and own-mass discount used for scoring, or None for the exact variance."""
        if self.sketch is not None and self.margin == OWN_MASS:
            return self.sketch, to_decimal_fraction(self.sketch.epsilon)
        if self.sketch is None or self.sketch.is_lossless(n):
            return None
        return self.sketch, Fraction(0)


def build_conditions(tile: Tile, searches: Iterable[Search]) -> dict[Search, Condition]:
    """Build a condition on the tile's scores for each search. Searches with the same measure share weights."""
    weights = {}
    conditions = {}
    searches = set(searches)
    for search in searches:
        measure = search.measure(tile.n)
        if measure is None:
            weights[measure] = tile.variance
        elif measure not in weights:
            sketch, discount = measure
            weights[measure] = Weights.of(
                _get_sketch_rows(tile, sketch, searches), tile.n, discount
            )
        conditions[search] = search.condition(
            weights[measure], search.cutoff(tile.n, tile.context)
        )
    return conditions


def iter_matching_triples(tile: Tile, search: Search) -> Iterator[np.ndarray]:
    """Iterate over batches of the tile's triples that match the search."""
    return find_matching_triples(tile, build_conditions(tile, [search])[search])


def map_searches(
    tiling: Tiling, searches: Iterable[Search], kernel: Kernel, schema: str
) -> DataFrame:
    """Call :meth:`Tiling.map` with the context that the searches require."""
    needs_set_mass = any(search.needs_set_mass for search in searches)
    return tiling.map(
        kernel, schema, context=tiling.set_masses() if needs_set_mass else None
    )


def to_sketch_tiling(tiling: Tiling, searches: Collection[Search]) -> Tiling:
    """Return a tiling for kernels that only need :func:`build_conditions` for these same searches.

    If all searches use sketches, a vector that is longer than its concatenated sketches is sketched once,
    and only the counters are shuffled to its tiles.
    """
    if not all(search.sketch for search in searches):
        return tiling
    offsets, length = _sketch_layout(searches)

    def compute_counters(matrix: np.ndarray) -> np.ndarray:
        counters = np.zeros((len(matrix), length), dtype=np.int64)
        for sketch, row_offsets in offsets.items():
            for offset, sketch_row in zip(
                row_offsets, sketch.images(matrix), strict=True
            ):
                counters[:, offset : offset + sketch_row.shape[1]] = sketch_row
        return counters

    return tiling.condensed(length, compute_counters)


def find_by_sketch(tiling: Tiling, search: Search) -> DataFrame:
    """Like :func:`find_triples` for a sketch search, but use only the sketches and omit the exact ``variance``."""

    def kernel(tile: Tile) -> Iterator[Columns]:
        condition = build_conditions(tile, [search])[search]
        for triples in find_matching_triples(tile, condition):
            yield tile.named(triples) | estimate_columns(
                tile, search, condition.weights, triples
            )

    schema = f"{tiling.id_fields(*TRIPLE_COLUMNS)}, estimate double, cutoff double"
    return map_searches(
        to_sketch_tiling(tiling, [search]), [search], kernel, schema
    ).drop("n")


def find_triples(
    tiling: Tiling,
    search: Search,
    flag_searches: Mapping[str, Search] | None = None,
    *,
    order_key: bool = False,
) -> DataFrame:
    """Return the keys, ``id1 < id2 < id3`` and exact ``variance`` of each triple that matches ``search``.

    A sketch search also returns the ``estimate`` and the ``cutoff`` it was compared with. Each entry in
    ``flag_searches`` adds a boolean column indicating whether the triple also matches that search.
    ``order_key`` adds a binary sort key column of that name for comparing variances exactly.
    """
    flag_searches = flag_searches or {}
    kernel, schema = triple_kernel(
        search, tiling.id_type, flag_searches, order_key=order_key
    )
    return map_searches(tiling, [search, *flag_searches.values()], kernel, schema).drop(
        "n"
    )


def triple_kernel(
    search: Search,
    id_type: str,
    flag_searches: Mapping[str, Search] | None = None,
    *,
    order_key: bool = False,
) -> tuple[Kernel, str]:
    """Return the per-tile kernel used by :func:`find_triples` and its output schema."""
    flag_searches = flag_searches or {}
    fields = [f"{name} {id_type}" for name in TRIPLE_COLUMNS]
    if search.sketch:
        fields += ["estimate double", "cutoff double"]
    fields += ["variance double", *(f"{name} boolean" for name in flag_searches)]
    if order_key:
        fields.append("order_key binary")

    def kernel(tile: Tile) -> Iterator[Columns]:
        conditions = build_conditions(tile, [search, *flag_searches.values()])
        for triples in find_matching_triples(tile, conditions[search]):
            scores = tile.variance.scores(triples)
            columns = {**tile.named(triples), "variance": tile.variance.values(scores)}
            if search.sketch:
                columns |= estimate_columns(
                    tile, search, conditions[search].weights, triples
                )
            for name, flag_search in flag_searches.items():
                weights = conditions[flag_search].weights
                flag_scores = (
                    scores if weights is tile.variance else weights.scores(triples)
                )
                columns[name] = conditions[flag_search].accepts(flag_scores)
            if order_key:
                columns["order_key"] = tile.variance.order_keys(scores)
            yield columns

    return kernel, ", ".join(fields)


def find_triple_sums(tiling: Tiling, search: Search) -> DataFrame:
    """Like :func:`find_triples`, but include each triple's ``summed`` vector."""

    def kernel(tile: Tile) -> Iterator[Columns]:
        chunk_size = max(1, MAX_BLOCK_ELEMENTS // tile.n)
        for batch in iter_matching_triples(tile, search):
            for triples in np.hsplit(
                batch, range(chunk_size, batch.shape[1], chunk_size)
            ):
                yield {
                    **tile.named(triples),
                    "summed": sum(tile.matrix[members] for members in triples),
                    "variance": tile.variance.values(tile.variance.scores(triples)),
                }

    schema = (
        f"{tiling.id_fields(*TRIPLE_COLUMNS)}, summed array<bigint>, variance double"
    )
    return map_searches(tiling, [search], kernel, schema).drop("n")


def estimate_columns(
    tile: Tile, search: Search, weights: Weights, triples: np.ndarray
) -> Columns:
    """Compute each triple's sketch ``estimate`` and the ``cutoff`` it is compared with."""
    estimate = weights.values(weights.scores(triples))
    cutoff = float(search.cutoff(tile.n, tile.context))
    if search.margin == OWN_MASS:
        mass = (
            _get_sketch_rows(tile, search.sketch, [search])[0]
            .sum(axis=1)
            .astype(np.float64)[triples]
            .sum(axis=0)
        )
        margin = search.sketch.epsilon * mass**2 / tile.n
        estimate = estimate + margin
        cutoff = cutoff + margin
    return {"estimate": estimate, "cutoff": cutoff}


def _sketch_layout(searches: Iterable[Search]) -> tuple[dict[CountMin, range], int]:
    """Return the offsets of each sketch's distinct rows in the concatenated layout, and the total length."""
    offsets, length = {}, 0
    for sketch in sorted({search.sketch for search in searches}):
        offsets[sketch] = range(
            length, length + len(sketch.distinct_rows) * sketch.width, sketch.width
        )
        length = offsets[sketch].stop
    return offsets, length


def _get_sketch_rows(
    tile: Tile, sketch: CountMin, searches: Iterable[Search]
) -> list[np.ndarray]:
    """Return the tile's sketch rows, from raw vectors or from counters precomputed by :func:`to_sketch_tiling`."""
    if tile.matrix.shape[1] == tile.n:
        return sketch.images(tile.matrix)
    return [
        tile.matrix[:, offset : offset + sketch.width]
        for offset in _sketch_layout(searches)[0][sketch]
    ]
