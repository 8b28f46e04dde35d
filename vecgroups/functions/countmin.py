"""Count-min sketches of vectors: each element is added to a counter selected by hashing its position."""

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

# (multiplier, offset) for each sketch row's hash function.
ROW_HASH_PARAMS = ((5195977, 7865687), (2469413, 6801089), (7006693, 9999991))
OUTER_PRIME = 2147483647

AFFINE = "affine"
PRIME = "prime"
HASH_FAMILIES = (AFFINE, PRIME)

# Hashes of 32-bit positions are always below this width, so wider sketches have identical counters.
_MAX_WIDTH = 2**62

Positions = TypeVar("Positions", Column, np.ndarray)


@dataclass(frozen=True, order=True)
class CountMin:
    """Configuration of a count-min sketch with error bound ``epsilon``.

    The ``affine`` family hashes position ``p`` to bucket ``(a * p + b) mod width``, so positions that
    collide in one row usually collide in all rows. The ``prime`` family first reduces the hash
    modulo a large prime, which allows collisions to differ between rows.
    """

    epsilon: float
    family: str = AFFINE

    def __post_init__(self) -> None:
        if not 0 < self.epsilon < 1:
            raise ValueError(
                f"epsilon must lie strictly between 0 and 1, not {self.epsilon}"
            )
        if self.family not in HASH_FAMILIES:
            raise ValueError(
                f"family must be one of {HASH_FAMILIES}, not {self.family!r}"
            )

    @property
    def width(self) -> int:
        """The number of counters in a row."""
        return math.ceil(min(math.e / self.epsilon, _MAX_WIDTH))

    @property
    def distinct_rows(self) -> list[int]:
        """One sketch row index per distinct collision pattern."""
        return list(
            self._rows_by_period().values()
            if self.family == AFFINE
            else range(len(ROW_HASH_PARAMS))
        )

    def bucket(self, hash_row: int, position: Positions) -> Positions:
        """Hash 64-bit positions, given as a Spark column or a NumPy array, to bucket indices."""
        multiplier, offset = ROW_HASH_PARAMS[hash_row]
        hashed = position * multiplier + offset
        return (hashed % OUTER_PRIME if self.family == PRIME else hashed) % self.width

    def counters(
        self, hash_row: int, matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one sketch row's occupied buckets and their counters for each vector in ``matrix``."""
        buckets = self.bucket(hash_row, np.arange(matrix.shape[1], dtype=np.int64))
        order = np.argsort(buckets)
        starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
        return buckets[order[starts]], np.add.reduceat(
            matrix.take(order, axis=1), starts, axis=1
        )

    def is_lossless(self, n: int) -> bool:
        """Return whether hashing ``n`` positions is guaranteed to be collision-free."""
        return self.family == AFFINE and n <= min(self._rows_by_period())

    def images(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Return a counter matrix per distinct sketch row, or just ``matrix`` if the sketch is lossless."""
        if self.is_lossless(matrix.shape[1]):
            return [matrix]
        return [self.counters(hash_row, matrix)[1] for hash_row in self.distinct_rows]

    def _rows_by_period(self) -> dict[int, int]:
        """Map each affine hash period to a row. Positions collide iff they differ by a multiple of the period."""
        width = self.width
        return {
            width // math.gcd(a, width): row
            for row, (a, _) in enumerate(ROW_HASH_PARAMS)
        }
