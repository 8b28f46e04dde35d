"""Byte-pair merges compiled into a finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its text if and only if no merge applies across the boundary
of two adjacent tokens. A nondeterministic transducer can therefore guess each token boundary and
validate it against the previous token. The determinised form tracks all candidates at once and emits
a token as soon as they agree on it. The lookahead is bounded by the vocabulary, not by the input
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). States are built lazily.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

ID_BYTES = 4
# About 100 MB of states and transitions. At this limit the cache is cleared and rebuilt on demand.
MAX_TRANSITIONS = 500_000

_SUFFIX_CACHE_SIZE = 50_000
_END = 256
_SYMBOLS = 257

Merges = Mapping[bytes, tuple[bytes, bytes]]


def compile_merges(ranks: Mapping[bytes, int]) -> Merges:
    """Map each multi-byte token to the pair of tokens it is merged from.

    Raises ``ValueError`` unless every byte is a token and every other token is the merge of two
    lower-ranked tokens, as BPE training guarantees.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            min_rank, pos = min(
                (ranks.get(a + b, rank), i) for i, (a, b) in enumerate(pairwise(parts))
            )
            if min_rank >= rank:
                raise ValueError(
                    f"token {token!r} is not the merge of two earlier tokens"
                )
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            merges[token] = tuple(parts)
    return merges


class Transducer:
    """Single-pass BPE encoder. Each state represents the pending bytes: those read but not yet emitted."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Merges,
        max_transitions: int = MAX_TRANSITIONS,
    ):
        self._ranks = ranks
        self._merges = merges
        self._max_transitions = max_transitions
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._transitions, self._last_starts = {}, {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode ``piece`` as token ids, packed as little-endian unsigned 32-bit integers."""
        state = 0
        emitted = []
        transitions = self._transitions
        for byte in piece:
            state, ids = transitions.get(state + byte) or self._determinise(state, byte)
            emitted.append(ids)
        emitted.append(
            (transitions.get(state + _END) or self._determinise(state, _END))[1]
        )
        return b"".join(emitted)

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._held))

    def _forget(self) -> None:
        self._transitions.clear()
        self._held, self._states = [b""], {b"": 0}

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        """Build one transition and return its target state and emitted token ids."""
        if len(self._last_starts) > _SUFFIX_CACHE_SIZE:
            self._last_starts.clear()
        pending = self._held[state // _SYMBOLS]
        if symbol == _END:
            emit_length = len(pending)
        else:
            pending += bytes([symbol])
            emit_length = self._agreed_length(pending)
        ids = self._ids_of(pending[:emit_length])
        remaining = pending[emit_length:]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            return self._state_of(remaining), ids
        transition = self._transitions[state + symbol] = self._state_of(remaining), ids
        return transition

    def _state_of(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._held) * _SYMBOLS
            self._held.append(pending)
        return self._states[pending]

    def _agreed_length(self, pending: bytes) -> int:
        """Return the last token boundary shared by all candidates, one per possible start of an incomplete token."""
        boundaries = {
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._unfinished
        }
        while len(boundaries) > 1 and 0 not in boundaries:
            boundaries.remove(last_boundary := max(boundaries))
            boundaries.add(self._last_start(pending[:last_boundary]))
        return min(boundaries)

    def _ids_of(self, data: bytes) -> bytes:
        ids = b""
        while data:
            start = self._last_start(data)
            data, ids = data[:start], self._ids[data[start:]] + ids
        return ids

    def _last_start(self, data: bytes) -> int:
        """Return the last token's offset, assuming the input ends after ``data``. Exactly one candidate is valid."""
        if data in self._ranks:
            return 0
        if data not in self._last_starts:
            for start in range(1, len(data)):
                prefix, token = data[:start], data[start:]
                if token in self._ranks and self._stay_apart(
                    prefix[self._last_start(prefix) :], token
                ):
                    self._last_starts[data] = start
                    break
        return self._last_starts[data]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Check that no merge crosses the boundary between two tokens by undoing their merges in reverse order."""
        ranks, merges = self._ranks, self._merges
        left_parent_rank = right_parent_rank = math.inf
        while True:
            crossing_rank = ranks.get(left + right)
            # When two merges have the same rank, the leftmost is applied first.
            if (
                crossing_rank is not None
                and crossing_rank < left_parent_rank
                and crossing_rank <= right_parent_rank
            ):
                return False
            if left in merges and (right not in merges or ranks[left] > ranks[right]):
                left_parent_rank = ranks[left]
                left = merges[left][1]
            elif right in merges:
                right_parent_rank = ranks[right]
                right = merges[right][0]
            else:
                return True
