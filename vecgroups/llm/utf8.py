"""Incremental UTF-8 decoding of chunks that may end mid-character."""

_INITIAL_STATE = (0, 1, 0)
_CONTINUATION_RANGE = (0x80, 0xBF)
# A state holds the number of remaining bytes and the valid range of the next byte. This maps each
# lead byte to its state, following the Unicode Standard's table of well-formed byte sequences.
_LEAD_BYTE_STATES = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, *_CONTINUATION_RANGE)),
    0xE0: (2, 0xA0, 0xBF),
    **dict.fromkeys(range(0xE1, 0xED), (2, *_CONTINUATION_RANGE)),
    0xED: (2, 0x80, 0x9F),
    **dict.fromkeys(range(0xEE, 0xF0), (2, *_CONTINUATION_RANGE)),
    0xF0: (3, 0x90, 0xBF),
    **dict.fromkeys(range(0xF1, 0xF4), (3, *_CONTINUATION_RANGE)),
    0xF4: (3, 0x80, 0x8F),
}
_MAX_PENDING_BYTES = 3


class Utf8Stream:
    """Incremental decoder that emits characters as soon as they are complete, and U+FFFD for invalid bytes."""

    def __init__(self) -> None:
        self._state, self._held = _INITIAL_STATE, b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk, buffering any incomplete trailing character."""
        state, n_pending = self._state, len(self._held)
        # The last three bytes determine the state, regardless of what precedes them.
        for byte in data[-_MAX_PENDING_BYTES:]:
            needed, low, high = state
            if low <= byte <= high:
                state, n_pending = (
                    ((needed - 1, *_CONTINUATION_RANGE), n_pending + 1)
                    if needed > 1
                    else (_INITIAL_STATE, 0)
                )
            else:
                state, n_pending = (
                    (_LEAD_BYTE_STATES[byte], 1)
                    if byte in _LEAD_BYTE_STATES
                    else (_INITIAL_STATE, 0)
                )
        data = self._held + data
        n_complete = len(data) - n_pending
        self._state, self._held = state, data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the decoder, returning U+FFFD if the input ended mid-character, and reset it for a new stream."""
        pending, self._state, self._held = self._held, _INITIAL_STATE, b""
        return pending.decode(errors="replace")
