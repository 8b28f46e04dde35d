"""Detect and redact credentials in texts.

Three patterns are reported without validation: ``assign``, ``access`` and ``hex``. Any other base64
or hex sequence is only a candidate. It is decoded, and reported if the bytes parse as a private key
or a signed token, or are text containing one of those, an assignment or an access key. A sequence may
span several lines, but its first line must be at least as long as the encoding of the shortest such secret.
"""

import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from vecgroups.functions.columns import unique_column_name
from vecgroups.llm.key_formats import (
    from_base64,
    detect_private_key_type,
    detect_token_type,
)
from vecgroups.llm.texts import clean_text_column, with_computed_columns

PATTERN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_LENGTH = 12
PLACEHOLDER = "[REDACTED]"

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

_ENCODED = "encoded_"
_BASE64 = "[A-Za-z0-9+/_-]"
# Length of the shortest assignment, which is also the length of the shortest access key.
_MIN_SECRET_BYTES = len("token=") + MIN_ASSIGNED_LENGTH
_MIN_BASE64 = -(-4 * _MIN_SECRET_BYTES // 3)
# The lines of a key are separated by whitespace, or by escaped newlines inside a quoted string.
_LINE_END = re.compile(r"(?:\s|\\+[rn])+", re.ASCII)
_FIRST_LINE = re.compile(rf"(?:\\[rn]|(?<!{_BASE64}))({_BASE64}{{{_MIN_BASE64},}}=*)")
_NEXT_LINE = re.compile(rf"{_LINE_END.pattern}({_BASE64}+=*)", re.ASCII)
_FIRST_HEX_LINE = re.compile(rf"([0-9A-Fa-f]{{{2 * _MIN_SECRET_BYTES},}})")
_NEXT_HEX_LINE = re.compile(rf"{_LINE_END.pattern}([0-9A-Fa-f]++)\b", re.ASCII)
_TOKEN = re.compile(r"(?<![\w-])(?:eyJ|eyA|ewo)[\w-]+(?:\.[\w-]*){2,4}", re.ASCII)
_JSON_OBJECT = re.compile(r"\{[^{}]*\}")
_ANY_RUN = f"{_BASE64}{{{_MIN_BASE64}}}"
_ANY_CANDIDATE = "|".join(
    [
        _ASSIGN.pattern,
        _ACCESS.pattern,
        _HEX.pattern,
        _ANY_RUN,
        r"(eyJ|eyA|ewo)[\w-]+\.[\w-]*\.",
        '"kty"',
    ]
)


class Span(NamedTuple):
    """The kind and location of a secret. Offsets are zero-based code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in each full text.

    Spans are sorted by start. Ties follow the order of ``PATTERN_KINDS``, with validated kinds last.
    Spans of different kinds may overlap. An assignment's span covers both the name and the value.
    A secret inside encoded text is reported as ``encoded_<kind>`` and spans the whole encoded block.
    A null or empty text has no secrets.
    """

    def scan(texts: pa.Array) -> dict[str, Any]:
        return {
            "secrets": [
                find_secret_spans(text) if text else []
                for text in _prefilter_texts(texts)
            ]
        }

    return with_computed_columns(
        docs,
        clean_text_column(text),
        scan,
        "secrets array<struct<kind: string, start: bigint, end: bigint>>",
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping spans, and update the ``length`` column if given.

    Rows without secrets, including those with a null text, are unchanged.
    """
    temp_col = unique_column_name()

    def redact(texts: pa.Array) -> dict[str, Any]:
        return {
            temp_col: [
                _redact_text(text, placeholder) if text else None
                for text in _prefilter_texts(texts)
            ]
        }

    redacted_df = with_computed_columns(
        docs, clean_text_column(text), redact, f"{temp_col} string"
    )
    if length:
        redacted_df = redacted_df.withColumn(
            length, coalesce(F.length(temp_col), length)
        )
    return redacted_df.withColumn(text, coalesce(temp_col, text)).drop(temp_col)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[f] for f in Span._fields))),
        ",",
    )


def find_secret_spans(text: str) -> list[Span]:
    """Return the spans of all secrets in one text, ordered as in :func:`find_secrets`."""
    spans = [
        Span("assign", *m.span())
        for m in _ASSIGN.finditer(text)
        if len(m[2]) >= MIN_ASSIGNED_LENGTH
    ]
    spans += [Span("access", *match.span()) for match in _ACCESS.finditer(text)]
    spans += [Span("hex", *match.span()) for match in _HEX.finditer(text)]
    return sorted([*spans, *_find_validated_spans(text)], key=lambda span: span.start)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts in which a linear-time regex scan finds a candidate, and ``None`` for the others."""
    candidate_mask = pc.match_substring_regex(texts, _ANY_CANDIDATE).to_numpy(False)
    return [
        texts[i].as_py() if has_candidate else None
        for i, has_candidate in enumerate(candidate_mask)
    ]


def _find_validated_spans(text: str) -> Iterator[Span]:
    # Mask the dashes of PEM headers and footers: they may be adjacent to the key and are valid in URL-safe base64.
    yield from _scan_encoded_blocks(
        text.replace("-----", "#####"), _FIRST_LINE, _NEXT_LINE, from_base64
    )
    yield from _scan_encoded_blocks(text, _FIRST_HEX_LINE, _NEXT_HEX_LINE, _decode_hex)
    for match in _TOKEN.finditer(text):
        parts = match[0].split(".")
        for token_parts in (parts, parts[:3]):
            if kind := detect_token_type(token_parts):
                yield Span(
                    kind, match.start(), match.start() + len(".".join(token_parts))
                )
                break
    for match in _JSON_OBJECT.finditer(text):
        if '"kty"' in match[0] and (kind := detect_private_key_type(match[0].encode())):
            yield Span(kind, *match.span())


def _scan_encoded_blocks(
    text: str,
    first_line_pattern: re.Pattern,
    next_line_pattern: re.Pattern,
    decode: Callable[[str], bytes],
) -> Iterator[Span]:
    """Yield the spans of secrets in encoded blocks of equal-width lines.

    A shorter trailing line may be the end of the block, or belong to the next word or block.
    """
    position = 0
    while first_line := first_line_pattern.search(text, position):
        lines, width = [first_line], len(first_line[1])
        while len(lines[-1][1].rstrip("=")) == width:
            next_line = next_line_pattern.match(text, lines[-1].end())
            if not next_line or len(next_line[1]) > width:
                break
            lines.append(next_line)
        position = lines[-1].end()
        valid_spans = filter(
            None,
            (
                _validate_encoded_block(lines, decode),
                _validate_encoded_block(lines[:-1], decode),
            ),
        )
        if block_span := min(
            valid_spans, key=lambda span: span.kind.startswith(_ENCODED), default=None
        ):
            position = block_span.end
            yield block_span
        elif len(lines) > 1:
            full_width_lines = [line for line in lines if len(line[1]) == width]
            position = full_width_lines[-1].end()
            yield from filter(
                None,
                (_validate_encoded_block([line], decode) for line in full_width_lines),
            )


def _validate_encoded_block(
    lines: list[re.Match], decode: Callable[[str], bytes]
) -> Span | None:
    kind = _classify_decoded_secret(decode("".join(line[1] for line in lines)))
    return Span(kind, lines[0].start(1), lines[-1].end()) if kind else None


def _decode_hex(digits: str) -> bytes:
    return b"" if len(digits) % 2 else bytes.fromhex(digits)


def _classify_decoded_secret(data: bytes) -> str | None:
    if kind := detect_private_key_type(data):
        return kind
    try:
        inner_span = (
            next(
                (
                    span
                    for span in find_secret_spans(data.decode())
                    if span.kind != "hex"
                ),
                None,
            )
            if data
            else None
        )
    except UnicodeDecodeError:
        return None
    return _ENCODED + inner_span.kind.removeprefix(_ENCODED) if inner_span else None


def _redact_text(text: str, placeholder: str) -> str | None:
    """Return the text with its secrets replaced by ``placeholder``, or ``None`` if it has no secrets."""
    clean_parts, redacted_end = [], -1
    for span in find_secret_spans(text):
        if span.start > redacted_end:
            clean_parts.append(text[max(redacted_end, 0) : span.start])
        redacted_end = max(redacted_end, span.end)
    return (
        placeholder.join([*clean_parts, text[redacted_end:]]) if clean_parts else None
    )
