"""Format canonical turns as training text with a loss mask, using only built-in Spark functions.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Every
``<|`` in a role or text is split by an escape character, so message content cannot inject control tokens.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    floor,
    isnull,
    length,
    lit,
    posexplode,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

from vecgroups.llm.chat_layouts import LAYOUTS, Layout, with_canonical_turns
from vecgroups.operators.skew import lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ESCAPE = "\N{SYMBOL FOR ESCAPE}"
TRAINED_ROLES = ("assistant",)
RECORDS_PER_PART = 256

# Replacements are applied in this order when escaping, and in reverse order when unescaping.
_TEXT_ESCAPES = ((ESCAPE, f"{ESCAPE}0"), ("<|", f"<{ESCAPE}|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", f"{ESCAPE}n"))


def format_chats(
    df: DataFrame,
    record: Column,
    conversation_col: str = "conv_id",
    order: str | None = "turn",
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Format each conversation's records, in any mix of layouts, sorted by the numeric ``order`` column.

    Returns the conversation id, ``part``, ``is_whole`` (true if it is the only part), the ``formatted`` text
    and ``loss_mask``. The mask holds the ``start`` and exclusive ``end`` of each text from a trained role,
    as zero-based code point offsets. Each range of ``records_per_part`` values of ``order`` forms one part,
    so no task has to collect a very long conversation. Concatenating the parts in ascending order gives
    the full conversation. Without ``order``, each conversation is a single part.

    A null role or text is treated as empty. Records with a null order come last, in the null part. Ties
    are broken by position within the record, then role, then text. Duplicate rows produce duplicate turns.
    Null ids are grouped into one conversation. Records that match no layout produce no turns; use
    :func:`with_canonical_turns` to find them. Other columns are ignored, and empty input returns no rows.
    """
    position = col(order) if order else lit(0)
    records = df.select(
        struct(col(conversation_col).alias("value")).alias("id"),
        floor(position / records_per_part).alias("part"),
        position.alias("place"),
        record.alias("record"),
    )
    multipart = (
        records.groupBy("id")
        .agg(expr("min(struct(part)) = max(struct(part)) AS is_whole"))
        .filter("NOT is_whole")
    )
    records = lookup_join(records, multipart, ["id"], "left").fillna({"is_whole": True})
    part_keys = ["id", "part", "is_whole"]
    exploded_turns = posexplode(coalesce("turns", array())).alias("index", "turn")
    turns = with_canonical_turns(records, col("record"), layouts).select(
        *part_keys, "place", exploded_turns
    )
    turns = turns.select(
        *(*part_keys, "place", "index"),
        col("turn.role").isin(*trained_roles).alias("is_trained"),
        _escape(col("turn.role"), _ROLE_ESCAPES).alias("role"),
        _escape(col("turn.text"), _TEXT_ESCAPES).alias("text"),
    )

    window = Window.partitionBy(part_keys).orderBy("place", "index", "role", "text")
    n_chars = length("role") + length("text") + len(f"{TURN_START}\n{TURN_END}")
    text_end = F.sum(n_chars).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - len(TURN_END)
    sorted_turns = sort_array(
        collect_list(struct("end", "is_trained", "role", "text"))
    ).alias("turns")
    parts = turns.withColumn("end", text_end).groupBy(part_keys).agg(sorted_turns)

    def format_turn(turn: Column) -> Column:
        return concat(lit(TURN_START), turn.role, lit("\n"), turn.text, lit(TURN_END))

    def get_text_span(turn: Column) -> Column:
        return struct(
            (turn.end - length(turn.text)).alias("start"), turn.end.alias("end")
        )

    return parts.select(
        col("id.value").alias(conversation_col),
        "part",
        "is_whole",
        array_join(transform("turns", format_turn), "").alias("formatted"),
        transform(F.filter("turns", lambda turn: turn.is_trained), get_text_span).alias(
            "loss_mask"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with its unescaped ``role`` and ``text``."""

    def parse_turn(segment: Column) -> Column:
        header, text = (split(segment, "\n", 2)[i] for i in range(2))
        role = _unescape(substr(header, lit(len(TURN_START) + 1)), _ROLE_ESCAPES)
        return struct(role.alias("role"), _unescape(text, _TEXT_ESCAPES).alias("text"))

    return transform(
        F.filter(split(formatted, re.escape(TURN_END)), lambda segment: segment != ""),
        parse_turn,
    )


def extract_loss_mask_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            substr(formatted, span.start + 1, span.end - span.start), _TEXT_ESCAPES
        )

    return array_join(transform(loss_mask, extract_span), "")


def digest_conversations(
    parts: DataFrame, conversation_col: str = "conv_id"
) -> DataFrame:
    """Checksum each conversation using only :func:`format_chats` output, for validation against the source.

    Returns the conversation id, ``n_turns``, ``turns_sha256`` (over each turn's role and text, both
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the text covered by the loss mask), and
    ``formatted_chars``. SHA-256 digests of separate parts cannot be merged, so this check has to collect
    all parts of a long conversation into one row.
    """
    turns = parse_turns(col("formatted"))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = struct(
        isnull("part"),
        "part",
        lines.alias("lines"),
        extract_loss_mask_text(col("formatted"), col("loss_mask")).alias("trained"),
    )
    columns = [
        conversation_col,
        parsed.alias("parsed"),
        length("formatted").alias("formatted_chars"),
    ]
    single_part, multipart = (
        parts.filter(col("is_whole") == flag).select(columns) for flag in (True, False)
    )
    merged = multipart.groupBy(conversation_col).agg(
        sort_array(collect_list("parsed")), F.sum("formatted_chars")
    )
    conversations = single_part.select(
        conversation_col, array("parsed").alias("parts"), "formatted_chars"
    ).union(merged)
    lines = flatten("parts.lines")
    loss_text = array_join("parts.trained", "")
    return conversations.select(
        conversation_col,
        size(lines).cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), escapes, text)


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(escaped, plain) for plain, escaped in reversed(escapes)])
