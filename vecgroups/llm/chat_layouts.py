"""Normalize chat records with different layouts into canonical turns, using only built-in Spark functions.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. The fingerprint
selects a declared layout, which maps the record's fields to turns. One DataFrame may mix all layouts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_entries,
    map_keys,
    nullif,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from vecgroups.functions.columns import unique_column_name

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TurnMapping:
    """Maps fields to a single turn with a fixed role, joining the non-empty values with blank lines."""

    role: str
    paths: Sequence[str]
    skip_if_empty: bool = False

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *(nullif(_get_text_field(record, path), lit("")) for path in self.paths),
        )
        turns = array(struct(lit(self.role).alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn.text != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class MessagesMapping:
    """Maps each object in the ``within`` array to a turn, or the record itself if ``within`` is unset.

    ``roles`` maps source role names to canonical ones.
    """

    role_path: str
    text_path: str
    within: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_text_field(message, self.role_path)
            if self.roles:
                role = coalesce(
                    create_map(*map(lit, chain(*self.roles.items())))[role], role
                )
            return struct(
                role.alias("role"),
                _get_text_field(message, self.text_path).alias("text"),
            )

        messages = (
            try_variant_get(record, f"$.{self.within}", "array<variant>")
            if self.within
            else array(record)
        )
        return transform(messages, to_turn)


@dataclass(frozen=True)
class Layout:
    """A chat record layout: its ``required`` and ``optional`` field paths, and their ``mapping`` to turns."""

    name: str
    required: Sequence[str]
    optional: Sequence[str]
    mapping: Sequence[TurnMapping | MessagesMapping]


_SYSTEM_TURN = TurnMapping("system", ["system"], skip_if_empty=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def make_single_turn_layout(
    name: str, prompt_fields: Sequence[str], response_field: str
) -> Layout:
    """Build a layout for one prompt and its response. Only the first of the ``prompt_fields`` is required."""
    mapping = [
        _SYSTEM_TURN,
        TurnMapping("user", prompt_fields),
        TurnMapping("assistant", [response_field]),
    ]
    return Layout(
        name,
        [prompt_fields[0], response_field],
        ["system", *prompt_fields[1:]],
        mapping,
    )


def make_multi_turn_layout(
    name: str, array_path: str, role_path: str, text_path: str
) -> Layout:
    """Build a layout for a message array. A top-level ``prompt`` duplicates the first message and is ignored."""
    mapping = [
        _SYSTEM_TURN,
        MessagesMapping(role_path, text_path, array_path, _ROLE_ALIASES),
    ]
    return Layout(
        name,
        [f"{array_path}[].{role_path}", f"{array_path}[].{text_path}"],
        ["system", "prompt"],
        mapping,
    )


LAYOUTS = (
    Layout("turn", ["role", "text"], [], [MessagesMapping("role", "text")]),
    Layout(
        "message",
        ["role", "content"],
        [],
        [MessagesMapping("role", "content", roles=_ROLE_ALIASES)],
    ),
    make_single_turn_layout("prompt_completion", ["prompt"], "completion"),
    make_single_turn_layout("prompt_response", ["prompt"], "response"),
    make_single_turn_layout("question_answer", ["question", "context"], "answer"),
    make_single_turn_layout("instruction_output", ["instruction", "input"], "output"),
    make_single_turn_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    make_multi_turn_layout("messages", "messages", "role", "content"),
    make_multi_turn_layout(
        "authored_messages", "messages", "author.role", "content.text"
    ),
    make_multi_turn_layout("conversations", "conversations", "from", "value"),
)


def with_canonical_turns(
    df: DataFrame, record: Column, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each record's ``fingerprint``, ``layout`` name and ``turns`` (structs of ``role`` and ``text``).

    ``record`` may be a JSON string, a struct or a variant. Paths not declared by any layout, such as
    ids and other metadata, are excluded from the fingerprint. A null field counts as present and is
    treated as empty. ``layout`` and ``turns`` are null if the record is null, is invalid JSON or matches
    no layout. Raises ``ValueError`` if two layouts accept the same set of paths.
    """
    shapes = _shapes(layouts)
    known_paths = sorted(set(chain(*shapes)))
    variant_converters = {"string": try_parse_json, "variant": lambda col: col}
    record_type = df.select(record).schema[0].dataType.typeName()
    variant_col = unique_column_name()
    df = df.withColumn(
        variant_col, variant_converters.get(record_type, to_variant_object)(record)
    )

    paths = field_paths(
        F.col(variant_col), depth=max(path.count(".") for path in known_paths) + 1
    )
    df = df.withColumn(
        "fingerprint", _fingerprint(array_intersect(lit(known_paths), paths))
    )
    registry = create_map(
        *chain(
            *(
                (_fingerprint(lit(list(shape))), lit(name))
                for shape, name in shapes.items()
            )
        )
    )
    df = df.withColumn("layout", registry[F.col("fingerprint")])

    def extract_turns_if_matched(layout: Layout) -> Column:
        turns = concat(
            *(mapping.turns(F.col(variant_col)) for mapping in layout.mapping)
        )
        return when(F.col("layout") == layout.name, turns.cast(TURNS_SCHEMA))

    return df.withColumn(
        "turns", coalesce(*map(extract_turns_if_matched, layouts))
    ).drop(variant_col)


def field_paths(value: Column, depth: int) -> Column:
    """Return the leaf field paths of a variant object, descending at most ``depth`` object levels."""

    def get_entry_paths(entry: Column) -> Column:
        items = coalesce(try_variant_get(entry.value, "$", "array<variant>"), array())
        item_paths = array_distinct(
            flatten(transform(items, lambda item: field_paths(item, depth - 1)))
        )
        nested_paths = concat(
            transform(
                field_paths(entry.value, depth - 1),
                lambda path: concat(entry.key, lit("."), path),
            ),
            transform(item_paths, lambda path: concat(entry.key, lit("[]."), path)),
        )
        return F.filter(
            array(nested_paths, array(entry.key)), lambda paths: size(paths) > 0
        )[0]

    fields = try_variant_get(value, "$", "map<string, variant>")
    paths = (
        flatten(transform(map_entries(fields), get_entry_paths))
        if depth > 1
        else map_keys(fields)
    )
    return coalesce(paths, array())


def _shapes(layouts: Sequence[Layout]) -> dict[tuple[str, ...], str]:
    """Map every accepted combination of field paths, as a sorted tuple, to its layout's name."""
    shapes = {}
    for layout in layouts:
        for optional_paths in chain(
            *(combinations(layout.optional, n) for n in range(len(layout.optional) + 1))
        ):
            paths = tuple(sorted({*layout.required, *optional_paths}))
            if shapes.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"the layouts {shapes[paths]} and {layout.name} both accept {paths}"
                )
    return shapes


def _fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(sort_array(paths), "\n"))


def _get_text_field(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, f"$.{path}", "string"), lit(""))
