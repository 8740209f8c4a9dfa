"""Normalize JSON chat records with different layouts into canonical turns, using only Spark SQL functions.

A record's *fingerprint* is a hash of its populated nested field paths. The fingerprint selects a `ChatLayout`, which
only declares the role and text paths. In a path, `.` accesses an object field and `[]` iterates over an array.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_entries,
    sha2,
    size,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from duebook.llm.frames import unique_column_name

# Aliases that public chat datasets use for the user and assistant roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FieldTurnSpec:
    """A single turn with a fixed role, joining the texts at the `required` and `optional` paths with a blank line.

    A turn with no required paths is omitted when none of its texts is present.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        texts = array_compact(
            array(
                *(_extract_text(record, path) for path in self.required + self.optional)
            )
        )
        turn = _make_turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return when(size(texts) > 0, array(turn)).otherwise(array().cast(TURNS_SCHEMA))


@dataclass(frozen=True)
class MessageArraySpec:
    """One turn per element of the array at `path`, built from its `role` and the first non-null path in `texts`."""

    path: str
    role: str
    texts: tuple[str, ...]
    rename_roles: bool = False

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f"{self.path}[].{field}" for field in (self.role, *self.texts))

    @property
    def optional(self) -> tuple[str, ...]:
        return ()

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _extract_text(message, self.role)
            if self.rename_roles:
                role = coalesce(_lookup(ROLE_ALIASES, role), role)
            return _make_turn(
                role, coalesce(*(_extract_text(message, path) for path in self.texts))
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_message
        )


@dataclass(frozen=True)
class ChatLayout:
    """A chat record schema whose turns are concatenated from `parts`, in order.

    A matching record may also contain the `ignored` paths, even though other layouts extract turns from them.
    """

    name: str
    parts: tuple[FieldTurnSpec | MessageArraySpec, ...]
    ignored: tuple[str, ...] = ()

    @property
    def required(self) -> set[str]:
        return {path for part in self.parts for path in part.required}

    @property
    def optional(self) -> set[str]:
        return {path for part in self.parts for path in part.optional}.union(
            self.ignored
        )

    def fingerprints(self) -> Iterator[str]:
        for count in range(len(self.optional) + 1):
            for present_paths in combinations(self.optional, count):
                yield hashlib.sha256(
                    "\n".join(sorted(self.required.union(present_paths))).encode()
                ).hexdigest()


SYSTEM_TURN = FieldTurnSpec("system", optional=("system",))
# Records with a message array often duplicate the first prompt in a separate field.
REDUNDANT_PROMPT_PATHS = ("prompt",)
LAYOUTS = (
    ChatLayout(
        "messages",
        (SYSTEM_TURN, MessageArraySpec("messages", "role", ("content",))),
        REDUNDANT_PROMPT_PATHS,
    ),
    ChatLayout(
        "content_blocks",
        (SYSTEM_TURN, MessageArraySpec("messages", "role", ("content[].text",))),
        REDUNDANT_PROMPT_PATHS,
    ),
    ChatLayout(
        "mixed_content",
        (
            SYSTEM_TURN,
            MessageArraySpec("messages", "role", ("content[].text", "content")),
        ),
        REDUNDANT_PROMPT_PATHS,
    ),
    ChatLayout(
        "authored_messages",
        (MessageArraySpec("thread.messages", "author.role", ("content.parts[]",)),),
    ),
    ChatLayout(
        "from_value",
        (
            SYSTEM_TURN,
            MessageArraySpec("conversations", "from", ("value",), rename_roles=True),
        ),
        REDUNDANT_PROMPT_PATHS,
    ),
    ChatLayout(
        "instruction",
        (
            SYSTEM_TURN,
            FieldTurnSpec("user", ("instruction",), ("input",)),
            FieldTurnSpec("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "prompt_completion",
        (
            SYSTEM_TURN,
            FieldTurnSpec("user", ("prompt",)),
            FieldTurnSpec("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "question_answer",
        (
            SYSTEM_TURN,
            FieldTurnSpec("user", ("question",)),
            FieldTurnSpec("assistant", ("answer",)),
        ),
    ),
)


def with_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in `column` and add `fingerprint`, the matching `layout` name, and `turns` (role, text).

    Paths that no layout declares, such as metadata, are excluded from the fingerprint. A null role or text in a message
    becomes empty. Records that are null, invalid JSON, too large for a Spark variant or match no layout are kept, with
    null `layout` and `turns`. Rows are processed independently, so duplicates are preserved and there is no shuffle.
    """
    layout_names = {
        fingerprint: layout.name
        for layout in reversed(layouts)
        for fingerprint in layout.fingerprints()
    }
    known_paths = sorted(
        {path for layout in layouts for path in layout.required | layout.optional}
    )
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    parsed_col = unique_column_name(records, "parsed")
    present_paths = array_intersect(
        lit(known_paths), _extract_field_paths(col(parsed_col), max_depth)
    )
    turns = (
        when(
            col("layout") == layout.name,
            concat(*(part.turns(col(parsed_col)) for part in layout.parts)),
        )
        for layout in layouts
    )
    return (
        records.withColumn(parsed_col, try_parse_json(column))
        .withColumn(
            "fingerprint", sha2(array_join(array_sort(present_paths), "\n"), 256)
        )
        .withColumn("layout", _lookup(layout_names, col("fingerprint")))
        .withColumn("turns", coalesce(*turns))
        .drop(parsed_col)
    )


def _extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return the paths of all scalar values in a variant, up to `max_depth` levels deep."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(value.try_cast("map<string, variant>"))
        items = value.try_cast("array<variant>")
        return coalesce(
            transform(
                fields,
                lambda field: make_node(
                    concat_ws(".", path, field["key"]), field["value"]
                ),
            ),
            transform(
                items, lambda item: make_node(concat_ws("", path, lit("[]")), item)
            ),
            array(parent),
        )

    nodes = array(make_node(lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = flatten(transform(nodes, expand_node))
    return nodes["path"]


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at `path`, concatenating the element texts if the path traverses an array."""
    head, array_marker, rest = path.partition("[]")
    json_path = f"$.{head}" if head else "$"
    if not array_marker:
        return try_variant_get(value, json_path, "string")
    items = try_variant_get(value, json_path, "array<variant>")
    return array_join(
        transform(items, lambda item: _extract_text(item, rest.removeprefix("."))), ""
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), key
    )
