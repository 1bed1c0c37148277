"""Normalize chat records in various JSON layouts to canonical turns. DataFrame operations only.

A record's nested field paths are hashed into a schema fingerprint, which selects a declared ``Layout``. Only paths
used by some layout are hashed, so ids, scores and other extra fields don't affect matching.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    isnull,
    lit,
    map_entries,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tickstrata.llm.text import let


@dataclass(frozen=True)
class FieldTurn:
    """Builds one turn with a fixed role by joining the non-empty ``fields`` with a blank line.

    Nested fields use dot notation. No turn is produced if all the fields are missing or null.
    """

    role: str
    fields: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        def build_optional_turn(texts: Column) -> Column:
            turn = _make_turn(
                lit(self.role), array_join(array_remove(texts, ""), "\n\n")
            )
            return F.slice(array(turn), 1, size(texts))

        return let(
            array_compact(
                array(*(_get_variant_field(record, name) for name in self.fields))
            ),
            build_optional_turn,
        )


@dataclass(frozen=True)
class ListedTurns:
    """Builds one turn per object in an array. Text is a string or an array of parts with ``text`` fields to join."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            parts = transform(
                _get_variant_field(message, self.text, "array<variant>"),
                lambda part: _get_variant_field(part, "text"),
            )
            text = coalesce(
                array_join(parts, ""), _get_variant_field(message, self.text)
            )
            return _make_turn(coalesce(_look_up(self.role_names, role), role), text)

        return transform(
            _get_variant_field(record, self.path, "array<variant>"), parse_message
        )


@dataclass(frozen=True)
class Layout:
    """Maps a record schema to turns.

    A record matches if it has all ``required`` paths, any ``optional`` ones, and no extra paths from other layouts.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    sources: tuple[FieldTurn | ListedTurns, ...]

    def fingerprints(self) -> Iterator[str]:
        for count in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, count):
                yield hashlib.sha256(
                    "\n".join(sorted(self.required + optional_paths)).encode()
                ).hexdigest()


_SYSTEM_TURN = FieldTurn("system", ("system",))

# Layouts commonly used by public instruction and chat datasets.
LAYOUTS = (
    Layout(
        "prompt",
        required=("prompt", "completion"),
        optional=("system",),
        sources=(
            _SYSTEM_TURN,
            FieldTurn("user", ("prompt",)),
            FieldTurn("assistant", ("completion",)),
        ),
    ),
    Layout(
        "instruction",
        required=("instruction", "output"),
        optional=("system", "input"),
        sources=(
            _SYSTEM_TURN,
            FieldTurn("user", ("instruction", "input")),
            FieldTurn("assistant", ("output",)),
        ),
    ),
    Layout(
        "question",
        required=("question.text", "answer.text"),
        optional=("question.title",),
        sources=(
            FieldTurn("user", ("question.title", "question.text")),
            FieldTurn("assistant", ("answer.text",)),
        ),
    ),
    Layout(
        "messages",
        required=("messages[].role",),
        optional=("system", "messages[].content", "messages[].content[].text"),
        sources=(_SYSTEM_TURN, ListedTurns("messages", role="role", text="content")),
    ),
    Layout(
        "conversations",
        required=("conversations[].from", "conversations[].value"),
        optional=("system",),
        sources=(
            _SYSTEM_TURN,
            ListedTurns(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
)


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse a JSON string column and add ``schema_fingerprint``, ``layout`` and ``turns`` (an array of ``role, text``).

    ``layout`` and ``turns`` are null if the record is null, is invalid JSON, matches no layout or mixes two layouts.
    Records over Spark's variant size limit count as invalid. Null roles and texts in a list of turns become empty
    strings. All rows are preserved, including duplicates, and empty input gives empty output. Existing columns are
    kept unless they share a name with an output column. Raises ValueError if two layouts could match the same record.
    """
    layout_entries = [
        (fingerprint, layout.name)
        for layout in layouts
        for fingerprint in layout.fingerprints()
    ]
    if len(dict(layout_entries)) < len(layout_entries):
        raise ValueError("two layouts accept the same fields")
    known_paths = sorted(
        {path for layout in layouts for path in layout.required + layout.optional}
    )
    depth = 1 + max(path.count(".") for path in known_paths)

    record = col("record")
    present_paths = array_intersect(lit(known_paths), field_paths(record, depth))
    layout_cases = (
        when(
            col("layout") == layout.name,
            concat(*(source.turns(record) for source in layout.sources)),
        )
        for layout in layouts
    )
    added_cols = ["schema_fingerprint", "layout", "turns"]
    return (
        records.select(struct("*").alias("row"), try_parse_json(column).alias("record"))
        .withColumn("schema_fingerprint", sha2(array_join(present_paths, "\n"), 256))
        .withColumn("layout", _look_up(dict(layout_entries), col("schema_fingerprint")))
        .withColumn("turns", coalesce(*layout_cases))
        .select(
            *(
                col("row")[name].alias(name)
                for name in records.drop(*added_cols).columns
            ),
            *added_cols,
        )
    )


def field_paths(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return a variant's distinct field paths, such as ``messages[].role``, up to ``depth`` levels of nested objects.

    Returns null if the value is not an object.
    """

    def get_entry_paths(entry: Column) -> Column:
        path = entry["key"] if prefix is None else concat(prefix, entry["key"])
        if depth == 1:
            return array(path)

        def get_nested_paths(item: Column, item_path: Column) -> Column:
            return coalesce(
                field_paths(item, depth - 1, concat(item_path, lit("."))),
                array(item_path),
            )

        items = try_variant_get(entry["value"], "$", "array<variant>")
        array_paths = flatten(
            transform(
                items, lambda item: get_nested_paths(item, concat(path, lit("[]")))
            )
        )
        return coalesce(array_paths, get_nested_paths(entry["value"], path))

    entries = map_entries(try_variant_get(value, "$", "map<string,variant>"))
    return array_distinct(flatten(transform(entries, get_entry_paths)))


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate one row per turn (``conv_id, turn, role, text``) into one row per conversation (``conv_id, turns``).

    Turns are sorted by ``turn`` (nulls last), then by role and text. Null roles and texts become empty strings,
    duplicate rows become duplicate turns, and rows with a null conv_id are dropped. A conversation is one training
    example, so it must fit in a single row.
    """
    turn = _make_turn(col("role"), col("text")).alias("said")
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", turn)))
    return (
        turns_df.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(sorted_turns["said"].alias("turns"))
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*map(lit, chain(*mapping.items()))).cast("map<string,string>"), key
    )
