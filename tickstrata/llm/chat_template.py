"""Render canonical turns as training text with a loss mask, and parse them back. DataFrame operations only."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, the role, ``separator``, the text, ``closing`` and a newline.

    A marker inside a role or text is escaped by inserting a backslash after its first character. A marker that
    already has backslashes there gets one more, which makes escaping reversible and leaves all other text
    unchanged. The markers must therefore share a first character that occurs nowhere else in them.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self):
        markers = (self.opening, self.separator, self.closing)
        first_char = self.opening[:1]
        is_escapable = all(
            m.rfind(first_char) == 0 and len(m) > 1 and not {"\\", "\n"} & set(m)
            for m in markers
        )
        if not is_escapable or any(
            marker.startswith(other) for marker, other in permutations(markers, 2)
        ):
            raise ValueError(f"{markers} cannot be escaped reversibly")

    def format(
        self, chats: DataFrame, trained_roles: Sequence[str] = ("assistant",)
    ) -> DataFrame:
        """Render ``turns`` into ``formatted`` and ``loss_spans``, replacing any existing columns with those names.

        Each turn in ``trained_roles`` gets a ``start, length`` span (zero-based, in code points) over its text, even
        if the text is empty. Null roles and texts become empty strings. An empty ``turns`` array gives an empty
        string, and a null one gives nulls.
        """

        def build_segment(turn: Column) -> Column:
            role, text = (
                self.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
            )
            header = concat(lit(self.opening), role, lit(self.separator))
            is_trained = turn["role"].isin(list(trained_roles))
            return struct(
                header.alias("head"), text.alias("text"), is_trained.alias("is_trained")
            )

        def accumulate_spans(acc: Column, segment: Column) -> Column:
            start = acc["end"] + F.length(segment["head"])
            length = F.length(segment["text"])
            extended_spans = concat(
                acc["spans"],
                array(struct(start.alias("start"), length.alias("length"))),
            )
            spans = when(segment["is_trained"], extended_spans).otherwise(acc["spans"])
            return struct(
                (start + length + len(self._tail)).alias("end"), spans.alias("spans")
            )

        base_df = chats.drop("formatted", "loss_spans")
        segments_df = base_df.select(
            struct("*").alias("row"), transform("turns", build_segment).alias("pieces")
        )
        rendered = transform(
            "pieces",
            lambda segment: concat(segment["head"], segment["text"], lit(self._tail)),
        )
        initial_acc = struct(lit(0), array()).cast(
            "struct<end:int,spans:array<struct<start:int,length:int>>>"
        )
        spans = aggregate("pieces", initial_acc, accumulate_spans)["spans"]
        return segments_df.select(
            "row.*",
            array_join(rendered, "").alias("formatted"),
            spans.alias("loss_spans"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = substr(
                substring_index(rendered_turn, self.separator, 1),
                lit(len(self.opening) + 1),
            )
            text = substring_index(rendered_turn, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self._tail)), ""), parse_turn
        )

    def loss_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text covered by each span of the loss mask."""
        return transform(
            spans,
            lambda span: self.unescape(
                substr(formatted, span["start"] + 1, span["length"])
            ),
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(
            text,
            f"({re.escape(self.opening[0])}){self._before_rest_of_marker}",
            r"$1\\",
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(
            text,
            rf"({re.escape(self.opening[0])})\\{self._before_rest_of_marker}",
            "$1",
        )

    @property
    def _before_rest_of_marker(self) -> str:
        suffixes = "|".join(
            re.escape(marker[1:])
            for marker in (self.opening, self.separator, self.closing)
        )
        return rf"(?=\\*+(?:{suffixes}))"

    @property
    def _tail(self) -> str:
        return f"{self.closing}\n"
