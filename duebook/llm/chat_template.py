"""Render canonical turns as training text with a loss mask, and parse both back, using Spark SQL functions."""

import codecs
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    length,
    lit,
    replace,
    sequence,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

ESCAPE_CHAR = "&"
OFFSETS_PER_BLOCK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, role, `text_start`, text and `turn_end`.

    These markers and the `reserved` tokens never appear in a rendered role or text: their first character is escaped
    as a numeric character reference such as `&#60;`. `&` itself is also escaped, which makes the escaping reversible.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        prefixes = {token[:1] for token in self.controls}
        if "" in prefixes or any(
            prefixes & set(token[1:]) or re.search(r"[&#;\d]", token)
            for token in self.controls
        ):
            raise ValueError(
                "control strings must not overlap each other or hold a digit or any of &#;"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        for token in (ESCAPE_CHAR, *self.controls):
            text = replace(text, lit(token), lit(_escape_first_char(token)))
        return text

    def unescape(self, text: Column) -> Column:
        for token in (*self.controls, ESCAPE_CHAR):
            text = replace(text, lit(_escape_first_char(token)), lit(token))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into turns (role, text)."""

        def parse_turn(rendered: Column) -> Column:
            role = substr(
                substring_index(rendered, self.text_start, 1),
                lit(len(self.turn_start) + 1),
            )
            text = substring_index(rendered, self.text_start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss span. UTF-32 is fixed-width, so locating a span needs no scan."""

        def extract_span(utf32: Column, span: Column) -> Column:
            content = substring(
                utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return self.unescape(
                decode(concat(lit(codecs.BOM_UTF32_BE), content), "UTF-32")
            )

        encoded = encode(formatted, "UTF-32")
        return _evaluate_once(
            encoded,
            lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
        )


def with_formatted_chat(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add `formatted` (the rendered `turns`) and `loss_spans` (the offsets of the trained role's texts within it).

    Spans have a zero-based `start` and exclusive `end` in code points, and exclude markers. A null role or text is
    treated as empty. Empty `turns` produce an empty string, and null `turns` produce nulls.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
        )
        header = concat(lit(template.turn_start), role, lit(template.text_start))
        rendered = concat(header, text, lit(template.turn_end))
        is_trained = turn["role"].eqNullSafe(template.trained_role)
        return struct(
            rendered.alias("rendered"),
            length(header).alias("head_length"),
            is_trained.alias("trained"),
        )

    def build_loss_span(turn: Column, start: Column) -> Column:
        end = start + length(turn["rendered"]) - len(template.turn_end)
        return when(
            turn["trained"],
            struct((start + turn["head_length"]).alias("start"), end.alias("end")),
        )

    def build_loss_spans(turns: Column) -> Column:
        starts = _evaluate_once(
            transform(turns, lambda turn: length(turn["rendered"])), _prefix_sums
        )
        return array_compact(zip_with(turns, starts, build_loss_span))

    rendered_turns = col("formatted")
    return chats.withColumn("formatted", transform("turns", render_turn)).withColumns(
        {
            "formatted": array_join(rendered_turns["rendered"], ""),
            "loss_spans": build_loss_spans(rendered_turns),
        }
    )


def _prefix_sums(lengths: Column) -> Column:
    """Return exclusive prefix sums followed by the total. Built in blocks because each append copies the array."""

    def scan_block(start: Column) -> Column:
        offset = aggregate(F.slice(lengths, 1, start), lit(0), lambda acc, x: acc + x)
        block = F.slice(lengths, start + 1, OFFSETS_PER_BLOCK - 1)
        return aggregate(
            block,
            array(offset),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    return flatten(
        transform(
            sequence(lit(0), array_size(lengths), lit(OFFSETS_PER_BLOCK)), scan_block
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if `func` references it inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def _escape_first_char(token: str) -> str:
    return f"&#{ord(token[0])};{token[1:]}"
