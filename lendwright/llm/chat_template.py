"""Render turns as one training text with a loss mask, and parse that text back into turns.

Control strings inside roles and texts are escaped, so user content cannot open or close a turn.
Escaping is reversible: a backslash becomes `\\0`, and each control string becomes a backslash
followed by a unique digit.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from lendwright.llm.frames import with_struct_fields
from lendwright.session import ship_package

ESCAPE = "\\"
SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `opening`, role, `separator`, text, `closing` and a newline."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = {self.opening, self.separator, self.closing}
        if len(markers) < 3 or not all(
            re.fullmatch(r"[^\\0-9]+", marker) for marker in markers
        ):
            raise ValueError(
                "the three markers must differ and hold no backslash or digit"
            )
        for marker in (self.separator, self.closing):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so it cannot end a text reliably"
                )

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return F.concat(
                self._header(turn), self._escape(turn["text"]), F.lit(self._ending)
            )

        return F.array_join(F.transform(turns, render_turn), "")

    def parse(self, formatted: Column) -> Column:
        """Parse the output of `render` back into turns."""

        def parse_turn(segment: Column) -> Column:
            body = F.substr(segment, F.lit(len(self.opening) + 1))
            fields = F.split(body, rf"\Q{self.separator}\E", 2)
            role, text = (self._unescape(fields[i]) for i in (0, 1))
            return F.struct(role.alias("role"), text.alias("text"))

        segments = F.split(formatted, rf"\Q{self._ending}\E")
        return F.transform(
            F.filter(segments, lambda segment: segment != ""), parse_turn
        )

    def loss_spans(self, turns: Column, roles: Collection[str]) -> Column:
        """Return the text spans of `roles` in the `render` output, as 0-based code point offsets."""

        def measure_turn(turn: Column) -> Column:
            return F.struct(
                F.length(self._header(turn)).alias("header"),
                F.length(self._escape(turn["text"])).alias("text"),
                F.lit(len(self._ending)).alias("ending"),
                F.coalesce(turn["role"], F.lit("")).isin(*roles).alias("is_learned"),
            )

        ship_package(SparkSession.active())
        spans = F.arrow_udf(_compute_loss_spans, SPANS_TYPE)(
            F.transform(turns, measure_turn)
        )
        return F.when(turns.isNotNull(), spans)

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by `spans`, unescaped and concatenated without a separator."""
        ship_package(SparkSession.active())
        return self._unescape(
            F.arrow_udf(_extract_span_text, "string")(formatted, spans)
        )

    @property
    def _ending(self) -> str:
        return f"{self.closing}\n"

    @property
    def _codes(self) -> list[tuple[str, str]]:
        control_strings = (ESCAPE, self.closing, self.opening, self.separator)
        return [(control, f"{ESCAPE}{i}") for i, control in enumerate(control_strings)]

    def _header(self, turn: Column) -> Column:
        role = self._escape(turn["role"], separator_too=True)
        return F.concat(F.lit(self.opening), role, F.lit(self.separator))

    def _escape(self, text: Column, separator_too: bool = False) -> Column:
        text = F.coalesce(text, F.lit(""))
        for control, code in self._codes if separator_too else self._codes[:-1]:
            text = F.replace(text, F.lit(control), F.lit(code))
        return text

    def _unescape(self, text: Column) -> Column:
        for control, code in reversed(self._codes):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Add `formatted`, the rendered `turns`, and `loss_spans`, the spans of it to train on.

    Each span is end-exclusive and covers the escaped text of one `loss_roles` turn, excluding
    markers. Null roles and texts become empty strings. Empty `turns` give an empty string and no
    spans, and null `turns` give nulls. All rows are preserved, including duplicates.
    """
    formatted = template.render(F.col("turns")).alias("formatted")
    spans = template.loss_spans(F.col("turns"), loss_roles).alias("loss_spans")
    return with_struct_fields(chats, F.struct(formatted, spans))


def add_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add counts and SHA-256 digests computed only from `formatted` and `loss_spans`.

    Comparing them with those of the source verifies that formatting was lossless. `turns_sha256`
    covers each turn's role and text, each followed by a newline. `loss_sha256` covers the text
    within the loss spans.
    """
    n_turns, turns_bytes, loss_chars, loss_bytes, formatted_chars = (
        digest_input_columns(template)
    )
    digests = F.struct(
        n_turns,
        F.sha2(turns_bytes, 256).alias("turns_sha256"),
        loss_chars,
        F.sha2(loss_bytes, 256).alias("loss_sha256"),
        formatted_chars,
    )
    return with_struct_fields(chats, digests)


def digest_input_columns(template: ChatTemplate) -> list[Column]:
    """Return the counts for `add_chat_digests` and the bytes it hashes (`said` and `masked`)."""
    turns = template.parse(F.col("formatted"))
    turn_strings = F.transform(
        turns, lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    loss_text = template.masked_text(F.col("formatted"), F.col("loss_spans"))
    return [
        F.array_size(turns).cast("long").alias("n_turns"),
        F.array_join(turn_strings, "").cast("binary").alias("said"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        loss_text.cast("binary").alias("masked"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ]


# These two steps are UDFs because Spark's built-in functions would be quadratic in the turn count.


def _compute_loss_spans(measures: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(pc.list_value_length(measures).fill_null(0).to_numpy())
    header_lens, text_lens, ending_lens, is_loss_turn = map(
        np.array, pc.list_flatten(measures).flatten()
    )
    turn_offsets = lengths_to_offsets(header_lens + text_lens + ending_lens)
    starts = (
        turn_offsets[:-1]
        - turn_offsets[offsets[offsets_to_row_indices(offsets)]]
        + header_lens
    )
    spans = to_struct_array(
        start=starts[is_loss_turn], end=(starts + text_lens)[is_loss_turn]
    )
    return to_list_array(spans, lengths_to_offsets(is_loss_turn)[offsets])


def _extract_span_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def concat_spans(text: str | None, row_spans: list[dict] | None) -> str | None:
        return text and "".join(
            text[span["start"] : span["end"]] for span in row_spans or ()
        )

    return pa.array(
        map(concat_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
    )
