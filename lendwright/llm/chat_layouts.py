"""Normalize chat records with different JSON layouts into a common list of turns.

A record's fingerprint is a hash of the paths of all its nested fields. The fingerprint selects a
layout, which is a declarative mapping from those paths to turns. Spark then applies the mapping
with its built-in JSON functions. Supporting a new dataset format only requires a new `Layout`.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.frames import map_texts, with_struct_fields, temp_column_name

TURNS_TYPE = "array<struct<role: string, text: string>>"

# By default, Spark's JSON parser limits strings to twenty million characters.
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# Maps dataset-specific speaker names to canonical roles. Other names pass through unchanged.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, whose text is at the dotted `path`.

    Non-empty text at the `appendix` path is appended after a blank line. An `optional` turn is
    omitted when its text is missing or null.
    """

    role: str
    path: str
    appendix: str | None = None
    optional: bool = False

    @property
    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        text = _get_variant_field(record, self.path)
        suffixes = (
            [F.nullif(_get_variant_field(record, self.appendix), F.lit(""))]
            if self.appendix
            else []
        )
        turn = F.array(
            _turn_struct(F.lit(self.role), F.concat_ws("\n\n", text, *suffixes))
        )
        return (
            F.when(text.isNull(), F.array()).otherwise(turn) if self.optional else turn
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the list at `path`; `role` and `text` are paths within an element.

    If `part` is set, the text is a list of objects whose fields of that name are concatenated.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    rename_roles: bool = True

    @property
    def required_paths(self) -> set[str]:
        text_path = f"{self.text}[].{self.part}" if self.part else self.text
        return {
            f"{self.path}[].{subpath}" for subpath in (self.role, self.text, text_path)
        }

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            text = _get_variant_field(message, self.text)
            if self.rename_roles:
                role_map = F.map_from_arrays(
                    F.lit([*ROLE_ALIASES]), F.lit([*ROLE_ALIASES.values()])
                )
                role = F.coalesce(role_map[role], role)
            if self.part:
                parts = _get_variant_field(message, self.text, "array<variant>")
                joined = F.array_join(
                    F.transform(
                        parts, lambda part: _get_variant_field(part, self.part)
                    ),
                    "",
                )
                text = F.coalesce(joined, text)
            return _turn_struct(role, text)

        return F.transform(
            _get_variant_field(record, self.path, "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """Builds turns from `parts`. A record matches if it has every path the parts require."""

    name: str
    parts: Sequence[Turn | Messages]

    @property
    def required_paths(self) -> set[str]:
        return {path for part in self.parts for path in part.required_paths}


_SYSTEM_TURN = Turn("system", "system", optional=True)

LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_TURN, Messages("messages", "role", "content", rename_roles=False)],
    ),
    Layout(
        "message_parts",
        [_SYSTEM_TURN, Messages("messages", "role", "content", part="text")],
    ),
    Layout(
        "content_parts",
        [_SYSTEM_TURN, Messages("contents", "role", "parts", part="text")],
    ),
    Layout("speakers", [_SYSTEM_TURN, Messages("conversations", "from", "value")]),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", "input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_response",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", "context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "question",
        [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")],
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` columns derived from the JSON string in `record`.

    Records with the same field paths share a fingerprint, regardless of values, key order or list
    lengths. The matching layout with the most required paths is selected, with ties going to the
    first listed. Extra fields are ignored. Null or missing roles and texts become empty strings.

    No rows are dropped. An unmatched record keeps its fingerprint and gets a null layout and null
    turns, so counting by fingerprint shows which layouts are worth adding. The same applies to a
    record that Spark cannot represent because it has duplicate keys or exceeds 128 MiB. Null or
    malformed JSON records also get a null fingerprint.
    """
    match_col = temp_column_name()
    parsed_col = temp_column_name()
    select_layouts = partial(_select_layouts, layouts)
    records = records.withColumns(
        {
            match_col: map_texts(
                select_layouts, "struct<hash: long, layout: string>", F.col("record")
            ),
            parsed_col: F.from_json(
                F.col("record").cast("string"), "variant", _UNLIMITED_STRING_OPTIONS
            ),
        }
    )
    selected_layout = F.when(F.isnotnull(parsed_col), F.col(match_col)["layout"])
    turns = F.lit(None).cast(TURNS_TYPE)
    for layout in layouts:
        layout_turns = F.concat(
            *(part.turns(F.col(parsed_col)) for part in layout.parts)
        )
        turns = F.when(selected_layout == layout.name, layout_turns).otherwise(turns)
    fingerprint = F.col(match_col)["hash"].alias("fingerprint")
    new_fields = F.struct(
        fingerprint, selected_layout.alias("layout"), turns.alias("turns")
    )
    return with_struct_fields(records, new_fields).drop(match_col, parsed_col)


def iter_field_paths(value: object, prefix: str = "") -> Iterator[str]:
    """Yield the path of every field in a parsed JSON value, such as `messages[].role`."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield (path := f"{prefix}.{name}" if prefix else name)
            yield from iter_field_paths(child, path)
    elif isinstance(value, list):
        for child in value:
            yield from iter_field_paths(child, f"{prefix}[]")


def _select_layouts(layouts: Sequence[Layout], records: pa.Array) -> pa.Array:
    by_specificity = sorted(layouts, key=lambda layout: -len(layout.required_paths))
    layout_cache: dict[int, str | None] = {}

    def select_layout(record: bytes) -> tuple[int, str | None] | None:
        try:
            paths = set(iter_field_paths(json.loads(record.decode(errors="replace"))))
        except (ValueError, RecursionError):
            return None
        digest = hashlib.blake2b(
            json.dumps(sorted(paths)).encode(), digest_size=8
        ).digest()
        fingerprint = int.from_bytes(digest, signed=True)
        if fingerprint not in layout_cache:
            matches = (
                layout.name
                for layout in by_specificity
                if layout.required_paths <= paths
            )
            layout_cache[fingerprint] = next(matches, None)
        return fingerprint, layout_cache[fingerprint]

    encoded = records.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(
        map(select_layout, encoded),
        pa.struct({"hash": pa.int64(), "layout": pa.string()}),
    )


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _turn_struct(role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    text = F.coalesce(text, F.lit(""))
    return F.struct(role.alias("role"), text.alias("text"))
