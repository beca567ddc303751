"""Parse and format records in the CSV exchange format.

Fields are comma-separated. A field is either double-quoted, with embedded quotes doubled, or
unquoted, with no quotes or commas. Backslashes are literal and whitespace is preserved. A single
trailing carriage return is ignored. Empty fields and the NULL token read as null, quoted or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "NULL"
LINE_END = "\r\n"

READER_OPTIONS = {"escape": '"', "nullValue": NULL_TOKEN, "emptyValue": NULL_TOKEN}

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FIELD_CONTENT_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+'


def is_valid_record(line: Column, field_count: int) -> Column:
    """Check that a line is well-formed and has exactly `field_count` fields.

    Spark's CSV parser would silently repair a malformed line.
    """
    return line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\r?\z"
    )


def parse_record(line: Column, field_count: int) -> Column:
    """Parse a line into an array of `field_count` strings, or null if the record is invalid."""
    record = F.concat(F.lit(","), F.regexp_replace(line, r"\r\z", ""))

    def parse_field(field: Column) -> Column:
        return F.when(
            ~field.isin("", NULL_TOKEN), F.replace(field, F.lit('""'), F.lit('"'))
        )

    raw_fields = F.regexp_extract_all(record, F.lit(_FIELD_CONTENT_PATTERN))
    return F.when(
        is_valid_record(line, field_count), F.transform(raw_fields, parse_field)
    )


def format_record(columns: Sequence[str]) -> Column:
    """Format columns as a CSV record, writing nulls as unquoted NULL and quoting other values."""
    quote = F.lit('"')
    escaped = (
        F.replace(F.col(name).cast("string"), quote, F.lit('""')) for name in columns
    )
    fields = (
        F.coalesce(F.concat(quote, value, quote), F.lit(NULL_TOKEN))
        for value in escaped
    )
    return F.concat_ws(",", *fields)


def format_header(columns: Sequence[str]) -> str:
    return ",".join(f'"{name}"' for name in columns)
