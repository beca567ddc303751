"""Length validation, text normalization and message formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwright.policy import MISSING_VALUE


def within_max_length(text: Column | str, max_length: int) -> Column:
    """Check that `text` is null or at most `max_length` code points, ignoring trailing spaces."""
    return F.coalesce(F.length(F.rtrim(text)) <= max_length, F.lit(True))


def tidy(text: Column | str) -> Column:
    """Normalize text by lowercasing, trimming and collapsing repeated spaces."""
    return F.trim(F.regexp_replace(F.lower(text), " {2,}", " "))


def format_notice(prefix: str, value: Column | str) -> Column:
    """Concatenate `prefix` and `value`, using a placeholder if `value` is null."""
    return F.concat(F.lit(prefix), F.coalesce(value, F.lit(MISSING_VALUE)))
