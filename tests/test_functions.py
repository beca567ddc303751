"""Edge-case tests for text, date, money and CSV column expressions."""

from __future__ import annotations

import itertools
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendwright.functions.dates import months_before, parse_date, reporting_date, today
from lendwright.functions.money import days_late, fine, mean_amount, parse_amount
from lendwright.functions.records import parse_record
from lendwright.functions.text import within_max_length, format_notice, tidy
from tests.support import collect_rows


@pytest.fixture
def apply(spark):
    """Return a function that maps each input string to the result of a column expression."""

    def evaluate(expression, texts) -> dict:
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(collect_rows(df.select("text", expression(F.col("text")))))

    return evaluate


def test_length_counts_code_points_but_not_trailing_spaces(apply):
    cases = {None: True, "abc": True, "abc   ": True, " abc": False, "abc\t": False}
    cases |= {"\U0001f4da" * 3: True, "e\u0301" * 2: False}
    assert apply(lambda text: within_max_length(text, 3), cases) == cases


def test_normalization_changes_only_case_and_spaces(apply):
    cases = {"  ÉLM   St ": "élm st", "a\tb": "a\tb", " ": "", None: None}
    assert apply(tidy, cases) == cases


def test_format_notice_uses_placeholder_for_null(apply):
    cases = {"Fox": "For: Fox", "": "For: ", None: "For: <NULL>"}
    assert apply(lambda text: format_notice("For: ", text), cases) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount(apply, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {
        "7": "7.00",
        "6.005": "6.01",
        "-6.005": "-6.01",
        "99999999.994": "99999999.99",
    }
    cases |= {"0" * 60 + "1.5": "1.50", "6.004" + "9" * 60: "6.00"}
    cases |= dict.fromkeys(
        ["", " 5", "+5", "5.", ".5", "1e3", "5\n", "99999999.995", "9" * 60]
    )
    assert apply(parse_amount, cases) == cases


def test_parse_date(apply):
    cases = {day: day for day in ("2024-02-29", "0001-01-01", "9999-12-31")}
    cases |= dict.fromkeys(
        ["", "2025-02-29", "0000-01-01", "2025-1-5", "2025", "2025-01-05\n"]
    )
    assert apply(parse_date, cases) == cases


def test_date_and_money_arithmetic(spark):
    result = spark.range(1).select(
        months_before(date(2024, 8, 31), 18),
        mean_amount(F.lit(Decimal("7.50")), F.lit(2), 1),
        mean_amount(F.lit(Decimal("60499999.00")), F.lit(10_000_000), 1),
        mean_amount(F.lit(Decimal("0.00")), F.lit(0), 1),
        *(fine(days_late(F.lit(age).cast("int"))) for age in (30, 31, -5, None)),
    )
    assert collect_rows(result) == [
        ("2023-02-28", "3.8", "6.0", None, "0.00", "0.50", "0.00", "0.00")
    ]


def test_reporting_date_defaults_to_today(spark):
    before = today(spark)
    assert (
        before <= spark.range(1).select(reporting_date(None)).first()[0] <= today(spark)
    )


def reference_split_csv(line: str) -> list[str | None] | None:
    """Parse an exchange-format CSV line character by character, returning None if malformed."""
    fields, text, state = [], "", "start"
    for character in line.removesuffix("\r") + ",":
        if state == "quoted":
            text, state = (
                (text, "closed") if character == '"' else (text + character, state)
            )
        elif character == ",":
            fields.append(None if text in ("", "NULL") else text)
            text, state = "", "start"
        elif character == '"' and state != "bare":
            text = text + '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            text, state = text + character, "bare"
    return fields if state == "start" else None


def test_parse_record_matches_reference_parser_on_short_lines(apply):
    tokens = ['"', '""', ",", " ", "\\", "\r", "NULL", "#", "\0"]
    lines = {
        "".join(parts)
        for n in range(6)
        for parts in itertools.product(tokens, repeat=n)
    }
    parsed = apply(lambda line: parse_record(line, 2), lines)
    for line in sorted(lines, key=len):
        fields = reference_split_csv(line)
        assert parsed[line] == (
            tuple(fields) if fields and len(fields) == 2 else None
        ), repr(line)


def test_parse_record_handles_very_long_field(apply):
    line = '"' + 'a""' * 100_000 + '",b'
    assert apply(lambda text: parse_record(text, 2), [line])[line] == (
        'a"' * 100_000,
        "b",
    )
