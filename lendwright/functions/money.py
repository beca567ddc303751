"""Amounts, totals and fines. Monetary values use decimal types throughout."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lendwright.policy import DAILY_FINE, GRACE_DAYS
from lendwright.schema import MONEY, MONEY_TOTAL

_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def is_number(text: Column) -> Column:
    """Check that `text` contains only digits, with an optional minus sign and fractional part."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to the nearest cent. Return null if invalid."""
    return F.when(is_number(text), text.try_cast(MONEY))


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if all of them are null."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL`, replacing null with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def mean_amount(total_amount: Column, count: Column, scale: int) -> Column:
    """Return `total_amount / count` to `scale` decimal places, or null if `count` is zero.

    Rounds half away from zero. Spark's built-in decimal average rounds to six places first, and
    that double rounding would turn 6.0499999 into 6.1.
    """
    mean = F.try_divide(total_amount.cast(MONEY_TOTAL), count)
    return F.round(mean, scale).cast(DecimalType(MONEY.precision, scale))


def days_late(age_days: Column, grace_days: int = GRACE_DAYS) -> Column:
    """Return the number of days a loan is past the grace period, or 0 if its age is null."""
    return F.greatest(age_days - grace_days, F.lit(0))


def fine(late_days: Column, daily_fine: Decimal = DAILY_FINE) -> Column:
    """Calculate the fine for `late_days` overdue days.

    When aggregating, sum the days first: summing integers is faster than summing decimals.
    """
    return coalesce_zero(late_days * F.lit(daily_fine))
