"""Reporting dates, cutoff dates and date arithmetic. An `as_of` of None means today."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def today(spark: SparkSession) -> date:
    """Return the current date in the session time zone, so all steps of a job can share it."""
    return spark.sql("SELECT current_date()").first()[0]


def reporting_date(as_of: date | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of)


def days_before(as_of: date | None, days: int) -> Column:
    """Return the cutoff date `days` days before `as_of`.

    Filtering on a cutoff date allows predicate pushdown; filtering on a computed age does not.
    """
    return F.date_sub(reporting_date(as_of), days)


def months_before(as_of: date | None, months: int) -> Column:
    """Subtract calendar months from `as_of`, clamping to the last day of the resulting month."""
    return F.add_months(reporting_date(as_of), -months)


def age_in_days(date_col: Column | str, as_of: date | None) -> Column:
    return F.datediff(reporting_date(as_of), date_col)


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Convert a date to a month index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number_of_date(value: date) -> int:
    """Return the `month_number` of a Python date."""
    return value.year * 12 + value.month - 1


def month_number_to_date(month: Column) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return F.make_date(
        F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)
    )


def ntz_epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to exact epoch seconds, independent of the session time zone."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if invalid. A plain cast is too lenient."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
