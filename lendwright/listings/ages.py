"""Queries relative to a reporting date: ages, recent activity and accrued fines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import (
    age_in_days,
    days_before,
    months_before,
    reporting_date,
)
from lendwright.functions.money import days_late, fine
from lendwright.operators.loans import count_loans, open_loans
from lendwright.policy import ACTIVE_MONTHS, CLOSING_DATE, NEW_MEMBER_DAYS
from lendwright.sources.library import Library


def run_postdated_loans(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """List loans issued after the reporting date, with that date as `checked_on`."""
    as_of_date = reporting_date(as_of)
    postdated = Library.open(spark, data_dir).loans.filter(
        F.col("issued_date") > as_of_date
    )
    return postdated.select("issued_id", "issued_date", as_of_date.alias("checked_on"))


def run_recent_members(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = CLOSING_DATE,
    days: int = NEW_MEMBER_DAYS,
) -> DataFrame:
    """List members who registered in the last `days` days."""
    members = Library.open(spark, data_dir).members
    return members.filter(F.col("reg_date") >= days_before(as_of, days))


def run_recently_lent_books(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = CLOSING_DATE,
    months: int = ACTIVE_MONTHS,
) -> DataFrame:
    """Count loans per ISBN in the last `months` calendar months."""
    loans = Library.open(spark, data_dir).loans
    return count_loans(
        loans.filter(F.col("issued_date") >= months_before(as_of, months)), "isbn"
    )


def run_membership_ages(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """List each member with the number of days since registration."""
    members = Library.open(spark, data_dir).members
    return members.select(
        "member_id", age_in_days("reg_date", as_of).alias("days_a_member")
    )


def run_days_past_due(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """List each open loan with its days past the grace period, or 0 if it is not overdue."""
    library = Library.open(spark, data_dir)
    late_days = days_late(age_in_days("issued_date", as_of)).alias("days_late")
    return open_loans(library.loans, library.returns).select("issued_id", late_days)


def run_loan_fines(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """List each open loan with its member and accrued fine."""
    library = Library.open(spark, data_dir)
    fines = fine(days_late(age_in_days("issued_date", as_of))).alias("fine")
    return open_loans(library.loans, library.returns).select(
        "issued_id", "issued_member_id", fines
    )
