"""Reports on members: new registrations, activity and fines. `as_of` defaults to today."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import age_in_days, days_before, months_before
from lendwright.functions.money import days_late, fine
from lendwright.operators.loans import (
    count_loans,
    join_parent,
    open_loans,
    with_parent_keys,
)
from lendwright.policy import ACTIVE_MONTHS, DAILY_FINE, GRACE_DAYS, NEW_MEMBER_DAYS
from lendwright.schema import MEMBERS
from lendwright.sources.library import Library


def new_active_members(
    library: Library, as_of: date | None = None, days: int = NEW_MEMBER_DAYS
) -> DataFrame:
    """Return loan counts for borrowers who registered in the last `days` days, newest first."""
    return (
        library.members.filter(F.col("reg_date") >= days_before(as_of, days))
        .join(count_loans(library.loans, "member_id", "books_issued"), "member_id")
        .select("member_id", "member_name", "reg_date", "books_issued")
        .orderBy(F.desc("reg_date"), "member_id")
    )


def active_members(
    library: Library, as_of: date | None = None, months: int = ACTIVE_MONTHS
) -> DataFrame:
    """Return one row per loan in the last `months` months, with member details and issue date."""
    recent_loans = library.loans.filter(
        F.col("issued_date") >= months_before(as_of, months)
    )
    borrowers = join_parent(recent_loans, library.members, library.loans)
    return borrowers.select(*MEMBERS.columns, "issued_date")


def member_fines(
    library: Library,
    as_of: date | None = None,
    grace_days: int = GRACE_DAYS,
    daily_fine: Decimal = DAILY_FINE,
) -> DataFrame:
    """Return the overdue count, total fines and open loan count for each member with open loans.

    Any return record closes a loan, even with a null ID or date. Undated loans incur no fine.
    """
    age = age_in_days("issued_date", as_of)
    return (
        with_parent_keys(open_loans(library.loans, library.returns))
        .groupBy("member_id")
        .agg(
            F.count_if(age > grace_days).alias("overdue_books"),
            fine(F.sum(days_late(age, grace_days)), daily_fine).alias("total_fines"),
            F.count("*").alias("total_issued"),
        )
        .join(library.keys("members"), "member_id")
    )


def run_new_active_members(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    days: int = NEW_MEMBER_DAYS,
) -> DataFrame:
    """List recently registered members with at least one loan, newest first."""
    return new_active_members(Library.open(spark, data_dir), as_of, days)
