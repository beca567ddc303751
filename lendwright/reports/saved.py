"""The four reports that are persisted as tables.

Each job saves a snapshot in the warehouse at `out_dir` and returns the saved rows. If a snapshot
already exists, the job raises `TableExistsError` unless `overwrite` is set.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lendwright.policy import ACTIVE_MONTHS, DAILY_FINE, GRACE_DAYS
from lendwright.reports.catalogue import book_loan_counts
from lendwright.reports.members import active_members, member_fines
from lendwright.reports.staff import branch_performance
from lendwright.sources.library import Library
from lendwright.sources.warehouse import Warehouse

BOOK_COUNTS = "book_cnts"
PERFORMANCE_REPORT = "performance_report"
ACTIVE_MEMBERS = "active_members"
FINES = "fines"


def run_book_loan_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save the loan count of each borrowed book to `book_cnts`."""
    report = book_loan_counts(Library.open(spark, data_dir))
    return Warehouse(spark, out_dir).save(BOOK_COUNTS, report, overwrite)


def run_branch_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save each branch's loans, returns and revenue to `performance_report`."""
    report = branch_performance(Library.open(spark, data_dir))
    return Warehouse(spark, out_dir).save(PERFORMANCE_REPORT, report, overwrite)


def run_active_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    as_of: date | None = None,
    months: int = ACTIVE_MONTHS,
) -> DataFrame:
    """Save members with recent loans to `active_members`, one row per loan."""
    report = active_members(Library.open(spark, data_dir), as_of, months)
    return Warehouse(spark, out_dir).save(ACTIVE_MEMBERS, report, overwrite)


def run_member_fines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    as_of: date | None = None,
    grace_days: int = GRACE_DAYS,
    daily_fine: Decimal = DAILY_FINE,
) -> DataFrame:
    """Save each member's open loans, overdue books and fines to `fines`."""
    report = member_fines(Library.open(spark, data_dir), as_of, grace_days, daily_fine)
    return Warehouse(spark, out_dir).save(FINES, report, overwrite)
