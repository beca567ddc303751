"""Date-dependent reports, run as of the last day of the latest closed lending year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwright.policy import CLOSING_DATE
from lendwright.reports.loans import run_overdue_loans
from lendwright.reports.members import run_new_active_members
from lendwright.reports.saved import run_active_members, run_member_fines


def year_end_overdue_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_overdue_loans(spark, data_dir, CLOSING_DATE)


def year_end_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_new_active_members(spark, data_dir, CLOSING_DATE)


def year_end_active_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    return run_active_members(spark, data_dir, out_dir, overwrite, CLOSING_DATE)


def year_end_fines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    return run_member_fines(spark, data_dir, out_dir, overwrite, CLOSING_DATE)
