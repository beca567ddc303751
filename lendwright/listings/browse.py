"""Single-table queries: projections, filters and sorts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.money import mean_amount
from lendwright.policy import CLOSING_DATE, OUT, PREMIUM_PRICE
from lendwright.schema import LOANS
from lendwright.sources.library import Library, read_table_by_name


def run_show_table(
    spark: SparkSession, data_dir: str, table: str = LOANS.name
) -> DataFrame:
    """Return all rows of a stored table, feed or saved report."""
    return read_table_by_name(spark, data_dir, table)


def run_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member's name and address."""
    return Library.open(spark, data_dir).members.select("member_name", "member_address")


def run_monthly_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee's monthly pay (salary / 12)."""
    return Library.open(spark, data_dir).employees.select(
        "emp_id",
        F.col("emp_name").alias("employee"),
        mean_amount(F.col("salary"), F.lit(12), 2).alias("monthly_pay"),
    )


def run_books_flagged_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """List books whose status exactly matches the checked-out value."""
    books = Library.open(spark, data_dir).books
    return books.filter(F.col("status") == OUT).select("isbn", "book_title")


def run_lookup_member(
    spark: SparkSession, data_dir: str, member_id: str = "C101"
) -> DataFrame:
    """Look up a member by ID."""
    return Library.open(spark, data_dir).members.filter(F.col("member_id") == member_id)


def run_loans_since(
    spark: SparkSession, data_dir: str, since: date = CLOSING_DATE.replace(day=1)
) -> DataFrame:
    """List loans issued on or after the given date."""
    return Library.open(spark, data_dir).loans.filter(F.col("issued_date") >= since)


def run_premium_books_out(
    spark: SparkSession, data_dir: str, above: Decimal = PREMIUM_PRICE
) -> DataFrame:
    """List books flagged as checked out whose rental price exceeds the given threshold."""
    books = Library.open(spark, data_dir).books
    return books.filter((F.col("rental_price") > above) & (F.col("status") == OUT))


def run_undated_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List return records with a null return date."""
    return Library.open(spark, data_dir).returns.filter(F.isnull("return_date"))


def run_member_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members sorted by name, nulls last."""
    members = Library.open(spark, data_dir).members
    return members.orderBy(F.asc_nulls_last("member_name"), "member_id")


def run_newest_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all loans sorted by issue date descending, nulls first."""
    loans = Library.open(spark, data_dir).loans
    return loans.orderBy(F.desc_nulls_first("issued_date"), "issued_id")
