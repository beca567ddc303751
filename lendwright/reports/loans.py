"""Reports on loans: by employee, unreturned and overdue. `as_of` defaults to today."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import age_in_days, days_before
from lendwright.operators.loans import join_parent, with_return_summary
from lendwright.operators.ordered import repeat_in_order
from lendwright.policy import GRACE_DAYS
from lendwright.sources.library import Library

SELF_SERVICE_DESK = "E104"


def loans_by_employee(library: Library, emp_id: str) -> DataFrame:
    """Return the ID and title, as entered, of each loan issued by the given employee."""
    return library.loans.filter(F.col("issued_emp_id") == emp_id).select(
        "issued_id", "issued_book_name"
    )


def unreturned_titles(library: Library) -> DataFrame:
    """List the distinct titles, as entered, of loans with no return record or a null return ID."""
    loans = with_return_summary(
        library.loans,
        library.returns,
        settled=F.bool_and(F.col("return_id").isNotNull()),
    )
    return (
        loans.filter(~F.col("settled").eqNullSafe(True))
        .select("issued_book_name")
        .distinct()
    )


def without_return_date(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Find loans missing a return date; `entries` counts undated returns (1 if never returned)."""
    summary_df = with_return_summary(
        loans, returns, entries=F.count_if(F.isnull("return_date"))
    )
    return summary_df.fillna({"entries": 1}).filter(F.col("entries") > 0)


def overdue_loans(
    library: Library, as_of: date | None = None, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """List loans past the grace period that are missing a return date, ordered by member.

    Loans without a matching member or book are excluded. A loan with several undated returns
    appears once for each. `over_dues_days` is the loan's full age, including the grace period.
    """
    past_grace_loans = library.loans.filter(
        F.col("issued_date") < days_before(as_of, grace_days)
    )
    return (
        without_return_date(past_grace_loans, library.returns)
        .transform(
            join_parent, library.books.select("isbn", "book_title"), library.loans
        )
        .transform(
            join_parent,
            library.members.select("member_id", "member_name"),
            library.loans,
        )
        .transform(repeat_in_order, F.col("entries"), ["member_id", "issued_id"])
        .select(
            F.col("member_id").alias("issued_member_id"),
            "member_name",
            "book_title",
            "issued_date",
            age_in_days("issued_date", as_of).alias("over_dues_days"),
        )
    )


def run_loans_by_employee(
    spark: SparkSession, data_dir: str, emp_id: str = SELF_SERVICE_DESK
) -> DataFrame:
    """List the loans issued by the given employee."""
    return loans_by_employee(Library.open(spark, data_dir), emp_id)


def run_unreturned_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles that have not been returned."""
    return unreturned_titles(Library.open(spark, data_dir))


def run_overdue_loans(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """List the overdue loans with member, title and age."""
    return overdue_loans(Library.open(spark, data_dir), as_of, grace_days)
