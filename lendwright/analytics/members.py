"""Member analytics: account summaries, cohort retention and lapsed members."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import (
    age_in_days,
    month_number,
    month_start,
    months_before,
)
from lendwright.functions.money import days_late, fine, coalesce_zero, total
from lendwright.operators.joins import join_skewed
from lendwright.operators.loans import with_first_return, with_parent_keys
from lendwright.policy import ACTIVE_MONTHS, CLOSING_DATE
from lendwright.schema import MEMBERS
from lendwright.sources.library import Library


def member_accounts(library: Library, as_of: date | None = None) -> DataFrame:
    """Summarize loans, distinct books, charges, open loans and fines per member.

    Members with no loans are included.
    """
    is_open = ~F.col("returned")
    per_member_book = (
        with_parent_keys(with_first_return(library.loans, library.returns))
        .groupBy("member_id", "isbn")
        .agg(
            F.count("*").alias("loans"),
            F.min("issued_date").alias("first_loan"),
            F.max("issued_date").alias("last_loan"),
            F.count_if(is_open).alias("open_loans"),
            F.sum(F.when(is_open, days_late(age_in_days("issued_date", as_of)))).alias(
                "late_days"
            ),
        )
    )
    prices = library.books.select("isbn", "rental_price")
    skew_reference = with_parent_keys(library.loans)
    per_member = (
        join_skewed(per_member_book, prices, "isbn", "left", like=skew_reference)
        .groupBy("member_id")
        .agg(
            F.sum("loans").alias("loans"),
            F.count("isbn").alias("distinct_books"),
            F.min("first_loan").alias("first_loan"),
            F.max("last_loan").alias("last_loan"),
            total(F.col("rental_price") * F.col("loans")).alias("rental_charges"),
            F.sum("open_loans").alias("open_loans"),
            fine(F.sum("late_days")).alias("total_fines"),
        )
    )
    return (
        library.keys(MEMBERS.name)
        .join(per_member, "member_id", "left")
        .fillna(0, ["loans", "distinct_books", "open_loans"])
        .withColumns(
            {name: coalesce_zero(name) for name in ("rental_charges", "total_fines")}
        )
    )


def lapsed_members(
    library: Library, as_of: date | None = None, months: int = ACTIVE_MONTHS
) -> DataFrame:
    """Return members who neither registered nor borrowed in the last `months` months.

    Each row includes the member's last loan date and open loan count.
    """
    cutoff_date = months_before(as_of, months)
    activity = (
        with_parent_keys(with_first_return(library.loans, library.returns))
        .groupBy("member_id")
        .agg(
            F.max("issued_date").alias("last_loan"),
            F.count_if(~F.col("returned")).alias("open_loans"),
        )
    )
    return (
        library.members.filter(F.isnull("reg_date") | (F.col("reg_date") < cutoff_date))
        .join(activity, "member_id", "left")
        .filter(F.isnull("last_loan") | (F.col("last_loan") < cutoff_date))
        .select("member_id", "member_name", "last_loan", "open_loans")
        .fillna({"open_loans": 0})
    )


def cohort_retention(library: Library) -> DataFrame:
    """Return the share of each monthly cohort that borrowed, by months since registration."""
    cohorts = library.members.dropna(subset="reg_date").select(
        "member_id", month_start("reg_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = (
        with_parent_keys(library.loans)
        .dropna(subset="issued_date")
        .select("member_id", month_number("issued_date").alias("month"))
        .distinct()
    )
    return (
        active_months.join(cohorts, "member_id")
        .withColumn("months_since", F.col("month") - month_number("cohort_month"))
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("borrowers"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "borrowers")
        .withColumn("retention", F.col("borrowers") / F.col("cohort_size"))
    )


def run_member_accounts(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Summarize each member's loans, charges and fines."""
    return member_accounts(Library.open(spark, data_dir), as_of)


def run_lapsed_members(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """List members with no recent loans, excluding recent registrations."""
    return lapsed_members(Library.open(spark, data_dir), as_of)


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report borrower retention by monthly registration cohort."""
    return cohort_retention(Library.open(spark, data_dir))
