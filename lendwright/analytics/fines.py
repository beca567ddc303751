"""Fines analytics: month-end snapshots, aging, late returns and overdue notices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import (
    age_in_days,
    days_before,
    month_number_to_date,
    month_number,
    month_number_of_date,
)
from lendwright.functions.money import days_late, fine
from lendwright.operators.joins import union_all
from lendwright.operators.loans import (
    open_loans,
    with_first_return,
    with_parent_keys,
    with_return_summary,
)
from lendwright.policy import CLOSING_DATE, GRACE_DAYS
from lendwright.schema import MEMBERS
from lendwright.session import materialize
from lendwright.sources.library import Library
from lendwright.sources.warehouse import Changes, Warehouse

OVERDUE_NOTICES = "overdue_notices"
UNDELIVERABLE_NOTICES = "undeliverable_notices"

# Inclusive upper bound in days for each age band of open loans. Older loans are 'over_365'.
AGE_BANDS = {"not_due": 30, "31_60": 60, "61_90": 90, "91_365": 365}

REMINDER_TEMPLATE = (
    "You have %d overdue loan(s). Your fines come to %s. Please bring the books back."
)


def month_end_fines(library: Library, last_month: date, months: int) -> DataFrame:
    """Return month-end snapshots of open loans, overdue books, members fined and total fines.

    Only loans with an issue date and a matching member are included. A return with a null date
    closes its loan in every snapshot. Each loan is exploded only to the month ends at which it was
    open, so most loans produce at most one row.
    """
    end_month = month_number_of_date(last_month)
    start_month = end_month - months + 1
    loans = with_return_summary(
        with_parent_keys(library.loans).dropna(subset=["issued_date", "member_id"]),
        library.returns,
        closed_in=F.min(F.coalesce(month_number("return_date"), F.lit(start_month))),
    )
    first_open_month = F.greatest(month_number("issued_date"), F.lit(start_month))
    last_open_month = F.least(F.col("closed_in") - 1, F.lit(end_month))
    late_days = days_late(
        F.datediff(F.last_day(month_number_to_date(F.col("month"))), "issued_date")
    )
    per_member = (
        loans.filter(first_open_month <= last_open_month)
        .withColumn("month", F.explode(F.sequence(first_open_month, last_open_month)))
        .groupBy("member_id", "month")
        .agg(
            F.count("*").alias("open"),
            F.count_if(late_days > 0).alias("overdue"),
            F.sum(late_days).alias("late_days"),
        )
        .join(library.keys(MEMBERS.name), "member_id")
    )
    calendar = library.loans.sparkSession.range(
        start_month, end_month + 1, numPartitions=1
    ).toDF("month")
    return (
        union_all([per_member, calendar])
        .fillna(0)
        .groupBy(F.last_day(month_number_to_date(F.col("month"))).alias("month_end"))
        .agg(
            F.sum("open").alias("open_loans"),
            F.sum("overdue").alias("overdue_books"),
            F.count_if(F.col("overdue") > 0).alias("members_fined"),
            fine(F.sum("late_days")).alias("total_fines"),
        )
    )


def late_return_fines(library: Library) -> DataFrame:
    """Calculate each member's fines for late returns, using the first return of each loan."""
    loans = with_parent_keys(with_first_return(library.loans, library.returns))
    duration = F.datediff("return_date", "issued_date")
    return (
        loans.filter(duration > GRACE_DAYS)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("late_returns"),
            F.sum(days_late(duration)).alias("days_late"),
        )
        .withColumn("total_fines", fine(F.col("days_late")))
        .join(library.keys(MEMBERS.name), "member_id")
    )


def overdue_aging(library: Library, as_of: date | None = None) -> DataFrame:
    """Aggregate all open loans and their fines by the issuing employee's branch and `age_band`."""
    age = age_in_days("issued_date", as_of)
    band = F.when(age.isNull(), "undated")
    for label, max_age in AGE_BANDS.items():
        band = band.when(age <= max_age, label)
    return (
        with_parent_keys(open_loans(library.loans, library.returns))
        .groupBy("emp_id", band.otherwise("over_365").alias("age_band"))
        .agg(F.count("*").alias("loans"), F.sum(days_late(age)).alias("late_days"))
        .join(library.employees, "emp_id", "left")
        .groupBy("branch_id", "age_band")
        .agg(
            F.sum("loans").alias("open_loans"),
            fine(F.sum("late_days")).alias("total_fines"),
        )
    )


def overdue_notices(library: Library, as_of: date | None = None) -> DataFrame:
    """Build one notice per member with overdue loans, listing all overdue loan ids, oldest first.

    To reduce skew from institutional members, ids are first collected and sorted per member and
    day, across many tasks. The final aggregation only combines those sorted arrays into the single
    row each notice requires.
    """
    overdue = library.loans.filter(
        F.col("issued_date") < days_before(as_of, GRACE_DAYS)
    )
    per_day = (
        with_parent_keys(open_loans(overdue, library.returns))
        .groupBy("member_id", "issued_date")
        .agg(F.sort_array(F.collect_list("issued_id")).alias("ids"))
    )
    ids_by_day = F.sort_array(F.collect_list(F.struct("issued_date", "ids")))["ids"]
    late_days = F.size("ids").cast("long") * days_late(
        age_in_days("issued_date", as_of)
    )
    message = F.format_string(
        REMINDER_TEMPLATE, F.size("loan_ids"), F.col("total_fines").cast("string")
    )
    return (
        per_day.groupBy("member_id")
        .agg(
            F.flatten(ids_by_day).alias("loan_ids"),
            fine(F.sum(late_days)).alias("total_fines"),
        )
        .join(library.members, "member_id")
        .select(
            "member_id",
            "member_name",
            "member_address",
            (F.trim("member_address") != "").eqNullSafe(True).alias("deliverable"),
            "loan_ids",
            "total_fines",
            message.alias("message"),
        )
    )


def run_month_end_fines(
    spark: SparkSession,
    data_dir: str,
    last_month: date = CLOSING_DATE,
    months: int = 36,
) -> DataFrame:
    """Backfill the totals of the fines report for past month ends."""
    return month_end_fines(Library.open(spark, data_dir), last_month, months)


def run_late_return_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate fines for late returns."""
    return late_return_fines(Library.open(spark, data_dir))


def run_overdue_aging(
    spark: SparkSession, data_dir: str, as_of: date | None = CLOSING_DATE
) -> DataFrame:
    """Report each branch's open loans and fines by age band."""
    return overdue_aging(Library.open(spark, data_dir), as_of)


def run_overdue_notices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Write overdue notices with and without an address to separate tables and return the union."""
    warehouse = Warehouse(spark, out_dir)
    notices = materialize(overdue_notices(Library.open(spark, data_dir), as_of))
    tables = {
        OVERDUE_NOTICES: notices.filter("deliverable"),
        UNDELIVERABLE_NOTICES: notices.filter(~F.col("deliverable")),
    }
    warehouse.commit(Changes(replace=tables))
    return union_all(warehouse.read(name) for name in tables)
