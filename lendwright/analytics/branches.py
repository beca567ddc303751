"""Branch analytics: monthly rollups and top employees by loan count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import month_start
from lendwright.functions.money import coalesce_zero
from lendwright.operators.joins import union_all
from lendwright.operators.loans import (
    count_loans,
    join_parent,
    with_first_return,
    with_price,
)
from lendwright.operators.ordered import top_per_group
from lendwright.reports.staff import branch_staff
from lendwright.session import write_scratch_table
from lendwright.sources.library import Library


def branch_monthly_rollup(library: Library) -> DataFrame:
    """Roll up loans, returns, borrowers and revenue by `grain`: branch_month, branch and total.

    Each loan with an issue date and a matching book and branch is counted once, even if it has
    multiple return records.
    """
    loans = (
        with_first_return(library.loans.dropna(subset="issued_date"), library.returns)
        .transform(with_price, library)
        .transform(
            join_parent, write_scratch_table(branch_staff(library)), library.loans
        )
        .withColumn("issue_month", month_start("issued_date"))
    )
    grain = F.lit(["branch_month", "branch", "total"])[F.bit_count(F.grouping_id())]
    rolled_up = loans.rollup("branch_id", "issue_month").agg(
        grain.alias("grain"),
        F.count("*").alias("loans"),
        F.count_if("returned").alias("returned"),
        F.count_distinct("member_id").alias("borrowers"),
        F.sum("rental_price").alias("revenue"),
    )
    # A rollup over empty input has no grand total row, so union in a placeholder.
    empty_total = loans.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("grain")
    )
    count_cols = ("loans", "returned", "borrowers")
    return (
        union_all([rolled_up, empty_total])
        .fillna(0, count_cols)
        .groupBy("grain", "branch_id", "issue_month")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            coalesce_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def top_employees_per_branch(library: Library, top_n: int = 3) -> DataFrame:
    """Return each branch's top employees by loan count, with their share of the branch's loans.

    Ties are broken by lowest `emp_id`.
    """
    employee_counts = library.employees.dropna(subset="branch_id").join(
        count_loans(library.loans, "emp_id", "books_issued"), "emp_id"
    )
    totals = employee_counts.groupBy("branch_id").agg(
        F.sum("books_issued").alias("branch_loans")
    )
    return (
        top_per_group(
            employee_counts, ["branch_id"], [F.desc("books_issued"), "emp_id"], top_n
        )
        .join(totals, "branch_id")
        .withColumn("branch_share", F.col("books_issued") / F.col("branch_loans"))
        .select(
            "branch_id", "place", "emp_id", "emp_name", "books_issued", "branch_share"
        )
    )


def run_branch_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans by branch and month, with subtotals and a grand total."""
    return branch_monthly_rollup(Library.open(spark, data_dir))


def run_top_employees_per_branch(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """List each branch's top employees by loan count."""
    return top_employees_per_branch(Library.open(spark, data_dir), count)
