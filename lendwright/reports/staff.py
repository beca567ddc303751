"""Reports on employees and branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.money import total
from lendwright.operators.joins import join_skewed
from lendwright.operators.loans import count_loans, with_price, with_return_summary
from lendwright.schema import BRANCH, EMPLOYEES
from lendwright.sources.library import Library


def repeat_issuers(library: Library, more_than: int = 1) -> DataFrame:
    """Return the employees whose loan count exceeds `more_than`."""
    issuer_counts = count_loans(library.loans, "emp_id").filter(
        F.col("loans") > more_than
    )
    return library.employees.join(issuer_counts, "emp_id").select(
        F.col("emp_id").alias("issued_emp_id"), "emp_name"
    )


def top_employees(library: Library, count: int = 3) -> DataFrame:
    """Return the top `count` employees by loans issued, breaking ties by lowest `emp_id`."""
    return (
        library.employees.join(
            count_loans(library.loans, "emp_id", "books_issued"), "emp_id"
        )
        .orderBy(F.desc("books_issued"), "emp_id")
        .limit(count)
        .select("emp_name", "position", "books_issued", "branch_id")
    )


def employee_managers(library: Library) -> DataFrame:
    """Return each employee whose branch has a known manager, with that manager's id and name."""
    managers = library.employees.select(
        F.col("emp_id").alias("manager_id"), F.col("emp_name").alias("manager")
    )
    branch_managers = join_skewed(
        library.branch.select("branch_id", "manager_id"), managers, "manager_id"
    )
    return join_skewed(library.employees, branch_managers, "branch_id").select(
        *EMPLOYEES.columns, "manager_id", "manager"
    )


def branch_staff(library: Library) -> DataFrame:
    """Return `emp_id` and `branch_id` for employees whose branch exists."""
    staff = library.employees.select("emp_id", "branch_id")
    return join_skewed(staff, library.keys(BRANCH.name), "branch_id").select(
        staff.columns
    )


def branch_performance(library: Library) -> DataFrame:
    """Aggregate loans, returns and revenue for known books by the issuing employee's branch.

    A loan counts once per return row, or once if it has none, so a loan that was returned twice
    counts twice in loans and in revenue. Only rows with a non-null `return_id` count as returns.
    """
    loans = with_return_summary(
        library.loans,
        library.returns,
        return_rows=F.count("*"),
        returns=F.count("return_id"),
    )
    loan_weight = F.coalesce("return_rows", F.lit(1))
    employee_totals = (
        with_price(loans, library)
        .groupBy("emp_id")
        .agg(
            F.sum(loan_weight).alias("entries"),
            F.sum("returns").alias("returns"),
            total(F.col("rental_price") * loan_weight).alias("revenue"),
        )
    )
    return (
        employee_totals.join(branch_staff(library), "emp_id")
        .groupBy("branch_id")
        .agg(
            F.sum("entries").alias("number_book_issued"),
            F.coalesce(F.sum("returns"), F.lit(0)).alias("number_of_book_return"),
            total("revenue").alias("revenue"),
        )
    )


def run_repeat_issuers(
    spark: SparkSession, data_dir: str, more_than: int = 1
) -> DataFrame:
    """List the employees whose loan count exceeds `more_than`."""
    return repeat_issuers(Library.open(spark, data_dir), more_than)


def run_top_employees(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """List the employees who issued the most loans."""
    return top_employees(Library.open(spark, data_dir), count)


def run_employee_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees with the manager of their branch."""
    return employee_managers(Library.open(spark, data_dir))
