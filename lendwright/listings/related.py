"""Queries that join related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.circulation.decisions import RETURN, filter_by_kind
from lendwright.functions.text import format_notice
from lendwright.operators.joins import join_skewed, semi_join_feed, union_all
from lendwright.operators.loans import (
    join_parent,
    open_loans,
    with_parent_keys,
    with_price,
)
from lendwright.operators.ordered import repeat_rows
from lendwright.policy import RETURNED_NOTICE
from lendwright.reports.loans import without_return_date
from lendwright.schema import DESK_REQUESTS, LOANS
from lendwright.sources.library import Library, read_table


def run_staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee's full record with their branch address and contact number."""
    library = Library.open(spark, data_dir)
    joined = join_skewed(library.employees, library.branch, "branch_id")
    return joined.select(*library.employees.columns, "branch_address", "contact_no")


def run_loan_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rental price of each loan whose book is in the catalogue."""
    library = Library.open(spark, data_dir)
    return with_price(library.loans, library).select(
        "issued_id", "isbn", "rental_price"
    )


def run_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each book's loans. Books with no loans appear once, with null loan columns."""
    library = Library.open(spark, data_dir)
    loans = with_parent_keys(library.loans).select("isbn", "issued_id", "issued_date")
    books = library.books.select("isbn", "book_title")
    # Express the left join as an anti join plus an inner join, because a skewed key on the right
    # side of a left join cannot be split.
    never_lent = books.join(loans.select("isbn").distinct(), "isbn", "left_anti")
    return union_all([never_lent, join_skewed(loans, books, "isbn")])


def run_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans with no matching return record."""
    library = Library.open(spark, data_dir)
    return open_loans(library.loans, library.returns)


def run_loans_without_return_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open loans once, and returned loans once per return record with a null date."""
    library = Library.open(spark, data_dir)
    loans = without_return_date(library.loans, library.returns)
    return repeat_rows(loans, F.col("entries")).select(LOANS.columns)


def run_pay_against_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee's salary alongside their branch manager's salary."""
    library = Library.open(spark, data_dir)
    managers = library.employees.select("emp_id", "salary").toDF(
        "manager_id", "manager_salary"
    )
    branches = join_skewed(
        library.branch.select("branch_id", "manager_id"), managers, "manager_id"
    )
    joined = join_skewed(library.employees, branches, "branch_id", spread_by="emp_id")
    return joined.select("emp_id", "salary", "manager_id", "manager_salary")


def run_loan_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans with a matching member and book, plus the issuing employee and branch if known."""
    library = Library.open(spark, data_dir)
    staff = join_skewed(
        library.employees, library.branch, "branch_id", "left", spread_by="emp_id"
    )
    loans = library.loans
    return (
        join_parent(
            loans, staff.select("emp_id", "emp_name", "branch_address"), loans, "left"
        )
        .transform(
            join_parent, library.members.select("member_id", "member_name"), loans
        )
        .transform(join_parent, library.books.select("isbn", "book_title"), loans)
        .select("issued_id", "member_name", "book_title", "emp_name", "branch_address")
    )


def run_pending_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each return request with the book from its matching stored loan, if any."""
    requests = filter_by_kind(read_table(spark, data_dir, DESK_REQUESTS), RETURN)
    loans = semi_join_feed(Library.open(spark, data_dir).loans, requests, "issued_id")
    joined = join_skewed(requests, loans, "issued_id", "left")
    return joined.select("seq", "issued_id", "issued_book_isbn", "issued_book_name")


def run_return_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate the receipt message for each recorded return."""
    library = Library.open(spark, data_dir)
    message = format_notice(RETURNED_NOTICE, "issued_book_name").alias("message")
    returns = library.returns.select("return_id", "issued_id")
    joined = join_skewed(
        returns, library.loans, "issued_id", "left", like=library.returns
    )
    return joined.select("return_id", "issued_id", message)
