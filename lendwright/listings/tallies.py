"""Grouped aggregations: counts, sums and means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.money import mean_amount, total
from lendwright.operators.loans import count_loans, with_parent_keys
from lendwright.policy import AVAILABLE, OUT
from lendwright.sources.library import Library


def run_stock_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books by category and status."""
    books = Library.open(spark, data_dir).books
    return books.groupBy("category", "status").agg(F.count("*").alias("books"))


def run_loans_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the details and loan count of each member with at least one loan."""
    library = Library.open(spark, data_dir)
    return library.members.join(count_loans(library.loans, "member_id"), "member_id")


def run_loans_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans per issue date, with null dates as their own group."""
    loans = Library.open(spark, data_dir).loans
    return loans.groupBy("issued_date").agg(F.count("*").alias("loans"))


def run_keying_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans, non-null titles and non-null issue dates per employee."""
    loans = Library.open(spark, data_dir).loans
    return loans.groupBy("issued_emp_id").agg(
        F.count("*").alias("loans"),
        F.count("issued_book_name").alias("titled"),
        F.count("issued_date").alias("dated"),
    )


def run_branch_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum salaries per branch."""
    employees = Library.open(spark, data_dir).employees
    return employees.groupBy("branch_id").agg(total("salary").alias("payroll"))


def run_mean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the mean salary per position to the nearest cent, ignoring null salaries."""
    mean_salary = mean_amount(F.sum("salary"), F.count("salary"), 2).alias(
        "mean_salary"
    )
    return Library.open(spark, data_dir).employees.groupBy("position").agg(mean_salary)


def run_publisher_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, available and checked-out books per publisher, based on the status flag."""
    books = Library.open(spark, data_dir).books
    return books.groupBy("publisher").agg(
        F.count("*").alias("books"),
        F.count_if(F.col("status") == AVAILABLE).alias("available"),
        F.count_if(F.col("status") == OUT).alias("lent"),
    )


def run_repeat_readings(
    spark: SparkSession, data_dir: str, more_than: int = 1
) -> DataFrame:
    """List the (member, book) pairs whose loan count exceeds `more_than`."""
    loans = with_parent_keys(Library.open(spark, data_dir).loans)
    counts = (
        loans.select("member_id", "isbn").dropna().groupBy("member_id", "isbn").count()
    )
    return counts.filter(F.col("count") > more_than).drop("count")


def run_borrowed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct book titles recorded on loans."""
    return Library.open(spark, data_dir).loans.select("issued_book_name").distinct()


def run_largest_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List authors by number of books in the catalogue, in descending order."""
    books = Library.open(spark, data_dir).books
    counts = books.groupBy("author").agg(F.count("*").alias("books"))
    return counts.orderBy(F.desc("books"), F.asc_nulls_last("author"))


def run_most_lent_books(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the top `count` books by number of loans, breaking ties by ascending ISBN."""
    library = Library.open(spark, data_dir)
    books = library.books.join(count_loans(library.loans, "isbn"), "isbn")
    return (
        books.select("isbn", "book_title", "loans")
        .orderBy(F.desc("loans"), "isbn")
        .limit(count)
    )


def run_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books by rental price, rounded half away from zero to one decimal place."""
    price = F.round("rental_price", 1).cast("decimal(10,1)").alias("price_point")
    return (
        Library.open(spark, data_dir)
        .books.groupBy(price)
        .agg(F.count("*").alias("books"))
    )
