"""Reports on books: availability, popularity and income.

Sorted reports use a unique column as the last sort key. This breaks ties deterministically and
avoids skew by letting rows with the same price or count span multiple partitions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.money import mean_amount, total
from lendwright.operators.loans import count_loans
from lendwright.policy import AVAILABLE, PREMIUM_PRICE
from lendwright.sources.library import Library

FEATURED_CATEGORY = "Classic"


def lookup_book(library: Library, isbn: str) -> DataFrame:
    """Return the book that exactly matches `isbn`, or an empty DataFrame."""
    return library.books.filter(F.col("isbn") == isbn)


def available_books(library: Library, category: str) -> DataFrame:
    """Return title and price of available books in `category`, by price descending, nulls first."""
    return (
        library.books.filter(
            (F.col("category") == category) & (F.col("status") == AVAILABLE)
        )
        .orderBy(F.desc_nulls_first("rental_price"), "isbn")
        .select("book_title", "rental_price")
    )


def book_loan_counts(library: Library) -> DataFrame:
    """Return the loan count for each book with at least one loan."""
    counts = count_loans(library.loans, "isbn", "no_issued")
    return library.books.join(counts, "isbn").select("isbn", "book_title", "no_issued")


def premium_book_popularity(
    library: Library, above: Decimal = PREMIUM_PRICE
) -> DataFrame:
    """Rank books whose price exceeds `above` by descending loan count, including zero counts."""
    return (
        library.books.filter(F.col("rental_price") > above)
        .select("isbn", "book_title", "rental_price")
        .join(count_loans(library.loans, "isbn", "times_issued"), "isbn", "left")
        .fillna({"times_issued": 0})
        .orderBy(F.desc("times_issued"), "isbn")
    )


def category_income(library: Library) -> DataFrame:
    """Return loan count, income and mean price per loan for each category, highest income first.

    Each loan is valued at the book's current price. Loans of books with a null price are counted
    but excluded from the income and the mean.
    """
    loaned_books = library.books.join(count_loans(library.loans, "isbn"), "isbn")
    income = total(F.col("rental_price") * F.col("loans"))
    priced_loan_count = F.sum(F.when(F.col("rental_price").isNotNull(), F.col("loans")))
    return (
        loaned_books.groupBy("category")
        .agg(
            F.sum("loans").alias("books_issued"),
            income.alias("total_income"),
            mean_amount(income, priced_loan_count, 1).alias("avg_rental_price"),
        )
        .orderBy(F.desc_nulls_first("total_income"), "category")
    )


def run_lookup_book(
    spark: SparkSession, data_dir: str, isbn: str = "990-00-000-0000-0"
) -> DataFrame:
    """Fetch one book by its ISBN."""
    return lookup_book(Library.open(spark, data_dir), isbn)


def run_available_books(
    spark: SparkSession, data_dir: str, category: str = FEATURED_CATEGORY
) -> DataFrame:
    """List a category's available books, highest price first."""
    return available_books(Library.open(spark, data_dir), category)


def run_premium_book_popularity(
    spark: SparkSession, data_dir: str, above: Decimal = PREMIUM_PRICE
) -> DataFrame:
    """Rank premium books by loan count."""
    return premium_book_popularity(Library.open(spark, data_dir), above)


def run_category_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rental income by category."""
    return category_income(Library.open(spark, data_dir))
