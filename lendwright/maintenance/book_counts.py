"""Incremental updates to the saved loan counts, without recomputing the full history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.operators.loans import count_loans
from lendwright.policy import CLOSING_DATE
from lendwright.reports.saved import BOOK_COUNTS
from lendwright.schema import LOANS
from lendwright.sources.increments import read_increment
from lendwright.sources.library import Library
from lendwright.sources.warehouse import Changes, Warehouse

# Running counts for all ISBNs, so a late-arriving book's count includes its earlier loans.
ISBN_COUNTS = "isbn_counts"


def merge_book_counts(
    warehouse: Warehouse, books: DataFrame, loans: DataFrame, first: bool = False
) -> Changes:
    """Merge `loans` into the saved counts, or start from zero if `first` is true.

    Each row includes its `previous_count` and `merge_action`: inserted, updated or unchanged.
    """
    counts = count_loans(loans, "isbn", "added").dropna(subset="isbn")
    if first:
        counts = counts.withColumn("no_issued", F.lit(0).cast("long"))
    else:
        saved_counts = warehouse.read(ISBN_COUNTS).select("isbn", "no_issued")
        counts = counts.join(saved_counts, "isbn", "full")
    previous = F.col("no_issued")
    added = F.col("added")
    action = (
        F.when(previous == 0, "inserted")
        .when(added == 0, "unchanged")
        .otherwise("updated")
    )
    merged = counts.fillna(0).select(
        "isbn",
        previous.alias("previous_count"),
        (previous + added).alias("no_issued"),
        action.alias("merge_action"),
    )
    merged = warehouse.stage(ISBN_COUNTS, merged)
    book_counts = books.select("isbn", "book_title").join(merged, "isbn")
    return Changes(replace={ISBN_COUNTS: merged, BOOK_COUNTS: book_counts})


def run_merge_book_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = CLOSING_DATE.replace(day=1),
) -> DataFrame:
    """Merge unprocessed loans into the saved per-book counts, and return the counts.

    The first run saves a baseline from the loans before `since`, then merges in the rest. Later
    runs read only new files and are a no-op if there are none. If previously counted loans have
    been rewritten, the counts are rebuilt as on a first run.
    """
    books = Library.open(spark, data_dir).books
    warehouse = Warehouse(spark, out_dir)
    increment = read_increment(warehouse, data_dir, LOANS.name, BOOK_COUNTS)
    loans = increment.rows
    if increment.first or increment.was_rewritten:
        is_historical = F.col("issued_date").isNotNull() & (
            F.col("issued_date") < since
        )
        baseline = merge_book_counts(
            warehouse, books, loans.filter(is_historical), first=True
        )
        warehouse.commit(baseline | Changes(drop=tuple(increment.receipt.replace)))
        loans = loans.filter(~is_historical)
    if increment.has_news or not _is_merge_result(warehouse):
        warehouse.commit(merge_book_counts(warehouse, books, loans) | increment.receipt)
    return warehouse.read(BOOK_COUNTS)


def _is_merge_result(warehouse: Warehouse) -> bool:
    """Return whether the report came from a merge; another job may have replaced or dropped it."""
    return (
        BOOK_COUNTS in warehouse
        and "merge_action" in warehouse.schema(BOOK_COUNTS).names
    )
