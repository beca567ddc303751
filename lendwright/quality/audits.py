"""Find inconsistencies between loans, returns and book status that no table constraint prevents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwright.operators.joins import join_skewed, prefilter_for_join
from lendwright.operators.loans import (
    count_loans,
    join_on_loan,
    open_loans,
    with_first_return,
)
from lendwright.policy import AVAILABLE, OUT
from lendwright.schema import LOANS
from lendwright.session import write_scratch_table
from lendwright.sources.library import Library


def audit_returns(library: Library) -> DataFrame:
    """Find return records that fail at least one check, with a boolean flag column per check."""
    loans = library.loans.select(
        "issued_id", "issued_date", "issued_book_isbn", F.lit(True).alias("loan_exists")
    )
    referenced_loans = (
        library.returns.groupBy("issued_id")
        .agg(F.count("*").alias("return_rows"))
        .transform(join_on_loan, loans, "left")
    )
    checks = {
        "unknown_loan": F.isnull("loan_exists"),
        "repeated_return": F.col("return_rows") > 1,
        "incomplete": F.isnull("return_id") | F.isnull("return_date"),
        "before_issue": F.col("return_date") < F.col("issued_date"),
        "wrong_book": F.col("return_book_isbn") != F.col("issued_book_isbn"),
    }
    flags = [
        condition.eqNullSafe(True).alias(name) for name, condition in checks.items()
    ]
    return (
        join_skewed(
            library.returns,
            referenced_loans,
            "issued_id",
            "left",
            spread_by="return_id",
        )
        .select("return_id", "issued_id", "return_date", *flags)
        .filter(F.greatest(*checks))
    )


def audit_book_status(library: Library) -> DataFrame:
    """Find books whose status is invalid or inconsistent with their open loans."""
    counts = count_loans(
        open_loans(library.loans, library.returns), "isbn", "open_loans"
    )
    status = F.col("status")
    has_open_loans = F.col("open_loans") > 0
    finding = (
        F.when(status == AVAILABLE, F.when(has_open_loans, "available_but_out"))
        .when(status == OUT, F.when(~has_open_loans, "out_without_loan"))
        .otherwise("bad_status")
    )
    return (
        library.books.join(counts, "isbn", "left")
        .fillna({"open_loans": 0})
        .select("isbn", "status", "open_loans", finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )


def reconcile_open_loans(library: Library) -> DataFrame:
    """Find loans that the fines, unreturned titles and overdue reports classify differently.

    The fines report treats a loan with any return record as closed. The unreturned titles report
    still includes it if a return has a null ID, and the overdue report if one has a null date.
    """
    incomplete_returns = write_scratch_table(
        library.returns.groupBy("issued_id")
        .agg(
            F.count("*").alias("return_rows"),
            F.count_if(F.isnull("return_id")).alias("rows_without_id"),
            F.count_if(F.isnull("return_date")).alias("rows_without_date"),
        )
        .filter(F.col("rows_without_id") + F.col("rows_without_date") > 0)
    )
    return join_on_loan(
        incomplete_returns,
        prefilter_for_join(library.keys(LOANS.name), incomplete_returns, "issued_id"),
    )


def overlapping_loans(library: Library) -> DataFrame:
    """Find loans issued while loans of the same book from earlier days were still open.

    `still_out` is the number of those earlier loans. To avoid a pairwise self-join, it is computed
    as a running sum of loan starts and ends per book and day. Each window partition is therefore
    bounded by the number of calendar days.
    """
    join_keys = ["issued_book_isbn", "issued_date"]
    loans = library.loans.select("issued_id", *join_keys).dropna(subset=join_keys)
    is_multi_day = (
        ~F.col("returned") | (F.col("return_date") > F.col("issued_date"))
    ).eqNullSafe(True)
    events = F.posexplode(
        F.array("issued_date", F.when(is_multi_day, F.col("return_date")))
    )
    book_window = Window.partitionBy("issued_book_isbn").orderBy("day")
    overlap_count = F.sum(F.coalesce("starts", F.lit(0)) - F.col("ends")).over(
        book_window
    ) - F.col("starts")
    daily_overlaps = (
        with_first_return(loans, library.returns)
        .select(
            "issued_book_isbn",
            is_multi_day.cast("int").alias("lasts"),
            events.alias("is_end", "day"),
        )
        .dropna(subset="day")
        .groupBy("issued_book_isbn", "day")
        .agg(
            F.sum(F.when(F.col("is_end") == 0, F.col("lasts"))).alias("starts"),
            F.sum("is_end").alias("ends"),
        )
        .select(
            "issued_book_isbn",
            F.col("day").alias("issued_date"),
            overlap_count.alias("still_out"),
        )
        .filter(F.col("still_out") > 0)
    )
    return join_skewed(loans, daily_overlaps, join_keys).select(
        "issued_id", *join_keys, "still_out"
    )


def run_audit_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the suspect return records and the checks each one fails."""
    return audit_returns(Library.open(spark, data_dir))


def run_audit_book_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the books whose availability status is inconsistent with their loans."""
    return audit_book_status(Library.open(spark, data_dir))


def run_reconcile_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans that are open in one report and closed in another."""
    return reconcile_open_loans(Library.open(spark, data_dir))


def run_overlapping_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans issued while the book was still on loan."""
    return overlapping_loans(Library.open(spark, data_dir))
