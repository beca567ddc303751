"""Stock usage analytics: open loans, utilization, most borrowed books and return condition."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwright.functions.dates import month_start
from lendwright.operators.joins import join_skewed, union_all
from lendwright.operators.loans import (
    join_on_loan,
    with_category,
    with_first_return,
    with_parent_keys,
)
from lendwright.operators.ordered import top_per_group
from lendwright.policy import CLOSING_DATE
from lendwright.schema import BOOKS
from lendwright.session import materialize, write_scratch_table
from lendwright.sources.library import Library

_DAYS_PER_WORD = 62


def daily_open_loans(library: Library, first_day: date, last_day: date) -> DataFrame:
    """Count issued, returned and open loans per category and day, including days with no activity.

    A loan ends on its first return date, but never before its issue date. If all of its returns are
    undated, it ends on its issue date.
    """
    if first_day > last_day:
        raise ValueError("the first day lies after the last")
    loans = with_first_return(
        library.loans.dropna(subset="issued_date"), library.returns
    )
    end_date = F.when(F.col("returned"), F.greatest("issued_date", "return_date"))
    daily_counts = materialize(
        with_category(loans, library)
        .select(
            "category",
            F.posexplode(F.array("issued_date", end_date)).alias("is_end", "day"),
        )
        .dropna(subset="day")
        .groupBy("category", F.col("day").alias("calendar_day"))
        .agg(
            F.sum(1 - F.col("is_end")).alias("issued"),
            F.sum("is_end").alias("returned"),
        )
    )
    calendar_day = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    date_spine = (
        daily_counts.select("category")
        .distinct()
        .withColumn("calendar_day", calendar_day)
    )
    cumulative_window = Window.partitionBy("category").orderBy("calendar_day")
    return (
        union_all([daily_counts, date_spine])
        .fillna(0)
        .groupBy("category", "calendar_day")
        .agg(F.sum("issued").alias("issued"), F.sum("returned").alias("returned"))
        .withColumn(
            "open_loans",
            F.sum(F.col("issued") - F.col("returned")).over(cumulative_window),
        )
        .filter(F.col("calendar_day").between(first_day, last_day))
    )


def book_utilization(library: Library, last_day: date, days: int = 365) -> DataFrame:
    """Count the days each book was on loan in the period of `days` days ending on `last_day`.

    A loan includes its issue date and excludes its return date. It covers no days if all of its
    returns are undated. Days are encoded as bitmasks and combined per book with a bitwise OR, so
    overlapping loans need no sorting.
    """
    first_day = F.lit(last_day - timedelta(days - 1))
    end_offset = F.when(
        F.col("returned"), F.datediff("return_date", first_day)
    ).otherwise(days)
    loan_intervals = (
        with_parent_keys(with_first_return(library.loans, library.returns))
        .filter(F.col("issued_date") <= last_day)
        .select(
            "isbn",
            F.datediff("issued_date", first_day).alias("start"),
            end_offset.alias("end"),
        )
        .filter(F.col("end") > F.greatest("start", F.lit(0)))
    )
    day_counts = (
        F.bit_count(
            F.bit_or(
                _days_before_bitmask("end", offset)
                - _days_before_bitmask("start", offset)
            )
        )
        for offset in range(0, days, _DAYS_PER_WORD)
    )
    days_out = (
        loan_intervals.withColumn("end", F.least("end", F.lit(days)))
        .groupBy("isbn")
        .agg(sum(day_counts).alias("days_out"))
    )
    return (
        library.keys(BOOKS.name)
        .join(days_out, "isbn", "left")
        .fillna({"days_out": 0})
        .withColumn("utilization", F.col("days_out") / days)
    )


def _days_before_bitmask(day_col: str, offset: int) -> Column:
    """Return a one-word bitmask starting at `offset`, with a bit set per day before `day_col`."""
    return F.expr(
        f"shiftleft(1L, least(greatest({day_col} - {offset}, 0), {_DAYS_PER_WORD})) - 1"
    )


def top_books_per_category(library: Library, count: int = 3) -> DataFrame:
    """Return the most borrowed books per category and month, breaking ties by ascending ISBN."""
    monthly_counts = (
        with_parent_keys(library.loans)
        .dropna(subset="issued_date")
        .groupBy("isbn", month_start("issued_date").alias("issue_month"))
        .agg(F.count("*").alias("times_issued"))
        .join(library.books, "isbn")
    )
    group_cols = ["category", "issue_month"]
    top_books = top_per_group(
        monthly_counts, group_cols, [F.desc("times_issued"), "isbn"], count
    )
    return top_books.select(*group_cols, "place", "isbn", "book_title", "times_issued")


def return_condition(library: Library) -> DataFrame:
    """Count returns per category and `quality`, after removing exact duplicates."""
    normalized_quality = F.nullif(F.lower(F.trim("book_quality")), F.lit(""))
    quality = F.coalesce(normalized_quality, F.lit("unrecorded")).alias("quality")
    counts_per_loan = library.returns.distinct().groupBy("issued_id", quality).count()
    counts = write_scratch_table(
        with_category(join_on_loan(counts_per_loan, library.loans), library)
        .groupBy("category", "quality")
        .agg(F.sum("count").alias("return_count"))
    )
    # Quality is free text, so a category may have too many rows for one window partition.
    category_key = F.struct("category").alias("shelf")
    totals = counts.groupBy(category_key).agg(F.sum("return_count").alias("returns"))
    return (
        join_skewed(counts.select("*", category_key), totals, "shelf")
        .withColumn("category_share", F.col("return_count") / F.col("returns"))
        .select("category", "quality", "return_count", "category_share")
    )


def run_daily_open_loans(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 9, 1),
    last_day: date = CLOSING_DATE,
) -> DataFrame:
    """Report the daily number of open loans per category."""
    return daily_open_loans(Library.open(spark, data_dir), first_day, last_day)


def run_book_utilization(
    spark: SparkSession, data_dir: str, last_day: date = CLOSING_DATE, days: int = 365
) -> DataFrame:
    """Report each book's utilization over the last `days` days, to guide purchases and removals."""
    return book_utilization(Library.open(spark, data_dir), last_day, days)


def run_top_books_per_category(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """List each month's most borrowed books per category."""
    return top_books_per_category(Library.open(spark, data_dir), count)


def run_return_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the condition of returned books per category."""
    return return_condition(Library.open(spark, data_dir))
