"""Approximate aggregations that shuffle kilobyte-sized mergeable sketches instead of raw rows."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import (
    month_number_to_date,
    month_number,
    month_number_of_date,
)
from lendwright.operators.joins import union_all
from lendwright.operators.loans import (
    with_category,
    with_first_return,
    with_parent_keys,
)
from lendwright.policy import ACTIVE_MONTHS, CLOSING_DATE
from lendwright.schema import LOANS
from lendwright.sources.library import Library

# 2^14 HyperLogLog buckets: a standard error of about 0.8% in distinct counts.
DISTINCT_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
DURATION_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Number of intermediate groups in the two-stage merge of per-partition frequent-items sketches.
MERGE_GROUPS = 256


def approx_active_members(
    library: Library, last_month: date, months: int, window_months: int = ACTIVE_MONTHS
) -> DataFrame:
    """Return rolling loan counts and approximate distinct borrowers at each month end.

    One HLL sketch is built per month, then sketches are merged over the trailing `window_months`.
    """
    end_month = month_number_of_date(last_month)
    start_month = end_month - months + 1
    date_range = month_number_to_date(
        F.lit(start_month - window_months + 1)
    ), F.last_day(F.lit(last_month))
    window_ends = F.sequence("month", F.col("month") + (window_months - 1))
    monthly = (
        with_parent_keys(
            library.loans.filter(F.col("issued_date").between(*date_range))
        )
        .groupBy(month_number("issued_date").alias("month"))
        .agg(F.count("*").alias("loans"), _hll_sketch("member_id").alias("sketch"))
        .withColumn("month", F.explode(window_ends))
        .filter(F.col("month").between(start_month, end_month))
    )
    calendar = monthly.sparkSession.range(
        start_month, end_month + 1, numPartitions=1
    ).toDF("month")
    return (
        union_all([monthly, calendar])
        .groupBy(F.last_day(month_number_to_date(F.col("month"))).alias("month_end"))
        .agg(
            F.sum("loans").alias("loans"),
            _estimate_distinct_count("sketch").alias("active_members"),
        )
        .fillna(0)
    )


def approx_category_borrowers(library: Library) -> DataFrame:
    """Return loan counts and approximate distinct borrowers per category and year.

    Loans with no issue date are excluded. A null `loan_year` marks the total across all years.
    """
    yearly = (
        with_category(library.loans.dropna(subset="issued_date"), library)
        .groupBy("category", F.year("issued_date").alias("loan_year"))
        .agg(F.count("*").alias("loans"), _hll_sketch("member_id").alias("sketch"))
    )
    return (
        yearly.withColumn("loan_year", F.explode(F.array("loan_year", F.lit(None))))
        .groupBy("category", "loan_year")
        .agg(
            F.sum("loans").alias("loans"),
            _estimate_distinct_count("sketch").alias("borrowers"),
        )
    )


def approx_loan_durations(library: Library) -> DataFrame:
    """Estimate per-category quantiles of loan duration, in days from issue to first return."""
    duration = F.datediff("return_date", "issued_date")
    returned_loans = with_first_return(library.loans, library.returns).filter(
        duration >= 0
    )
    quantiles = F.percentile_approx(
        duration, list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_category(returned_loans, library)
        .groupBy("category")
        .agg(
            F.count("*").alias("returned_loans"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ),
        )
    )


def approx_dominant_keys(library: Library, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: member, book and employee keys with at least `min_share` of all loans.

    Counts are estimates, with sketches sized to keep the error below `min_share / 4` of all loans.
    Filtering at `0.75 * min_share` therefore includes every heavy hitter and excludes every key
    whose true share is below `min_share / 2`.
    """
    # A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
    max_items_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    key_cols = [foreign_key.column for foreign_key in LOANS.foreign_keys]

    def call_top_k(operation: str, column: Column | str, size: int) -> Column:
        return F.call_function(f"approx_top_k_{operation}", column, F.lit(size))

    partial_sketches = library.loans.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("loans"),
        *(
            call_top_k("accumulate", name, max_items_tracked).alias(name)
            for name in key_cols
        ),
    )
    merged = (
        partial_sketches.unpivot("loans", key_cols, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("loans").alias("loans"),
            call_top_k("combine", "sketch", max_items_tracked).alias("sketch"),
        )
    )
    return (
        merged.select(
            "column_name", "loans", F.inline(call_top_k("estimate", "sketch", top_k))
        )
        .filter(
            F.isnotnull("item") & (F.col("count") >= 0.75 * min_share * F.col("loans"))
        )
        .select("column_name", "item", "count")
        .toDF("column_name", "key_value", "estimated_loans")
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first so that empty strings, which the sketch would skip, are counted.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), DISTINCT_PRECISION
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True))


def run_approx_active_members(
    spark: SparkSession,
    data_dir: str,
    last_month: date = CLOSING_DATE,
    months: int = 36,
) -> DataFrame:
    """Estimate the number of active members at each month end."""
    return approx_active_members(Library.open(spark, data_dir), last_month, months)


def run_approx_category_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct borrowers per category."""
    return approx_category_borrowers(Library.open(spark, data_dir))


def run_approx_loan_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 loan durations per category."""
    return approx_loan_durations(Library.open(spark, data_dir))


def run_approx_dominant_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter member, book and employee keys in the loans table."""
    return approx_dominant_keys(Library.open(spark, data_dir), share)
