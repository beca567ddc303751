"""Monthly loan forecasts per category."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import (
    month_number_to_date,
    month_number,
    month_number_of_date,
)
from lendwright.operators.loans import with_parent_keys
from lendwright.session import materialize
from lendwright.sources.library import Library

# Number of recent months used to compute year-over-year growth.
TREND_MONTHS = 6

# Pseudocount, in loans, for smoothing a category's seasonality towards the overall seasonality.
PRIOR_LOANS = 150


def forecast_category_loans(
    library: Library, first_month: date, months: int = 6
) -> DataFrame:
    """Return `forecast_loans` and `actual_loans` to date per category, for up to twelve `months`.

    The overall total is a seasonal naive forecast scaled by recent growth, then allocated to
    categories by share and seasonality. Only loans issued before `first_month` affect the forecast.
    """
    if not 1 <= months <= 12:
        raise ValueError("a forecast covers one to twelve months")
    start = month_number_of_date(first_month)
    month, loans = F.col("month"), F.col("loans")
    monthly_loans = materialize(
        with_parent_keys(library.loans)
        .groupBy("isbn", month_number("issued_date").alias("month"))
        .count()
        .join(library.books, "isbn")
        .dropna(subset=["category", "month"])
        .groupBy("category", "month")
        .agg(F.sum("count").alias("loans"))
    )
    history = monthly_loans.filter(month.between(start - 24, start - 1))
    totals = dict(history.groupBy("month").agg(F.sum("loans")).collect())
    shares = (
        monthly_loans.filter(month < start)
        .groupBy("category")
        .agg(
            _category_share(totals, start - 12).alias("share"),
            _category_share(totals, start - 24).alias("usual"),
        )
        .withColumn(
            "month", F.explode(F.sequence(F.lit(start), F.lit(start + months - 1)))
        )
    )

    # Each historical month contributes to its own calendar month and the two adjacent months.
    target_month = F.explode(
        F.array(*(F.pmod(month + offset - start, 12) + start for offset in (-1, 0, 1)))
    )
    seasonal_counts = (
        history.withColumn("month", target_month)
        .groupBy("category", "month")
        .sum("loans")
    )
    seasonal_totals = [
        float(
            sum(
                count
                for past_month, count in totals.items()
                if (past_month - future_month) % 12 in (11, 0, 1)
            )
        )
        for future_month in range(start, start + 12)
    ]
    expected = F.col("usual") * F.lit(seasonal_totals)[month - start]
    seasonal_index = (F.col("in_season") + PRIOR_LOANS) / (expected + PRIOR_LOANS)
    forecast = (
        F.lit(_forecast_totals(totals, start))[month - start]
        * F.col("share")
        * seasonal_index
    )
    return (
        shares.join(monthly_loans, ["category", "month"], "left")
        .join(
            seasonal_counts.toDF("category", "month", "in_season"),
            ["category", "month"],
            "left",
        )
        .fillna(0)
        .select(
            "category",
            month_number_to_date(month).alias("issue_month"),
            loans.alias("actual_loans"),
            forecast.alias("forecast_loans"),
        )
    )


def _category_share(totals: Mapping[int, int], since: int) -> Column:
    """Return a category's share of all loans from month `since` onwards."""
    total = sum(count for month, count in totals.items() if month >= since)
    return F.sum(F.when(F.col("month") >= since, F.col("loans")).otherwise(0)) / max(
        total, 1
    )


def _forecast_totals(totals: Mapping[int, int], start: int) -> list[float]:
    """Forecast twelve monthly totals from `start`. Use the recent mean if last year is missing."""
    history_start = min(totals, default=start - 1)
    recent_months = range(max(start - TREND_MONTHS, history_start), start)
    recent_mean = sum(totals.get(month, 0) for month in recent_months) / len(
        recent_months
    )
    comparable_months = [
        month for month in recent_months if month - 12 >= history_start
    ]
    current_total = sum(totals.get(month, 0) for month in comparable_months)
    prior_year_total = sum(totals.get(month - 12, 0) for month in comparable_months)
    growth = current_total / prior_year_total if prior_year_total else 1.0
    return [
        (
            totals.get(month - 12, 0) * growth
            if month - 12 >= history_start
            else recent_mean
        )
        for month in range(start, start + 12)
    ]


def run_forecast_category_loans(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 3, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast each category's monthly loans, for purchasing and budgeting."""
    return forecast_category_loans(Library.open(spark, data_dir), first_month, months)
