"""Reconcile saved reports against updated tables and compare lending policies."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lendwright.functions.dates import today
from lendwright.functions.money import coalesce_zero
from lendwright.maintenance.loans import append_offline_loans, delete_loan
from lendwright.operators.joins import union_all
from lendwright.plans.closing import refresh_saved_reports, build_saved_reports
from lendwright.policy import ACTIVE_MONTHS, CLOSING_DATE, DAILY_FINE, GRACE_DAYS
from lendwright.reports.members import active_members, member_fines
from lendwright.reports.saved import ACTIVE_MEMBERS, FINES
from lendwright.schema import LOAN_INTAKE, MONEY_TOTAL
from lendwright.sources.library import Library, read_raw_feed, open_working_copy
from lendwright.sources.warehouse import Changes, Warehouse

PROPOSED_PREFIX = "proposed_"


@dataclass(frozen=True)
class Policy:
    """Parameters for computing fines and member activity. Defaults to the current policy."""

    grace_days: int = GRACE_DAYS
    daily_fine: Decimal = DAILY_FINE
    months: int = ACTIVE_MONTHS


def find_stale_metrics(
    library: Library, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Return the saved report metrics that differ from those recomputed from `library` at `as_of`.

    A value is null if the row is missing on that side. The comparison is null-safe: null equals
    null and differs from 0.
    """
    metric_dfs = []
    for name, current_report in build_saved_reports(library, as_of).items():
        metric_dfs.append(_unpivot_metrics(name, warehouse.read(name), "saved_value"))
        metric_dfs.append(_unpivot_metrics(name, current_report, "current_value"))
    return (
        union_all(metric_dfs)
        .groupBy("report_name", "row_key", "measure")
        .agg(
            *(
                F.max(value_col).alias(value_col)
                for value_col in ("saved_value", "current_value")
            )
        )
        .filter(~F.col("saved_value").eqNullSafe(F.col("current_value")))
    )


def compare_policies(
    library: Library, warehouse: Warehouse, proposed: Policy, as_of: date | None = None
) -> DataFrame:
    """Save fines and active members under both policies, and return the affected members.

    Tables and columns for the `proposed` policy are prefixed with `proposed_`. Metrics with no
    contributing rows are 0.
    """
    as_of = as_of or today(warehouse.spark)
    reports = {}
    for prefix, policy in (("", Policy()), (PROPOSED_PREFIX, proposed)):
        reports[prefix + FINES] = member_fines(
            library, as_of, policy.grace_days, policy.daily_fine
        )
        reports[prefix + ACTIVE_MEMBERS] = active_members(library, as_of, policy.months)
    warehouse.commit(Changes(replace=reports))

    metric_dfs, aggregations, metric_cols = [], [], {}
    for prefix in ("", PROPOSED_PREFIX):
        metric_cols[prefix] = [
            prefix + name for name in ("overdue_books", "total_fines", "recent_loans")
        ]
        overdue_col, fines_col, recent_col = metric_cols[prefix]
        fines = warehouse.read(prefix + FINES).drop("total_issued")
        metric_dfs.append(fines.toDF("member_id", overdue_col, fines_col))
        metric_dfs.append(
            warehouse.read(prefix + ACTIVE_MEMBERS).withColumn(recent_col, F.lit(1))
        )
        aggregations.append(F.coalesce(F.sum(overdue_col), F.lit(0)).alias(overdue_col))
        aggregations += [
            coalesce_zero(F.sum(fines_col)).alias(fines_col),
            F.count(recent_col).alias(recent_col),
        ]
    metrics = union_all(metric_dfs).groupBy("member_id").agg(*aggregations)
    return metrics.filter(
        F.struct(*metric_cols[""]) != F.struct(*metric_cols[PROPOSED_PREFIX])
    )


def _unpivot_metrics(report_name: str, report: DataFrame, value_col: str) -> DataFrame:
    """Unpivot a report's numeric columns. If it has none, use the row count per key as `rows`."""
    key = report.columns[0]
    metric_cols = [
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    ]
    if not metric_cols:
        report, metric_cols = report.groupBy(key).agg(F.count("*").alias("rows")), [
            "rows"
        ]
    values = (F.col(column).cast(MONEY_TOTAL) for column in metric_cols)
    metrics = report.select(
        F.lit(report_name).alias("report_name"), F.col(key).alias("row_key"), *values
    )
    return metrics.unpivot(
        ["report_name", "row_key"], metric_cols, "measure", value_col
    )


def run_audit_saved_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
    issued_id: str = "IS104",
) -> DataFrame:
    """Save the four reports, delete one loan, append offline loans, and return the stale metrics."""
    as_of = as_of or today(spark)
    warehouse = open_working_copy(spark, data_dir, out_dir)
    refresh_saved_reports(Library.of(warehouse), warehouse, as_of)
    warehouse.commit(delete_loan(Library.of(warehouse), issued_id))
    offline_loans = read_raw_feed(spark, data_dir, LOAN_INTAKE)
    warehouse.commit(append_offline_loans(Library.of(warehouse), offline_loans))
    return find_stale_metrics(Library.of(warehouse), warehouse, as_of)


def run_compare_lending_policies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
    grace_days: int = 21,
    daily_fine: Decimal = Decimal("0.25"),
    months: int = 12,
) -> DataFrame:
    """Return the members affected by a different grace period, daily fine and activity window."""
    library = Library.open(spark, data_dir)
    proposed = Policy(grace_days, daily_fine, months)
    return compare_policies(library, Warehouse(spark, out_dir), proposed, as_of)
