"""Period-end workflows: refreshing the saved reports and billing fines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.circulation.desk import apply_circulation
from lendwright.functions.dates import today
from lendwright.functions.money import coalesce_zero
from lendwright.operators.joins import union_all
from lendwright.policy import BILLING_DATE, CLOSING_DATE
from lendwright.reports.catalogue import book_loan_counts
from lendwright.reports.members import active_members, member_fines
from lendwright.reports.saved import (
    ACTIVE_MEMBERS,
    BOOK_COUNTS,
    FINES,
    PERFORMANCE_REPORT,
)
from lendwright.reports.staff import branch_performance
from lendwright.schema import DESK_REQUESTS
from lendwright.sources.library import Library, read_table, open_working_copy
from lendwright.sources.warehouse import Changes, Warehouse


def build_saved_reports(library: Library, as_of: date | None) -> dict[str, DataFrame]:
    """Build the four reports that are saved as tables, keyed by table name."""
    return {
        BOOK_COUNTS: book_loan_counts(library),
        PERFORMANCE_REPORT: branch_performance(library),
        ACTIVE_MEMBERS: active_members(library, as_of),
        FINES: member_fines(library, as_of),
    }


def refresh_saved_reports(
    library: Library, warehouse: Warehouse, as_of: date | None = None
) -> None:
    """Rebuild all four saved reports in one commit, as of the given date (today by default)."""
    warehouse.commit(
        Changes(replace=build_saved_reports(library, as_of or today(warehouse.spark)))
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and a control total for each saved report."""
    totals = {
        BOOK_COUNTS: F.sum("no_issued"),
        PERFORMANCE_REPORT: F.sum("revenue"),
        ACTIVE_MEMBERS: F.count_distinct("member_id"),
        FINES: F.sum("total_fines"),
    }
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            coalesce_zero(total).alias("total"),
        )
        for name, total in totals.items()
    )


def close_circulation_period(
    warehouse: Warehouse, requests: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Apply the pending desk requests, then save and return the recomputed fines."""
    warehouse.commit(apply_circulation(warehouse, requests))
    return warehouse.save(
        FINES, member_fines(Library.of(warehouse), as_of), overwrite=True
    )


def run_refresh_saved_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Rebuild the four saved reports and return their control totals."""
    warehouse = Warehouse(spark, out_dir)
    refresh_saved_reports(Library.open(spark, data_dir), warehouse, as_of)
    return control_totals(warehouse)


def run_close_circulation_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = BILLING_DATE,
) -> DataFrame:
    """Apply the desk request log, then save and return the resulting fines."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    return close_circulation_period(
        warehouse, read_table(spark, data_dir, DESK_REQUESTS), as_of
    )
