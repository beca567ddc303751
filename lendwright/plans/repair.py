"""Maintenance entry point: ingest both feeds, repair the tables, and log the changes."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.maintenance.books import release_returned_books, upsert_books
from lendwright.maintenance.loans import append_offline_loans, backfill_loan_titles
from lendwright.maintenance.returns import (
    CONSOLIDATED_RETURNS,
    REJECTED_RETURNS,
    consolidate_returns,
)
from lendwright.operators.joins import aggregate_by_near_unique_key, union_all
from lendwright.schema import (
    BOOK_INTAKE,
    BOOKS,
    LOAN_INTAKE,
    LOANS,
    RETURNS,
    STORED_TABLES,
)
from lendwright.sources.library import (
    Library,
    read_raw_feed,
    read_table,
    open_working_copy,
)
from lendwright.sources.warehouse import Changes, Warehouse

REPAIR_LOG = "repair_log"
REMOVED_RETURNS = "removed_returns"
PROGRESS = "repair"

# Maps each repaired table to the key column that identifies its rows in the repair log.
ROW_KEYS = {BOOKS.name: "isbn", LOANS.name: "issued_id", RETURNS.name: "issued_id"}


def repair_library(
    warehouse: Warehouse, book_intake: DataFrame, loan_intake: DataFrame
) -> None:
    """Run the five repair steps in sequence and save a log of the net changes.

    Each step reads the output of the previous steps and is committed with a progress marker. An
    interrupted run resumes after the last committed step and still diffs against the warehouse
    version it originally started from.
    """
    repairs: list[Callable[[Library], Changes]] = [
        partial(upsert_books, intake=book_intake),
        partial(append_offline_loans, intake=loan_intake),
        backfill_loan_titles,
        _keep_consolidated_returns,
        release_returned_books,
    ]
    start_version, completed_steps = warehouse.marks.get(PROGRESS) or (
        warehouse.version,
        0,
    )
    for step, repair in enumerate(repairs[completed_steps:], start=completed_steps + 1):
        progress = Changes(marks={PROGRESS: [start_version, step]})
        warehouse.commit(repair(Library.of(warehouse)) | progress)
    before = Library.of(Warehouse(warehouse.spark, warehouse.root, start_version))
    diffs = (
        _diff_by_key(name, before.table(name), warehouse.read(name))
        for name in ROW_KEYS
    )
    warehouse.commit(
        Changes(replace={REPAIR_LOG: union_all(diffs)}, marks={PROGRESS: None})
    )


def _keep_consolidated_returns(library: Library) -> Changes:
    tables = consolidate_returns(library).replace
    return Changes(
        replace={RETURNS.name: tables[CONSOLIDATED_RETURNS].select(RETURNS.columns)},
        append={REMOVED_RETURNS: tables[REJECTED_RETURNS]},
    )


def _diff_by_key(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys whose row count or column values differ between `before` and `after`.

    `after` has at most one row per key, so a column has changed if and only if its value varies
    across the key's combined rows. A single aggregation detects this without a join.
    """

    def name_if_varying(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    key = ROW_KEYS[table]
    is_after, rows_before, rows_after = map(
        F.col, ("is_after", "rows_before", "rows_after")
    )
    changed = F.when(F.least(rows_before, rows_after) > 0, F.col("varying")).otherwise(
        F.array()
    )
    # Primary keys are never skewed, and the hot keys in returns are known from consolidation.
    skew_reference_df = before.limit(0) if key == STORED_TABLES[table].key else before
    comparison_df = aggregate_by_near_unique_key(
        union_all([before, after.withColumn("is_after", F.lit(True))]),
        key,
        F.count_if(is_after.isNull()).alias("rows_before"),
        F.count(is_after).alias("rows_after"),
        F.array_compact(F.array(*map(name_if_varying, before.drop(key).columns))).alias(
            "varying"
        ),
        like=skew_reference_df,
    )
    return comparison_df.select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("row_key"),
        rows_before,
        rows_after,
        changed.alias("changed_columns"),
    ).filter((rows_before != rows_after) | (F.size("changed_columns") > 0))


def run_repair_library(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest both feeds, repair titles, returns and availability, and return the repair log."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    loan_intake = read_raw_feed(spark, data_dir, LOAN_INTAKE)
    repair_library(warehouse, read_table(spark, data_dir, BOOK_INTAKE), loan_intake)
    return warehouse.read(REPAIR_LOG)
