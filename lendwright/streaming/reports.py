"""Reports updated incrementally from streams of loans and returns, which may arrive in any order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendwright.functions.dates import reporting_date
from lendwright.functions.money import total
from lendwright.operators.joins import semi_join_feed, union_all
from lendwright.operators.loans import join_parent, with_parent_keys
from lendwright.policy import CLOSING_DATE, GRACE_DAYS
from lendwright.reports.staff import branch_staff
from lendwright.schema import LOANS, RETURNS
from lendwright.session import materialize, write_scratch_table
from lendwright.sources.library import Library
from lendwright.sources.warehouse import Changes, Warehouse
from lendwright.streaming.sinks import KeyedTable, commit_each_batch
from lendwright.streaming.sources import DEFAULT_DELIVERIES, backfill

LIVE_BOOK_COUNTS = KeyedTable("live_book_counts", ("isbn",))
OVERDUE_ALERTS = KeyedTable("overdue_alerts", ("issued_id",))
LIVE_PERFORMANCE = "live_performance_report"
PERFORMANCE_FACTS = "performance_facts"


def keep_book_counts(
    warehouse: Warehouse, loans: DataFrame, library: Library
) -> DataStreamWriter:
    """Maintain the loan count and latest issue date per book, ignoring unknown ISBNs."""
    counts = (
        with_parent_keys(loans)
        .groupBy("isbn")
        .agg(F.count("*").alias("no_issued"), F.max("issued_date").alias("last_issued"))
    )

    def build_changes(batch: DataFrame) -> Changes:
        counts_with_titles = library.books.select("isbn", "book_title").join(
            batch, "isbn"
        )
        return LIVE_BOOK_COUNTS.upsert(warehouse, counts_with_titles)

    return commit_each_batch(counts, warehouse, LIVE_BOOK_COUNTS.name, build_changes)


def keep_branch_performance(
    warehouse: Warehouse, loans: DataFrame, returns: DataFrame, library: Library
) -> DataStreamWriter:
    """Incrementally maintain the branch performance report over all rows received so far.

    Each batch stores its facts by loan ID. Later batches look up only the IDs they contain and add
    the resulting deltas to the report.
    """
    staff = write_scratch_table(branch_staff(library))
    events = union_all(
        [
            with_parent_keys(loans).select("issued_id", "isbn", "emp_id"),
            returns.select("issued_id", "return_id", F.lit(True).alias("is_return")),
        ]
    )

    def build_changes(batch: DataFrame) -> Changes:
        new_loans = (
            batch.filter(F.isnull("is_return"))
            .transform(join_parent, library.books.select("isbn", "rental_price"), batch)
            .transform(join_parent, staff, batch)
            .select("issued_id", "branch_id", "rental_price")
        )
        new_returns = (
            batch.filter(F.col("is_return") & F.isnotnull("issued_id"))
            .groupBy("issued_id")
            .agg(
                F.count("*").alias("return_rows"), F.count("return_id").alias("returns")
            )
        )
        new_facts = materialize(union_all([new_loans, new_returns]))
        fact_dfs = [new_facts.withColumn("is_new", F.lit(True))]
        existing_report_dfs = []
        if PERFORMANCE_FACTS in warehouse:
            existing_facts = semi_join_feed(
                warehouse.read(PERFORMANCE_FACTS), batch, "issued_id"
            )
            fact_dfs.append(existing_facts.withColumn("is_new", F.lit(False)))
            existing_report_dfs.append(warehouse.read(LIVE_PERFORMANCE))
        report = (
            union_all(
                [_compute_performance_deltas(union_all(fact_dfs)), *existing_report_dfs]
            )
            .groupBy("branch_id")
            .agg(
                F.sum("number_book_issued").alias("number_book_issued"),
                F.sum("number_of_book_return").alias("number_of_book_return"),
                total("revenue").alias("revenue"),
            )
        )
        return Changes(
            replace={LIVE_PERFORMANCE: report}, append={PERFORMANCE_FACTS: new_facts}
        )

    return commit_each_batch(events, warehouse, LIVE_PERFORMANCE, build_changes)


def _compute_performance_deltas(facts: DataFrame) -> DataFrame:
    """Compute how much the new facts change each loan's contribution to the report."""
    is_old = ~F.col("is_new")
    was_counted = F.bool_or(is_old & F.isnotnull("branch_id")).cast("int")
    old_return_rows, old_returns = (
        F.sum(F.when(is_old, F.col(name)).otherwise(0))
        for name in ("return_rows", "returns")
    )
    min_rows = F.lit(1)
    issued_delta = F.greatest(
        F.sum("return_rows"), min_rows
    ) - was_counted * F.greatest(old_return_rows, min_rows)
    return (
        facts.fillna(0, ["return_rows", "returns"])
        .groupBy("issued_id")
        .agg(
            F.max("branch_id").alias("branch_id"),
            issued_delta.alias("number_book_issued"),
            (F.sum("returns") - was_counted * old_returns).alias(
                "number_of_book_return"
            ),
            (F.max("rental_price") * issued_delta).alias("revenue"),
        )
        .dropna(subset="branch_id")
    )


def keep_overdue_alerts(
    warehouse: Warehouse, loans: DataFrame, returns: DataFrame
) -> DataStreamWriter:
    """Maintain an alert for each loan that has an issue date and no return by its `due_date`.

    An alert is stored as soon as its loan arrives and is reported once the due date has passed (see
    `overdue_alerts`), so no timer event is needed. A return after the due date sets `cleared_on`;
    an on-time return deletes the alert, however late the record arrives.
    """
    due_date = F.date_add("issued_date", GRACE_DAYS).alias("due_date")
    events = union_all(
        [
            loans.dropna(subset="issued_date").select(
                "issued_id", "issued_member_id", due_date
            ),
            returns.select(
                "issued_id", F.col("return_date").alias("cleared_on")
            ).dropna(),
        ]
    )
    loan_states = events.groupBy("issued_id").agg(
        *(
            F.min(name).alias(name)
            for name in ("issued_member_id", "due_date", "cleared_on")
        )
    )

    def build_changes(batch: DataFrame) -> Changes:
        is_on_time = (F.col("cleared_on") <= F.col("due_date")).eqNullSafe(True)
        alerts_to_delete = None
        if OVERDUE_ALERTS.name in warehouse:
            alerts_to_delete = OVERDUE_ALERTS.read(
                warehouse, batch.filter(is_on_time).select("issued_id")
            )
        return OVERDUE_ALERTS.upsert(
            warehouse, batch.filter(~is_on_time), alerts_to_delete
        )

    known_loans = loan_states.dropna(subset="due_date")
    return commit_each_batch(known_loans, warehouse, OVERDUE_ALERTS.name, build_changes)


def overdue_alerts(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Return the stored alerts with a due date before `as_of`, which defaults to today."""
    return OVERDUE_ALERTS.read(warehouse).filter(
        F.col("due_date") < reporting_date(as_of)
    )


def run_stream_book_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream loans and return the running loan counts per book."""
    warehouse = Warehouse(spark, out_dir)
    library = Library.open(spark, data_dir)
    backfilled = backfill(
        warehouse, data_dir, [LOANS], keep_book_counts, num_deliveries, library=library
    )
    return LIVE_BOOK_COUNTS.read(backfilled)


def run_stream_branch_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream loans and returns into the branch performance report, and return it."""
    warehouse = Warehouse(spark, out_dir)
    library = Library.open(spark, data_dir)
    backfilled = backfill(
        warehouse,
        data_dir,
        [LOANS, RETURNS],
        keep_branch_performance,
        num_deliveries,
        library=library,
    )
    return backfilled.read(LIVE_PERFORMANCE)


def run_stream_overdue_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_deliveries: int = DEFAULT_DELIVERIES,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Stream loans and returns into overdue alerts, and return those due before `as_of`."""
    warehouse = Warehouse(spark, out_dir)
    backfilled = backfill(
        warehouse, data_dir, [LOANS, RETURNS], keep_overdue_alerts, num_deliveries
    )
    return overdue_alerts(backfilled, as_of)
