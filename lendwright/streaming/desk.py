"""Streaming jobs for desk requests: circulation, hourly desk load and visit sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendwright.circulation.decisions import ISSUE, filter_by_kind
from lendwright.circulation.desk import (
    DESK_OUTCOMES,
    apply_circulation,
    get_granted_loans,
)
from lendwright.functions.dates import ntz_epoch_seconds
from lendwright.operators.joins import join_skewed, semi_join_feed, union_all
from lendwright.schema import DESK_REQUESTS
from lendwright.session import materialize
from lendwright.sources.library import Library, open_working_copy
from lendwright.sources.warehouse import Changes, Warehouse
from lendwright.streaming.sinks import KeyedTable, commit_each_batch
from lendwright.streaming.sources import DEFAULT_DELIVERIES, backfill

DESK_LOAD = KeyedTable("desk_load", ("branch_id", "window_start"))
DESK_CALLERS = "desk_callers"
MEMBER_VISITS = KeyedTable("member_visits", ("member_id", "visit_start"))
VISIT_BOOKS = "visit_books"

# Session gap: a request within this interval of the member's previous visit extends that visit.
VISIT_GAP = timedelta(minutes=30)


def keep_circulation(warehouse: Warehouse, requests: DataFrame) -> DataStreamWriter:
    """Apply issues and returns to the library tables. Batches must arrive in `seq` order."""
    return commit_each_batch(
        requests,
        warehouse,
        "circulation",
        lambda batch: apply_circulation(warehouse, batch),
    )


def keep_desk_load(
    warehouse: Warehouse, requests: DataFrame, library: Library
) -> DataStreamWriter:
    """Maintain issue request counts and exact distinct member counts per branch and hour.

    Request counts are stored per member, branch and hour, so each batch recomputes only the
    windows it affects.
    """
    window_key = F.struct(*DESK_LOAD.key).alias("desk_hour")

    def build_changes(batch: DataFrame) -> Changes:
        batch_counts = combined_counts = materialize(
            join_skewed(
                batch, library.employees.select("emp_id", "branch_id"), "emp_id", "left"
            )
            .groupBy("branch_id", F.window("requested_at", "1 hour"), "member_id")
            .agg(F.count("*").alias("requests"))
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )
        if DESK_CALLERS in warehouse:
            min_window_start = batch_counts.agg(
                F.min("window_start").cast("string")
            ).first()[0]
            is_recent = F.col("window_start") >= F.lit(min_window_start).cast(
                "timestamp_ntz"
            )
            recent_counts = (
                warehouse.read(DESK_CALLERS).filter(is_recent).select("*", window_key)
            )
            affected_counts = semi_join_feed(
                recent_counts, batch_counts.select(window_key), "desk_hour"
            )
            combined_counts = union_all([batch_counts, affected_counts])
        hourly_load = combined_counts.groupBy(*DESK_LOAD.key).agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("member_id").alias("distinct_members"),
        )
        return DESK_LOAD.upsert(warehouse, hourly_load) | Changes(
            append={DESK_CALLERS: batch_counts}
        )

    issues = filter_by_kind(requests, ISSUE).select(
        "requested_at", "member_id", "emp_id"
    )
    return commit_each_batch(issues, warehouse, DESK_LOAD.name, build_changes)


def keep_member_visits(warehouse: Warehouse, requests: DataFrame) -> DataStreamWriter:
    """Sessionize each member's issue requests into visits, split at gaps longer than `VISIT_GAP`.

    Requests are pre-aggregated into fixed time buckets (`slot`). A bucket is as long as the session
    gap, so its requests all belong to one visit, and even the busiest member has at most one row
    per bucket to sort. A late request can extend a visit or merge two visits.
    """

    def build_changes(batch: DataFrame) -> Changes:
        has_history = MEMBER_VISITS.name in warehouse
        intervals = batch.groupBy("member_id", "slot").agg(
            F.min("requested_at").alias("visit_start"),
            F.max("requested_at").alias("visit_end"),
            F.count("*").alias("requests"),
        )
        if has_history:
            intervals = union_all(
                [intervals, MEMBER_VISITS.read(warehouse, batch.select("member_id"))]
            )
        intervals = materialize(_with_merged_start(intervals))

        books = new_books = batch.select("member_id", "slot", "isbn").distinct()
        if has_history:
            min_bucket = (
                intervals.dropna(subset="slot")
                .agg(F.min(_time_bucket("merged_start")))
                .first()[0]
            )
            books = books.unionByName(
                warehouse.read(VISIT_BOOKS).filter(F.col("slot") >= min_bucket)
            )
        superseded_visits = intervals.filter(
            F.isnull("slot") & (F.col("visit_start") != F.col("merged_start"))
        )
        visit_changes = MEMBER_VISITS.upsert(
            warehouse, _get_changed_visits(intervals, books), superseded_visits
        )
        return visit_changes | Changes(append={VISIT_BOOKS: new_books})

    issues = (
        filter_by_kind(requests, ISSUE)
        .dropna(subset="member_id")
        .select(
            "member_id",
            "isbn",
            "requested_at",
            _time_bucket("requested_at").alias("slot"),
        )
    )
    return commit_each_batch(issues, warehouse, MEMBER_VISITS.name, build_changes)


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(
        ntz_epoch_seconds(F.col(timestamp_col)) / int(VISIT_GAP.total_seconds())
    ).cast("long")


def _with_merged_start(intervals: DataFrame) -> DataFrame:
    """Add the start time of the merged visit that contains each new bucket or stored visit."""
    member_window = Window.partitionBy("member_id").orderBy("visit_start", "slot")
    max_previous_end = F.max("visit_end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("visit_start") <= max_previous_end + F.lit(VISIT_GAP)
    new_visit_start = F.when(~is_within_gap.eqNullSafe(True), F.col("visit_start"))
    return intervals.withColumn("opening", new_visit_start).withColumn(
        "merged_start", F.max("opening").over(member_window)
    )


def _get_changed_visits(intervals: DataFrame, books: DataFrame) -> DataFrame:
    """Return the visits containing a new bucket, with distinct book counts over each whole visit."""
    return (
        intervals.groupBy("member_id", F.col("merged_start").alias("visit_start"))
        .agg(
            F.max("visit_end").alias("visit_end"),
            F.sum("requests").alias("requests"),
            F.count("slot").alias("new_slots"),
        )
        .filter(F.col("new_slots") > 0)
        .withColumn(
            "slot",
            F.explode(
                F.sequence(_time_bucket("visit_start"), _time_bucket("visit_end"))
            ),
        )
        .join(books, ["member_id", "slot"])
        .groupBy("member_id", "visit_start", "visit_end", "requests")
        .agg(F.count_distinct("isbn").alias("distinct_books"))
    )


def run_stream_circulation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the desk log through issue and return processing, and return the granted loans."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    backfilled = backfill(
        warehouse, data_dir, [DESK_REQUESTS], keep_circulation, num_deliveries
    )
    return get_granted_loans(backfilled.read(DESK_OUTCOMES))


def run_stream_desk_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the desk log and return the hourly load per branch, for staff planning."""
    warehouse = Warehouse(spark, out_dir)
    library = Library.open(spark, data_dir)
    backfilled = backfill(
        warehouse,
        data_dir,
        [DESK_REQUESTS],
        keep_desk_load,
        num_deliveries,
        library=library,
    )
    return DESK_LOAD.read(backfilled)


def run_stream_member_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the desk log and return the sessionized member visits."""
    warehouse = Warehouse(spark, out_dir)
    backfilled = backfill(
        warehouse, data_dir, [DESK_REQUESTS], keep_member_visits, num_deliveries
    )
    return MEMBER_VISITS.read(backfilled)
