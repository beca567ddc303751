"""Apply desk requests to the warehouse tables.

Each batch is committed as one warehouse version: new loans, new returns, book statuses, every
request's outcome and the last applied `seq`. A request that has an outcome is never reapplied, so
a job can be stopped and restarted at any point.

Every request gets exactly one outcome, even if it arrives after a higher `seq` was applied. Returns
processed on their own are order-independent, so a late one is applied. Where order matters, a late
request is 'quarantined' with the reason out_of_order and has no effect; its loan id stays unused,
so the desk can resubmit it under a new `seq`. `streaming.corrections` instead applies late requests
at their original position in the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.circulation.decisions import (
    HASHED_ISBN,
    ISSUE,
    RETURN,
    RETURN_ARGUMENTS,
    evaluate_issues,
    evaluate_request_log,
    evaluate_returns,
    filter_by_kind,
    route_by_availability,
)
from lendwright.circulation.reopening import IS_NEW, OutcomeLog, reevaluate_request_log
from lendwright.operators.constraints import conform_to_schema
from lendwright.operators.joins import union_all, with_key_hash
from lendwright.policy import AVAILABLE, OUT
from lendwright.schema import BOOKS, DESK_REQUESTS, LOANS, RETURNS
from lendwright.session import write_with_metrics
from lendwright.sources.library import Library, read_table, open_working_copy
from lendwright.sources.warehouse import Changes, Warehouse

DESK_OUTCOMES = "desk_outcomes"

# Issues and returns can be applied separately, so each procedure has its own high-water mark.
LAST_APPLIED_SEQ_KEY = "last_applied_seq"
OTHER = "other"
PROCEDURES = (ISSUE, RETURN, OTHER)

QUARANTINED = "quarantined"


def return_books(warehouse: Warehouse, requests: DataFrame) -> Changes:
    """Record the return requests that have no outcome yet, and mark their books available."""
    returns = filter_by_kind(requests, RETURN)
    unprocessed = union_all(
        [get_pending_requests(warehouse, returns), *_late(warehouse, returns)]
    )
    return _build_changes(
        warehouse, [evaluate_returns(Library.of(warehouse), unprocessed)], [RETURN]
    )


def issue_books(warehouse: Warehouse, requests: DataFrame) -> Changes:
    """Grant the first valid pending issue request for each available book."""
    issues = filter_by_kind(requests, ISSUE)
    pending = get_pending_requests(warehouse, issues)
    outcomes = evaluate_issues(
        Library.of(warehouse), pending, _get_used_loan_ids(warehouse)
    )
    return _build_changes(
        warehouse, [outcomes, *map(_quarantine, _late(warehouse, issues))], [ISSUE]
    )


def apply_circulation(
    warehouse: Warehouse, requests: DataFrame, into: OutcomeLog | None = None
) -> Changes:
    """Apply the pending issues and returns in `seq` order.

    Pass `into` to merge them into an already evaluated log. Books, loans and outcomes must first be
    rolled back to its `kept_seq`. The log's later requests are then reapplied too, but their
    returns are already recorded and are not appended again.
    """
    library = Library.of(warehouse)
    pending = get_pending_requests(warehouse, requests)
    if into is None:
        outcomes = evaluate_request_log(library, pending, _get_used_loan_ids(warehouse))
    else:
        outcomes = reevaluate_request_log(library, pending, into)
    return _build_changes(
        warehouse, [outcomes, *map(_quarantine, _late(warehouse, requests))], PROCEDURES
    )


def apply_in_batches(
    warehouse: Warehouse,
    requests: DataFrame,
    batches: int,
    stop_after: int | None = None,
) -> None:
    """Apply the pending requests in batches of about equal size, committing each.

    `stop_after` ends the run after that many batches; a later call resumes from there.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    quantiles = [step / batches for step in range(1, batches + 1)]
    upper_bounds = (
        get_pending_requests(warehouse, requests)
        .agg(F.percentile_approx("seq", quantiles))
        .first()[0]
    )
    if (
        upper_bounds is None
        and DESK_OUTCOMES in warehouse
        and not _late(warehouse, requests)
    ):
        return
    # The bounds are approximate, so the last batch takes all remaining requests.
    split_points = sorted(set(upper_bounds or []))[:-1]
    for batch in [
        *(requests.filter(F.col("seq") <= bound) for bound in split_points),
        requests,
    ][:stop_after]:
        warehouse.commit(apply_circulation(warehouse, batch))


def get_pending_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the requests after the last applied `seq`, using a filter that can be pushed down."""
    return (
        requests.filter(_is_pending(warehouse))
        if LAST_APPLIED_SEQ_KEY in warehouse.marks
        else requests
    )


def get_granted_loans(outcomes: DataFrame) -> DataFrame:
    """Return the loans created by granted requests, with their `seq` but no book title."""
    return outcomes.filter(F.col("outcome") == "issued").select(
        "seq",
        "issued_id",
        F.col("member_id").alias("issued_member_id"),
        F.col("requested_at").cast("date").alias("issued_date"),
        F.col("isbn").alias("issued_book_isbn"),
        F.col("emp_id").alias("issued_emp_id"),
    )


def book_demand(warehouse: Warehouse) -> DataFrame:
    """Return each book's current status and its counts of granted and refused issue requests."""
    was_issued = F.col("outcome") == "issued"
    demand = (
        filter_by_kind(warehouse.read(DESK_OUTCOMES), ISSUE)
        .groupBy("isbn")
        .agg(
            F.count_if(was_issued).alias("issues_granted"),
            F.count_if(~was_issued).alias("issues_refused"),
        )
    )
    books = warehouse.read(BOOKS.name).select("isbn", "status")
    return books.join(demand, "isbn", "left").fillna(0)


def _is_pending(warehouse: Warehouse) -> Column:
    kind = F.col("kind")
    predicates = {
        ISSUE: kind == ISSUE,
        RETURN: kind == RETURN,
        OTHER: ~kind.isin(ISSUE, RETURN),
    }
    for procedure, last_seq in warehouse.marks[LAST_APPLIED_SEQ_KEY].items():
        predicates[procedure] &= F.col("seq") > last_seq
    return predicates[ISSUE] | predicates[RETURN] | predicates[OTHER]


def _late(warehouse: Warehouse, requests: DataFrame) -> list[DataFrame]:
    """Return late requests (not pending, but with no outcome) as a list of zero or one frames."""
    if LAST_APPLIED_SEQ_KEY not in warehouse.marks:
        return []
    non_pending = requests.filter(~_is_pending(warehouse))
    min_seq, max_seq = non_pending.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return []
    processed = warehouse.read(DESK_OUTCOMES).filter(
        F.col("seq").between(min_seq, max_seq)
    )
    late_requests = non_pending.join(processed, "seq", "left_anti")
    return [] if late_requests.isEmpty() else [late_requests]


def _quarantine(requests: DataFrame) -> DataFrame:
    outcome_cols = {"outcome": F.lit(QUARANTINED), "reason": F.lit("out_of_order")}
    return requests.select(DESK_REQUESTS.columns).withColumns(outcome_cols)


def _get_used_loan_ids(warehouse: Warehouse) -> DataFrame | None:
    if DESK_OUTCOMES not in warehouse:
        return None
    issues = filter_by_kind(warehouse.read(DESK_OUTCOMES), ISSUE)
    return issues.filter(F.col("outcome") != QUARANTINED).select("issued_id")


def _build_changes(
    warehouse: Warehouse, outcome_dfs: list[DataFrame], procedures: Sequence[str]
) -> Changes:
    """Build the warehouse changes for the evaluated requests, skipping unaffected tables."""
    outcome = F.col("outcome")
    stage = partial(warehouse.stage, DESK_OUTCOMES)
    outcomes, distinct_outcomes, last_seq = write_with_metrics(
        union_all(outcome_dfs), F.collect_set(outcome), F.max("seq"), write=stage
    )
    seen_outcomes = set(distinct_outcomes)
    last_applied = dict(warehouse.marks.get(LAST_APPLIED_SEQ_KEY, {}))
    for procedure in procedures if seen_outcomes else ():
        last_applied[procedure] = max(last_seq, last_applied.get(procedure, last_seq))

    append, replace = {DESK_OUTCOMES: outcomes}, {}
    if "issued" in seen_outcomes:
        append[LOANS.name] = conform_to_schema(get_granted_loans(outcomes), LOANS)
    if seen_outcomes & {"returned", "unknown_loan"}:
        new_outcomes = (
            outcomes.filter(IS_NEW) if IS_NEW in outcomes.columns else outcomes
        )
        new_returns = new_outcomes.filter(
            outcome.isin("returned", "unknown_loan")
        ).select(
            *RETURN_ARGUMENTS, F.col("requested_at").cast("date").alias("return_date")
        )
        append[RETURNS.name] = conform_to_schema(new_returns, RETURNS)
    if seen_outcomes & {"issued", "returned"}:
        replace[BOOKS.name] = _with_final_status(Library.of(warehouse).books, outcomes)
    return Changes(
        replace=replace, append=append, marks={LAST_APPLIED_SEQ_KEY: last_applied}
    )


def _with_final_status(books: DataFrame, outcomes: DataFrame) -> DataFrame:
    latest_states = (
        with_key_hash(
            outcomes.filter(F.col("outcome").isin("issued", "returned")), "isbn"
        )
        .groupBy(HASHED_ISBN)
        .agg(F.max_by(F.col("outcome") == "issued", "seq").alias("is_out"))
    )
    is_out = F.col("is_out")
    status = F.when(is_out, OUT).when(~is_out, AVAILABLE).otherwise(F.col("status"))
    joined = with_key_hash(books, "isbn").join(latest_states, HASHED_ISBN, "left")
    return joined.withColumn("status", status).select(books.columns)


def run_route_by_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify issue requests by their book's stored status, without modifying any table."""
    requests = read_table(spark, data_dir, DESK_REQUESTS)
    return route_by_availability(Library.open(spark, data_dir), requests)


def run_return_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the return requests, and return their outcomes and messages."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    warehouse.commit(
        return_books(warehouse, read_table(spark, data_dir, DESK_REQUESTS))
    )
    outcomes = filter_by_kind(warehouse.read(DESK_OUTCOMES), RETURN)
    return outcomes.select("seq", "outcome", "isbn", "message")


def run_issue_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the issue requests, and return their outcomes and messages."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    warehouse.commit(issue_books(warehouse, read_table(spark, data_dir, DESK_REQUESTS)))
    return filter_by_kind(warehouse.read(DESK_OUTCOMES), ISSUE).select(
        "seq", "outcome", "message"
    )


def run_apply_circulation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the whole desk log in order, and return each request's outcome."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    warehouse.commit(
        apply_circulation(warehouse, read_table(spark, data_dir, DESK_REQUESTS))
    )
    return warehouse.read(DESK_OUTCOMES).select("seq", "kind", "outcome")


def run_resume_circulation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply and commit the desk log batch by batch, and return each book's status and demand.

    The job stops after every batch and resumes using only the committed state.
    """
    root = open_working_copy(spark, data_dir, out_dir).root
    requests = read_table(spark, data_dir, DESK_REQUESTS)
    for remaining in range(batches, 0, -1):
        apply_in_batches(Warehouse(spark, root), requests, remaining, stop_after=1)
    return book_demand(Warehouse(spark, root))
