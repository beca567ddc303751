"""Streaming circulation for late, out-of-order and duplicate desk requests.

A late request is applied in `seq` order, which can grant or revoke later loans. Each batch
therefore records a savepoint: a warehouse version and the highest `seq` in it. A batch rolls back
to the last savepoint before its earliest new request, replays the subsequent requests for books
affected by its late requests, and copies the other outcomes. An in-order batch processes only its
own requests. Neither the initially stored loans nor any returns are ever rewritten.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendwright.circulation.desk import (
    DESK_OUTCOMES,
    LAST_APPLIED_SEQ_KEY,
    apply_circulation,
)
from lendwright.circulation.reopening import IS_NEW, VALIDATION_COLUMN_TYPES, OutcomeLog
from lendwright.operators.joins import (
    is_broadcastable,
    prefilter_for_join,
    apply_bloom_filter,
)
from lendwright.schema import (
    BOOKS,
    DESK_DELIVERIES,
    DESK_REQUESTS,
    EMPLOYEES,
    LOANS,
    MEMBERS,
    RETURNS,
)
from lendwright.session import write_with_metrics, write_scratch_table
from lendwright.sources.library import Library, open_working_copy
from lendwright.sources.warehouse import Changes, Warehouse
from lendwright.streaming.sinks import commit_each_batch
from lendwright.streaming.sources import backfill

# One row per batch and seq, with the first delivery and the delivery count.
ARRIVALS = "desk_arrivals"
RECEIVED_REQUESTS = "received_requests"
FIRST_OUTCOMES = "first_outcomes"

SAVEPOINTS = "circulation_savepoints"
# A return is recorded whether or not it matches a loan, so late requests never roll back returns.
ROLLBACK_TABLES = (BOOKS.name, LOANS.name, DESK_OUTCOMES)
CORRECTED_TABLES = (BOOKS.name, LOANS.name, RETURNS.name, DESK_OUTCOMES)


class ExternalModificationError(RuntimeError):
    """Raised when another job has modified tables that the stream may need to roll back."""


def keep_corrected_circulation(
    warehouse: Warehouse, deliveries: DataFrame
) -> DataStreamWriter:
    """Maintain the library tables and outcomes as if all requests had arrived in `seq` order.

    Requests are deduplicated by `seq`, keeping the first delivery; later ones are only counted,
    even if they differ. The stream must be the only writer of books, loans and returns. Otherwise
    it raises `ExternalModificationError` rather than roll back another job's changes.
    """
    return commit_each_batch(
        deliveries,
        warehouse,
        "corrected_circulation",
        partial(_ingest_batch, warehouse),
        read_once=True,
    )


def get_request_histories(warehouse: Warehouse) -> DataFrame:
    """Return each request's delivery details, outcome after its own batch, and current outcome."""
    counts = (
        warehouse.read(ARRIVALS)
        .groupBy("seq")
        .agg(F.sum("deliveries").alias("deliveries"))
    )
    return (
        warehouse.read(RECEIVED_REQUESTS)
        .join(counts, "seq")
        .join(warehouse.read(FIRST_OUTCOMES), "seq")
        .join(warehouse.read(DESK_OUTCOMES).select("seq", "outcome"), "seq")
        .select(
            "seq", "kind", "batch_no", "deliveries", "late", "first_outcome", "outcome"
        )
    )


def _ingest_batch(warehouse: Warehouse, batch: DataFrame) -> Changes:
    savepoints = _load_savepoints(warehouse)
    first_delivery = F.min(
        F.struct("batch_no", "delivery_id", *DESK_REQUESTS.columns)
    ).alias("first")
    arrivals = batch.groupBy("seq").agg(
        first_delivery, F.count("*").alias("deliveries")
    )
    arrivals, arrival_count, *seq_range = write_with_metrics(
        arrivals.select("first.*", "deliveries"),
        F.count("*"),
        F.min("seq"),
        F.max("seq"),
        write=partial(warehouse.stage, ARRIVALS),
    )

    new_requests = arrivals
    received_dfs = (
        [warehouse.read(RECEIVED_REQUESTS)] if RECEIVED_REQUESTS in warehouse else []
    )
    for received in received_dfs:
        new_requests = new_requests.join(
            _find_candidate_duplicate_seqs(
                received, arrivals, arrival_count, seq_range
            ),
            "seq",
            "left_anti",
        )
    is_late = (
        (F.col("seq") < F.lit(savepoints[-1]["last_seq"]))
        .eqNullSafe(True)
        .alias("late")
    )
    new_requests, min_seq, max_seq = write_with_metrics(
        new_requests.select(*DESK_REQUESTS.columns, "batch_no", is_late),
        F.min("seq"),
        F.max("seq"),
        write=partial(warehouse.stage, RECEIVED_REQUESTS),
    )
    changes = Changes(append={ARRIVALS: arrivals, RECEIVED_REQUESTS: new_requests})
    if received_dfs and min_seq is None:
        return changes

    retained = [
        sp for sp in savepoints if sp["last_seq"] is None or sp["last_seq"] < min_seq
    ]
    outcome_log = _load_decided_log(warehouse, savepoints, len(retained))
    warehouse.rewind(retained[-1]["version"], ROLLBACK_TABLES, [LAST_APPLIED_SEQ_KEY])
    # Reference the books table's folders in the savepoint so they are not listed as unused.
    retained[-1] = retained[-1] | {"books": warehouse.folders(BOOKS.name)}
    circulation_changes = apply_circulation(
        warehouse, new_requests.select(DESK_REQUESTS.columns), into=outcome_log
    )

    new_outcomes = circulation_changes.append[DESK_OUTCOMES].filter(IS_NEW)
    first_outcomes = new_outcomes.select("seq", F.col("outcome").alias("first_outcome"))
    last_seq = max({max_seq, outcome_log.last_seq} - {None}, default=None)
    new_savepoint = {
        "version": warehouse.version + 1,
        "last_seq": last_seq,
        "people": _fingerprint_members_and_employees(warehouse),
    }
    marks = {SAVEPOINTS: [*retained, new_savepoint]}
    return (
        changes
        | circulation_changes
        | Changes(append={FIRST_OUTCOMES: first_outcomes}, marks=marks)
    )


def _find_candidate_duplicate_seqs(
    received: DataFrame, arrivals: DataFrame, arrival_count: int, seq_range: list
) -> DataFrame:
    """Return previously received seqs that are also in `arrivals`, allowing false positives."""
    seqs = prefilter_for_join(received.select("seq"), arrivals, "seq", seq_range)
    return (
        seqs
        if is_broadcastable(seqs)
        else write_scratch_table(
            apply_bloom_filter(seqs, arrivals, "seq", arrival_count)
        )
    )


def _load_decided_log(
    warehouse: Warehouse, savepoints: list[dict], num_retained: int
) -> OutcomeLog:
    """Load the stored outcome log, to be revised after the first `num_retained` savepoints."""
    initial_snapshot = Warehouse(
        warehouse.spark, warehouse.root, savepoints[0]["version"]
    )
    has_outcomes = DESK_OUTCOMES in warehouse
    return OutcomeLog(
        outcomes=(
            warehouse.read_with_notes(DESK_OUTCOMES, VALIDATION_COLUMN_TYPES)
            if has_outcomes
            else None
        ),
        stored_loans=Library.of(initial_snapshot).loans,
        books=Library.of(warehouse).books,
        kept_seq=savepoints[num_retained - 1]["last_seq"],
        last_seq=savepoints[-1]["last_seq"],
        notes_hold=all(
            sp.get("people") == _fingerprint_members_and_employees(warehouse)
            for sp in savepoints[num_retained:]
        ),
    )


def _fingerprint_members_and_employees(warehouse: Warehouse) -> str:
    """Return a hash that changes whenever a job writes to the members or employees table."""
    folders = [*warehouse.folders(MEMBERS.name), *warehouse.folders(EMPLOYEES.name)]
    return hashlib.sha256("\n".join(folders).encode()).hexdigest()


def _load_savepoints(warehouse: Warehouse) -> list[dict]:
    if SAVEPOINTS not in warehouse.marks:
        if LAST_APPLIED_SEQ_KEY in warehouse.marks:
            raise ExternalModificationError(
                "another job has applied desk requests to this warehouse"
            )
        return [{"version": warehouse.version, "last_seq": None}]
    savepoints = warehouse.marks[SAVEPOINTS]
    last_snapshot = Warehouse(
        warehouse.spark, warehouse.root, savepoints[-1]["version"]
    )
    for name in CORRECTED_TABLES:
        if warehouse.folders(name) != last_snapshot.folders(name):
            raise ExternalModificationError(
                f"another job has changed {name} since the last batch"
            )
    return savepoints


def run_stream_out_of_order_circulation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream desk uploads through issue and return processing, correcting for late requests."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    backfilled = backfill(
        warehouse, data_dir, [DESK_DELIVERIES], keep_corrected_circulation
    )
    return get_request_histories(backfilled)
