"""Incrementally merge late-arriving requests into an already evaluated log.

Requests affect each other only through a shared loan id or book. A late issue request may take an
id from later requests, so all requests with that id are revalidated. The books referenced by those
and by the late requests are affected, and their requests are re-evaluated. Changes propagate no
further, because an id counts as used regardless of its request's outcome.

Validation results are stored as annotations on each outcome, so other requests are joined to the
library tables only once. Re-evaluating an unaffected book is harmless, so a Bloom filter selects
the books, and the outcomes for all other books are copied without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.circulation.decisions import (
    ISSUE,
    build_book_events,
    evaluate_validated_requests,
    filter_by_kind,
    validate_requests,
    build_initial_availability_events,
)
from lendwright.operators.joins import (
    BloomFilter,
    flag_known_keys,
    is_broadcastable,
    union_all,
)
from lendwright.schema import BOOKS, DESK_REQUESTS, LOANS
from lendwright.session import write_with_metrics, write_scratch_table
from lendwright.sources.library import Library
from lendwright.sources.warehouse import ANNOTATION_PREFIX

# `loan_isbn` is the book of request `loan_seq`. A return's outcome includes that ISBN only if the
# loan was granted.
VALIDATION_COLUMN_TYPES = {
    "fault": "string",
    "on_shelf": "boolean",
    "stored": "boolean",
    "loan_seq": "long",
    "loan_isbn": "string",
}
IS_NEW = f"{ANNOTATION_PREFIX}is_new"


@dataclass(frozen=True)
class OutcomeLog:
    """The annotated `outcomes` so far. Those after `kept_seq` may still change.

    `stored_loans` holds the loans from before the log, `last_seq` is its last request and `books`
    is the resulting catalogue. The annotations are valid (`notes_hold`) only while members and
    employees are unchanged.
    """

    outcomes: DataFrame | None
    stored_loans: DataFrame
    books: DataFrame
    kept_seq: int | None
    last_seq: int | None
    notes_hold: bool


def reevaluate_request_log(
    library: Library, requests: DataFrame, log: OutcomeLog
) -> DataFrame:
    """Return the `evaluate_request_log` result for the new `requests` and those after `kept_seq`.

    `library` is the state at `kept_seq`. The result includes the validation annotations, with
    `IS_NEW` set on rows from `requests`.
    """
    seq = F.col("seq")
    new_requests = requests.withColumn(IS_NEW, F.lit(True))
    if log.kept_seq == log.last_seq:
        validated, _ = _validate_against_log(library, new_requests, log)
        to_evaluate = _resolve_loans_up_to(validated, F.lit(log.last_seq))
        return _evaluate_with_metadata(to_evaluate, build_book_events(to_evaluate))

    rolled_back = (
        log.outcomes
        if log.kept_seq is None
        else log.outcomes.filter(seq > log.kept_seq)
    )
    to_revalidate = rolled_back
    reusable = rolled_back.limit(0)
    if log.notes_hold:
        to_revalidate, reusable = _split_by_loan_ids(
            rolled_back, filter_by_kind(new_requests, ISSUE).filter(seq < log.last_seq)
        )
    unvalidated = union_all([new_requests, to_revalidate.select(DESK_REQUESTS.columns)])
    validated, late_count = _validate_against_log(library, unvalidated, log)

    book_key = F.coalesce("isbn", f"{ANNOTATION_PREFIX}loan_isbn")
    validated = validated.withColumn("book", book_key)
    reusable = reusable.withColumn("book", book_key)
    late_requests = validated.filter(seq <= log.last_seq).dropna(subset="book")
    affected_books = BloomFilter(
        late_requests, "book", feed_rows=late_count, saved=True
    )
    to_reevaluate = write_scratch_table(affected_books.passed(reusable))
    to_reevaluate = _outcomes_to_requests(to_reevaluate).withColumn(
        "disturbed", F.lit(True)
    )
    to_evaluate = union_all(
        [affected_books.flag(validated, "disturbed"), to_reevaluate]
    )

    # Affected books start from their state at `kept_seq`, all others from the end of the log.
    start_seq = F.when(F.col("disturbed"), F.lit(log.kept_seq)).otherwise(log.last_seq)
    on_shelf = F.when(F.col("on_shelf"), ~F.col("disturbed")).otherwise(
        F.col("on_shelf")
    )
    to_evaluate = _resolve_loans_up_to(to_evaluate, start_seq).withColumn(
        "on_shelf", on_shelf
    )
    initial_events = build_initial_availability_events(
        affected_books.passed(library.books.withColumn("book", F.col("isbn")))
    )
    events = write_scratch_table(
        union_all([build_book_events(to_evaluate), initial_events])
    )
    return union_all(
        [
            _evaluate_with_metadata(to_evaluate, events),
            affected_books.stopped(reusable).drop("book"),
        ]
    )


def _split_by_loan_ids(
    outcomes: DataFrame, issues: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `outcomes` into those that share a loan id with one of the `issues` and the rest."""
    loan_ids, id_count = write_with_metrics(
        issues.select("issued_id").dropna().distinct(), F.count("*")
    )
    bloom_filter = BloomFilter(loan_ids, "issued_id", feed_rows=id_count, saved=True)
    candidates = bloom_filter.passed(outcomes)
    if not is_broadcastable(loan_ids):
        # Materialize the candidates so the join's hot key detection does not rescan all outcomes.
        candidates = write_scratch_table(candidates)
    candidates = write_scratch_table(
        flag_known_keys(candidates, "issued_id", loan_ids, "shared", like=candidates)
    )
    unmatched = bloom_filter.stopped(outcomes).unionByName(
        candidates.filter(~F.col("shared")).drop("shared")
    )
    return candidates.filter("shared"), unmatched


def _validate_against_log(
    library: Library, requests: DataFrame, log: OutcomeLog
) -> tuple[DataFrame, int]:
    """Return the validated requests and the number of them at or before the log's `last_seq`.

    They are validated against the whole log, so the annotations stay valid after any rollback.
    """
    library = library.with_tables({LOANS.name: log.stored_loans, BOOKS.name: log.books})
    if log.outcomes is None:
        validated = validate_requests(library, requests, None).withColumn(
            "was_granted", F.lit(False)
        )
    else:
        used_ids = filter_by_kind(log.outcomes, ISSUE).select(
            "issued_id",
            F.col("isbn").alias("loan_isbn"),
            F.col("seq").alias("owner_seq"),
            (F.col("outcome") == "issued").alias("was_granted"),
        )
        validated = validate_requests(library, requests, used_ids)
    validation_cols = {name: F.col(name) for name in VALIDATION_COLUMN_TYPES}
    validation_cols["loan_isbn"] = F.when(F.isnotnull("loan_seq"), F.col("isbn"))
    validated, late_count = write_with_metrics(
        validated, F.count_if(F.col("seq") <= log.last_seq)
    )
    return (
        validated.withColumns(
            {
                ANNOTATION_PREFIX + name: validation_cols[name]
                for name in validation_cols
            }
        ),
        late_count,
    )


def _outcomes_to_requests(outcomes: DataFrame) -> DataFrame:
    validation_cols = {
        name: F.col(ANNOTATION_PREFIX + name) for name in VALIDATION_COLUMN_TYPES
    }
    return outcomes.withColumns(
        {
            **validation_cols,
            "isbn": F.col("book"),
            "thanks": F.when(F.col("kind") != ISSUE, F.col("message")),
            "was_granted": F.col("outcome") == "returned",
        }
    ).drop("outcome", "reason", "message")


def _resolve_loans_up_to(validated: DataFrame, start_seq: Column) -> DataFrame:
    """Treat loans requested up to `start_seq` as stored if granted, and otherwise as unknown."""
    is_resolved = F.col("loan_seq") <= start_seq
    return validated.withColumns(
        {
            "stored": F.when(is_resolved, F.col("was_granted")).otherwise(
                F.col("stored")
            ),
            "loan_seq": F.when(is_resolved, None).otherwise(F.col("loan_seq")),
        }
    )


def _evaluate_with_metadata(validated: DataFrame, events: DataFrame) -> DataFrame:
    return evaluate_validated_requests(
        validated,
        events,
        keep=[IS_NEW, *(ANNOTATION_PREFIX + name for name in VALIDATION_COLUMN_TYPES)],
    )
