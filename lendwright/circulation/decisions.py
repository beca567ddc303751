"""Compute each desk request's outcome, as if requests were processed one by one in `seq` order.

An issue is 'unavailable' unless its book is marked available at that point. Otherwise it is
'rejected' if it fails validation, or 'issued', which marks the book as on loan. A return with text
over the length limit is 'rejected'. Otherwise it is 'returned' if its loan exists by then, which
marks that loan's book available even on a repeated return, or 'unknown_loan'. Requests of any other
kind are 'ignored'.

Every `evaluate_*` function returns the requests with `outcome`, the rejection `reason` and the
`message` for the member. On a return, `isbn` is that of the returned loan. `used_ids` are the loan
ids on issue requests from earlier batches: an id counts as used regardless of the outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.functions.text import within_max_length, format_notice
from lendwright.operators.chains import LINKS_PER_TASK, reachable
from lendwright.operators.joins import (
    flag_known_keys,
    find_hot_keys,
    is_broadcastable,
    join_skewed,
    apply_bloom_filter,
    union_all,
    with_key_hash,
)
from lendwright.operators.ordered import accumulate, first_per_group
from lendwright.policy import (
    AVAILABLE,
    ISSUED_NOTICE,
    RETURNED_NOTICE,
    UNAVAILABLE_NOTICE,
)
from lendwright.schema import DESK_REQUESTS, EMPLOYEES, LOANS, MEMBERS, RETURNS
from lendwright.session import materialize, write_with_metrics, write_scratch_table
from lendwright.sources.library import Library

ISSUE = "issue"
RETURN = "return"
RETURN_ARGUMENTS = ("return_id", "issued_id", "book_quality")
HASHED_ISBN = ["isbn_hash", "isbn"]
LEAST_SEQ = -(2**63)


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(F.col("kind") == kind)


def route_by_availability(library: Library, requests: DataFrame) -> DataFrame:
    """Return issue requests with the stored book status and a `route`: available or unavailable."""
    route = F.when(F.col("status") == AVAILABLE, "available").otherwise("unavailable")
    books = library.books.select("isbn", "book_title", "status")
    joined = join_skewed(
        filter_by_kind(requests, ISSUE).select("seq", "isbn"), books, "isbn", "left"
    )
    return joined.select("seq", *books.columns, route.alias("route"))


def evaluate_returns(library: Library, requests: DataFrame) -> DataFrame:
    """Evaluate only the return requests, against the stored loans. Their order does not matter."""
    returns = filter_by_kind(requests, RETURN)
    joined = join_skewed(
        returns, _prefilter_stored_loans(library, returns), "issued_id", "left"
    )
    derived_cols = {
        "isbn": F.col("loan_isbn"),
        "fault": _return_rejection_reason(),
        "thanks": _return_message(),
    }
    return _format_outcomes(
        joined.withColumns(derived_cols), _return_outcome(F.col("stored"))
    )


def evaluate_issues(
    library: Library, requests: DataFrame, used_ids: DataFrame | None = None
) -> DataFrame:
    """Evaluate only the issue requests, granting the first valid one for each available book."""
    validated = validate_requests(library, filter_by_kind(requests, ISSUE), used_ids)
    # Issue messages contain no title, so the loan title column can be pruned from the scan.
    issues = materialize(validated.withColumn("thanks", F.lit(None).cast("string")))
    first_valid_issues = (
        issues.filter(F.col("on_shelf") & F.isnull("fault"))
        .groupBy("isbn")
        .agg(F.min("seq").alias("winner"))
    )
    outcome = (
        F.when(F.col("seq") == F.col("winner"), "issued")
        .when(F.coalesce(F.col("seq") < F.col("winner"), "on_shelf"), "rejected")
        .otherwise("unavailable")
    )
    return _format_outcomes(
        join_skewed(issues, first_valid_issues, "isbn", "left", like=requests), outcome
    )


def evaluate_request_log(
    library: Library,
    requests: DataFrame,
    used_ids: DataFrame | None = None,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Evaluate a log of issues and returns, where each request sees the effects of earlier ones.

    Requests are not replayed sequentially per book, because the log may be heavily skewed towards
    one book. After any valid issue request the book is on loan, whether or not that request was
    granted. Valid issue requests therefore split a book's log into segments (the `turn` column),
    and the request that ends a segment is granted if and only if the book is released during that
    segment. A return of a loan from this log releases the book only if that loan's request was
    granted, so finding the granted requests is a graph reachability problem.
    """
    validated = write_scratch_table(validate_requests(library, requests, used_ids))
    return evaluate_validated_requests(
        validated, build_book_events(validated), links_per_task
    )


def evaluate_validated_requests(
    validated: DataFrame,
    events: DataFrame,
    links_per_task: int = LINKS_PER_TASK,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Evaluate validated requests against their books' `events`, retaining the `keep` columns."""
    events = _with_issue_request_seq(events)
    if not is_broadcastable(events):
        # Find the hot ISBNs for segment assignment and the hot requests for both joins in one pass.
        find_hot_keys(events, [HASHED_ISBN, ["request"]])
    release_candidates, invalid_issues = _assign_turns(events)
    # Books with colliding hashes share a chain but no nodes, so they cannot affect each other.
    links = release_candidates.dropna(subset="turn").select(
        "isbn_hash", "loan_seq", "turn"
    )
    granted = reachable(links, links_per_task)

    seqs_by_flag = {
        "granted": granted,
        "found_book": _find_invalid_issues_after_release(
            invalid_issues, release_candidates, granted, events
        ),
    }
    request_flags = union_all(
        seqs_by_flag[flag].toDF("request").withColumn(flag, F.lit(True))
        for flag in seqs_by_flag
    )
    keyed_requests = _with_issue_request_seq(
        validated.withColumn("loan_seq", F.when(_may_release_book(), F.col("loan_seq")))
    )
    flagged = join_skewed(keyed_requests, request_flags, "request", "left", like=events)
    outcome = (
        F.when(
            F.col("kind") == RETURN, _return_outcome(F.col("stored") | F.col("granted"))
        )
        .when(F.col("kind") != ISSUE, "ignored")
        .when(F.col("granted"), "issued")
        .when(F.col("found_book"), "rejected")
        .otherwise("unavailable")
    )
    return _format_outcomes(flagged, outcome, keep)


def build_book_events(validated: DataFrame) -> DataFrame:
    """Build events from issue requests for known books and returns that may release a book."""
    is_issue = F.col("kind") == ISSUE
    return with_key_hash(
        validated.filter(F.isnotnull("on_shelf") | _may_release_book()), "isbn"
    ).select(
        *HASHED_ISBN,
        "seq",
        "loan_seq",
        "on_shelf",
        (~is_issue).alias("is_chance"),
        F.when(is_issue & F.isnull("fault"), F.col("seq")).alias("ends_turn"),
    )


def build_initial_availability_events(books: DataFrame) -> DataFrame:
    """Build a release event for each available book, ordered before any request."""
    available = with_key_hash(
        books.filter(F.col("status") == AVAILABLE), "isbn"
    ).select(HASHED_ISBN)
    return available.withColumns({"seq": F.lit(LEAST_SEQ), "is_chance": F.lit(True)})


def _prefilter_stored_loans(
    library: Library, requests: DataFrame, count: int | None = None
) -> DataFrame:
    """Prefilter loans to those the requests reference. Bloom filter false positives may remain."""
    return apply_bloom_filter(library.loans, requests, "issued_id", count).select(
        "issued_id",
        F.col("issued_book_isbn").alias("loan_isbn"),
        F.col("issued_book_name").alias("title"),
        F.lit(True).alias("stored"),
    )


def _resolve_loan_id_owners(
    library: Library, requests: DataFrame, count: int | None, used_ids: DataFrame | None
) -> DataFrame:
    """Pick each loan id's owner: a `stored` loan, else a prior batch, else request `owner_seq`."""
    issues = filter_by_kind(requests, ISSUE).select("issued_id", "isbn", "seq")
    stored_loans = _prefilter_stored_loans(library, requests, count)
    candidates = [stored_loans, issues.toDF("issued_id", "loan_isbn", "owner_seq")]
    if used_ids is not None:
        candidates.append(apply_bloom_filter(used_ids, requests, "issued_id", count))
    precedence = [F.desc_nulls_last("stored"), F.asc_nulls_first("owner_seq")]
    return first_per_group(union_all(candidates), ["issued_id"], precedence)


def validate_requests(
    library: Library, requests: DataFrame, used_ids: DataFrame | None
) -> DataFrame:
    """Add the validation and lookup columns that can be computed without replaying the log.

    `fault` holds the validation error, if any. Issues get `on_shelf`, the book's initial
    availability, which is null for an unknown book. Returns get the `thanks` message, the loan's
    `isbn`, and whether that loan is `stored` or comes from the earlier request `loan_seq`.

    `used_ids` may give each request's seq as `owner_seq` and its book as `loan_isbn`. Those rows
    then count as part of this log, and their extra columns are added to requests whose id they own.
    """
    availability = library.books.select(
        "isbn", F.col("status").eqNullSafe(AVAILABLE).alias("on_shelf")
    )
    members = library.keys(MEMBERS.name)
    employees = library.keys(EMPLOYEES.name)
    is_issue = F.col("kind") == ISSUE
    is_return = F.col("kind") == RETURN
    request_count = issue_count = None
    if not is_broadcastable(library.loans):
        # Compute the row counts that size all four Bloom filters in one pass.
        request_count, issue_count = requests.agg(
            F.count("*"), F.count_if(is_issue)
        ).first()
    owners = _resolve_loan_id_owners(library, requests, request_count, used_ids)
    issues = with_key_hash(requests.filter(is_issue), "isbn")
    if not is_broadcastable(issues):
        # Find the hot keys for all three joins in one pass.
        find_hot_keys(issues, [["member_id"], ["emp_id"], HASHED_ISBN])
    members = apply_bloom_filter(members, issues, "member_id", issue_count)
    availability = apply_bloom_filter(availability, issues, "isbn", issue_count)
    enriched = flag_known_keys(
        issues, "member_id", members, "member_known", like=issues
    )
    enriched = flag_known_keys(
        enriched, "emp_id", employees, "employee_known", like=issues
    )
    enriched = join_skewed(
        enriched, with_key_hash(availability, "isbn"), HASHED_ISBN, "left", like=issues
    )
    enriched = union_all(
        [enriched.drop("isbn_hash"), requests.filter(~is_issue.eqNullSafe(True))]
    )
    enriched = join_skewed(enriched, owners, "issued_id", "left", like=requests)

    owner_seq = F.col("owner_seq")
    issue_rejection_reason = (
        F.when(F.isnull("issued_id"), "null_key")
        .when(
            ~within_max_length("issued_id", LOANS.field("issued_id").max_length),
            "too_long",
        )
        .when(~owner_seq.eqNullSafe(F.col("seq")), "duplicate_key")
        .when(F.isnotnull("member_id") & ~F.col("member_known"), "unknown_member")
        .when(F.isnotnull("emp_id") & ~F.col("employee_known"), "unknown_employee")
    )
    derived_cols = {
        "fault": F.when(is_issue, issue_rejection_reason).when(
            is_return, _return_rejection_reason()
        ),
        "on_shelf": F.when(is_issue, F.col("on_shelf")),
        "isbn": F.when(is_return, F.col("loan_isbn")).otherwise(F.col("isbn")),
        "stored": is_return & F.col("stored"),
        "loan_seq": F.when(is_return & (owner_seq < F.col("seq")), owner_seq),
        "thanks": F.when(is_return, _return_message()),
    }
    temp_cols = ("member_known", "employee_known", "loan_isbn", "owner_seq", "title")
    return enriched.withColumns(derived_cols).drop(*temp_cols)


def _return_message() -> Column:
    return format_notice(RETURNED_NOTICE, "title")


def _may_release_book() -> Column:
    return (
        F.isnull("fault")
        & F.isnotnull("isbn")
        & (F.col("stored") | F.isnotnull("loan_seq"))
    )


def _return_rejection_reason() -> Column:
    within_limits = F.least(
        *(
            within_max_length(name, RETURNS.field(name).max_length)
            for name in RETURN_ARGUMENTS
        )
    )
    return F.when(~within_limits, "too_long")


def _return_outcome(loan_exists: Column) -> Column:
    return (
        F.when(F.isnotnull("fault"), "rejected")
        .when(loan_exists, "returned")
        .otherwise("unknown_loan")
    )


def _format_outcomes(
    validated: DataFrame, verdict: Column, keep: Sequence[str] = ()
) -> DataFrame:
    outcome = F.col("outcome")
    is_return = F.col("kind") == RETURN
    message = (
        F.when(outcome == "issued", format_notice(ISSUED_NOTICE, "isbn"))
        .when(outcome == "unavailable", format_notice(UNAVAILABLE_NOTICE, "isbn"))
        .when(is_return & (outcome != "rejected"), F.col("thanks"))
    )
    formatted = validated.withColumn("outcome", verdict).withColumns(
        {
            "isbn": F.when(~is_return | (outcome == "returned"), F.col("isbn")),
            "reason": F.when(outcome == "rejected", F.col("fault")),
            "message": message,
        }
    )
    return formatted.select(
        *DESK_REQUESTS.columns, "outcome", "reason", "message", *keep
    )


def _assign_turns(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the release candidates and the invalid issue requests, each with its segment id.

    The id, `turn`, is the seq of the valid issue request that ends the segment, or null for a
    book's last segment. A release is unconditional unless it has a `loan_seq`. Initial availability
    also counts as an unconditional release.
    """
    latest_first = F.bitwise_not("seq")
    segment_agg = {"turn": (F.min, F.col("ends_turn"))}
    segmented = accumulate(
        events, HASHED_ISBN, latest_first, segment_agg, ties=["is_chance"]
    )
    initial_releases = (
        events.filter("on_shelf")
        .groupBy(*HASHED_ISBN, F.lit(True).alias("is_chance"))
        .agg(F.min("seq").alias("seq"), F.min("ends_turn").alias("turn"))
    )
    non_boundary_events = segmented.filter(F.isnull("ends_turn")).drop(
        "ends_turn", "on_shelf", "request"
    )
    combined = write_scratch_table(union_all([non_boundary_events, initial_releases]))
    return combined.filter("is_chance"), combined.filter(~F.col("is_chance"))


def _with_issue_request_seq(df: DataFrame) -> DataFrame:
    """Add `request`: the seq of a return's issue request if it has one, else the row's own seq."""
    return df.withColumn("request", F.coalesce("loan_seq", "seq"))


def _find_invalid_issues_after_release(
    invalid_issues: DataFrame,
    release_candidates: DataFrame,
    granted: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return the `seq` of invalid issue requests that follow a release in the same segment."""
    segment_key = F.struct("isbn", "turn").alias("book_turn")
    invalid = invalid_issues.select("seq", segment_key)
    release_candidates = _with_issue_request_seq(
        release_candidates.select("*", segment_key)
    )
    invalid_count = None
    if not is_broadcastable(release_candidates):
        # Write the few invalid requests separately, as they share files with the many candidates.
        invalid, invalid_count = write_with_metrics(invalid, F.count("*"))
    prefiltered = apply_bloom_filter(
        release_candidates, invalid, "book_turn", invalid_count
    )
    first_releases = (
        flag_known_keys(prefiltered, "request", granted, "granted", like=events)
        .filter(F.isnull("loan_seq") | F.col("granted"))
        .groupBy("book_turn")
        .agg(F.min("seq").alias("freed_at"))
    )
    return (
        join_skewed(invalid, first_releases, "book_turn")
        .filter(F.col("freed_at") <= F.col("seq"))
        .select("seq")
    )
