"""Tests that batch processing of desk requests matches sequential processing."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from lendwright import Library, Warehouse
from lendwright.circulation import desk
from lendwright.circulation.decisions import evaluate_request_log
from lendwright.circulation.waiting import run_book_waiting_lists
from lendwright.schema import DESK_REQUESTS
from lendwright.sources.library import read_table, open_working_copy
from tests.desk_model import DeskModel
from tests.support import assert_rows, collect_rows

NOON = "2025-09-01 12:00:00"


def issue(issued_id, isbn, member=None):
    return ("issue", issued_id, member, isbn)


def return_request(issued_id, quality="Good"):
    return ("return", issued_id, None, None, None, "R1", quality)


def number_requests(requests):
    return [(seq, NOON, *request) for seq, request in enumerate(requests)]


def decide_requests(spark, data_dir, **options):
    requests = read_table(spark, data_dir, DESK_REQUESTS)
    return evaluate_request_log(
        Library.open(spark, data_dir), requests, **options
    ).orderBy("seq")


def test_request_log_produces_expected_outcomes(spark, data_dir_of):
    steps = [
        (return_request("N2"), "unknown_loan", None),
        (issue("N1", "K1", "stranger"), "rejected", "unknown_member"),
        (issue("N1", "K1"), "rejected", "duplicate_key"),
        (issue("N2", "K1"), "issued", None),
        (issue("N3", "K1"), "unavailable", None),
        (return_request("N3"), "unknown_loan", None),
        (return_request("N2", "much too long"), "rejected", "too_long"),
        (issue(None, "K1"), "unavailable", None),
        (return_request("N2"), "returned", None),
        (issue("N4", "K1"), "issued", None),
        (return_request("N2"), "returned", None),
        (issue("L1", "K1"), "rejected", "duplicate_key"),
        (issue("N5", "K2"), "unavailable", None),
        (return_request("L1"), "returned", None),
        (issue("N6", "K2"), "issued", None),
        (return_request("L2"), "returned", None),
        (issue("N7", "not stocked"), "unavailable", None),
        (("renew", "N6"), "ignored", None),
    ]
    data_dir = data_dir_of(
        books=[("K1", None, None, None, "yes"), ("K2", None, None, None, "YES")],
        issued_status=[
            ("L1", None, None, None, "K2"),
            ("L2", None, None, None, "not stocked"),
        ],
        desk_requests=number_requests(request for request, _, _ in steps),
    )
    assert collect_rows(decide_requests(spark, data_dir), "outcome", "reason") == [
        step[1:] for step in steps
    ]


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (desk.run_return_books, "return"),
        (desk.run_issue_books, "issue"),
        (desk.run_apply_circulation, None),
    ],
)
def test_job_is_idempotent_and_matches_reference_model(
    spark, awkward_dir, out_dir, job, kind
):
    for _ in range(2):
        job(spark, awkward_dir, out_dir)
    DeskModel(awkward_dir).apply(kind).assert_equals(Warehouse(spark, out_dir))


def test_interrupted_run_resumes_with_different_batch_boundaries(
    spark, awkward_dir, out_dir
):
    requests = read_table(spark, awkward_dir, DESK_REQUESTS)
    desk.apply_in_batches(
        open_working_copy(spark, awkward_dir, out_dir), requests, 7, stop_after=1
    )
    warehouse = Warehouse(spark, out_dir)
    assert 0 < warehouse.read(desk.DESK_OUTCOMES).count() < requests.count() / 5
    desk.apply_in_batches(warehouse, requests, 2)
    DeskModel(awkward_dir).apply().assert_equals(warehouse)


def test_returns_in_two_interleaved_batches_are_all_applied(
    spark, awkward_dir, out_dir
):
    requests = read_table(spark, awkward_dir, DESK_REQUESTS)
    warehouse = open_working_copy(spark, awkward_dir, out_dir)
    for batch_filter in ("seq % 2 = 0", "seq % 2 != 0", "true"):
        warehouse.commit(desk.return_books(warehouse, requests.filter(batch_filter)))
    DeskModel(awkward_dir).apply("return").assert_equals(warehouse)


@pytest.mark.parametrize("job", [desk.run_issue_books, desk.run_apply_circulation])
def test_late_request_is_quarantined_once_and_can_be_resubmitted(
    spark, data_dir_of, out_dir, saved, job
):
    books = [(isbn, None, None, None, "yes") for isbn in ("K1", "K2")]
    first = (5, NOON, *issue("N1", "K1"))
    late = (3, NOON, *issue("N2", "K2"))
    for requests in ([first], [first, late], [late, (6, *late[1:])]):
        job(spark, data_dir_of(books=books, desk_requests=requests), out_dir)
    expected = [
        (3, "quarantined", "out_of_order"),
        (5, "issued", None),
        (6, "issued", None),
    ]
    assert_rows(saved(desk.DESK_OUTCOMES), expected, "seq", "outcome", "reason")
    assert_rows(saved("issued_status"), [("N1",), ("N2",)], "issued_id")


def test_waiting_list_orders_members_by_first_unfilled_request_since_last_loan(
    spark, data_dir_of
):
    requests = [issue("N0", "K1", "C1"), issue("N1", "K1", "C2"), return_request("L1")]
    requests += [
        issue(f"N{seq}", "K1", member)
        for seq, member in [(3, "C1"), (4, "C1"), (5, "C2")]
    ]
    requests += [
        issue("N6", "K1", "stranger"),
        issue("N7", "K9", "C1"),
        issue(None, "K2", "C1"),
    ]
    data_dir = data_dir_of(
        members=[("C1",), ("C2",)],
        books=[("K1", None, None, None, "no"), ("K2",)],
        issued_status=[("L1", None, None, None, "K1")],
        desk_requests=number_requests([*requests, return_request("N3")]),
    )
    expected = [
        ("K1", "C2", 2, 1, NOON, 1, True),
        ("K1", "C1", 1, 4, NOON, 2, False),
        ("K2", "C1", 1, 8, NOON, 1, False),
    ]
    assert_rows(run_book_waiting_lists(spark, data_dir), expected)


def test_last_batch_includes_seq_beyond_double_precision(spark, data_dir_of):
    requests = [(2**62 + 1, NOON, *issue("N1", "K1"))]
    data_dir = data_dir_of(
        books=[("K1", None, None, None, "yes")], desk_requests=requests
    )
    assert_rows(desk.run_resume_circulation(spark, data_dir), [("K1", "no", 1, 0)])


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(draw=st.randoms(use_true_random=True))
def test_skewed_isbn_split_across_tasks_matches_reference_model(
    spark, data_dir_of, draw
):
    requests = []
    loan_ids_by_isbn = {"K1": ["L1"], "K2": ["L2"]}
    for seq in range(900):
        isbn = draw.choice(["K1", "K1", "K1", "K2"])
        if draw.random() < 0.3:
            loan_ids_by_isbn[isbn].append(f"N{seq}")
            requests.append(
                issue(f"N{seq}", isbn, draw.choice([None] * 9 + ["stranger"]))
            )
        else:
            requests.append(
                return_request(
                    draw.choice(
                        loan_ids_by_isbn[isbn][-draw.choice([1, 1, 1, 2, 2, 40]) :]
                    )
                )
            )
    data_dir = data_dir_of(
        books=[("K1", None, None, None, "yes"), ("K2", None, None, None, "no")],
        issued_status=[("L2", None, None, None, "K2")],
        desk_requests=number_requests(requests),
    )
    outcomes = decide_requests(spark, data_dir, links_per_task=60)
    assert_rows(
        outcomes, DeskModel(data_dir).apply().outcomes.items(), "seq", "outcome"
    )
