"""Tests for analytics and audits using small datasets with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from lendwright.analytics import fines, networks, stock
from lendwright.quality import audits, duplicates
from tests.support import assert_rows


@pytest.fixture
def one_book(library_of):
    """One book with sequential and overlapping loans, and duplicate, early or undated returns."""
    issue_dates = [
        "2024-12-30",
        "2025-01-02",
        "2025-01-02",
        "2025-01-03",
        "2025-01-06",
        "2025-01-07",
    ]
    return library_of(
        members=[("C1",)],
        books=[("K1", "Fox", "Classic"), ("K2", "Never lent", "Poetry")],
        issued_status=[
            (f"L{n}", "C1", None, day, "K1")
            for n, day in enumerate(issue_dates, start=1)
        ],
        return_status=[
            ("R1", "L1", None, "2025-01-03"),
            ("R2", "L1", None, "2025-02-20"),
            ("R3", "L2", None, "2025-01-05"),
            ("R4", "L3", None, None),
            ("R5", "L4", None, "2025-01-01"),
            ("R6", "L6", None, "2025-03-01"),
        ],
    )


def test_utilization_counts_overlapping_loan_days_once(one_book):
    utilization = stock.book_utilization(one_book, date(2025, 1, 10), days=10)
    assert_rows(utilization, [("K1", 9, 0.9), ("K2", 0, 0.0)])


def test_same_day_issues_and_returns_do_not_count_as_overlaps(one_book):
    overlaps = audits.overlapping_loans(one_book)
    assert_rows(
        overlaps, [("L2", 1), ("L3", 1), ("L4", 1), ("L6", 1)], "issued_id", "still_out"
    )


def test_daily_open_loans_include_loans_issued_before_start_date(one_book):
    daily_counts = stock.daily_open_loans(one_book, date(2025, 1, 1), date(2025, 1, 4))
    expected = [
        ("Classic", "2025-01-01", 0, 0, 1),
        ("Classic", "2025-01-02", 2, 1, 2),
        ("Classic", "2025-01-03", 1, 2, 1),
        ("Classic", "2025-01-04", 0, 0, 1),
    ]
    assert_rows(daily_counts, expected)


def test_month_end_fines_ignore_later_returns(one_book):
    expected = [
        ("2024-11-30", 0, 0, 0, "0.00"),
        ("2024-12-31", 1, 0, 0, "0.00"),
        ("2025-01-31", 2, 0, 0, "0.00"),
        ("2025-02-28", 2, 2, 1, "22.50"),
    ]
    assert_rows(fines.month_end_fines(one_book, date(2025, 2, 10), months=4), expected)


def test_late_return_fines_use_only_first_return(one_book):
    assert_rows(fines.late_return_fines(one_book), [("C1", 1, 23, "11.50")])


def test_notices_without_address_are_saved_as_undeliverable(
    spark, data_dir_of, out_dir, saved
):
    loans = [
        ("L9", "C1", "2025-07-30"),
        ("L2", "C1", "2025-07-31"),
        ("L10", "C1", "2025-07-31"),
    ]
    loans += [("L3", "C1", "2025-08-01"), ("L4", "C2", "2025-07-31")]
    data_dir = data_dir_of(
        members=[("C1", "Ann", "1 Elm St"), ("C2", "Bo", "  ")],
        issued_status=[(loan, member, None, day) for loan, member, day in loans],
    )
    fines.run_overdue_notices(spark, data_dir, out_dir)
    notices = saved(fines.OVERDUE_NOTICES)
    assert_rows(notices, [(["L9", "L10", "L2"], "2.00")], "loan_ids", "total_fines")
    assert_rows(saved(fines.UNDELIVERABLE_NOTICES), [("C2",)], "member_id")


def test_address_change_merges_two_households(spark, data_dir_of):
    addresses = ["1 Elm St", " 1 ELM  st", "2 Oak Rd", " ", " ", "3 Ash Way"]
    changes = [("C2", "2 oak rd"), ("stranger", "2 Oak Rd"), ("stranger", "3 Ash Way")]
    data_dir = data_dir_of(
        members=[
            (f"C{n}", None, address) for n, address in enumerate(addresses, start=1)
        ],
        address_changes=[
            (n, *change, "2025-09-01") for n, change in enumerate(changes)
        ],
    )
    expected = [(member, "C1", 3) for member in ("C1", "C2", "C3")]
    expected += [(member, member, 1) for member in ("C4", "C5", "C6")]
    assert_rows(networks.run_member_households(spark, data_dir), expected)


def test_co_borrowed_books_exclude_pairs_with_single_shared_borrower(library_of):
    borrowings = [("C1", f"K{n}") for n in range(3000)]
    borrowings += [
        (member, isbn) for member in ("C2", "C3", "C3") for isbn in ("K7", "K8")
    ]
    borrowings += [("C2", "K9"), ("C4", "K8")]
    loans = [
        (f"L{n}", member, None, None, isbn)
        for n, (member, isbn) in enumerate(borrowings)
    ]
    pairs = networks.co_borrowed_books(library_of(issued_status=loans))
    assert_rows(pairs, [("K7", "K8", 3, 0.75)])


def test_duplicate_member_matches_are_not_transitive(library_of):
    names = ["Ann Lee", "ann  LEE", "Anne Lee", "Anne Lea", "Nan Lee"]
    members = [(f"C{n}", name, "1 Elm St") for n, name in enumerate(names, start=1)]
    pairs = duplicates.find_duplicate_members(
        library_of(members=[*members, ("C6", "Ann Lee", "Other")])
    )
    assert_rows(
        pairs, [("C1", "C2", 0), ("C1", "C3", 1), ("C2", "C3", 1), ("C3", "C4", 1)]
    )


def test_book_status_is_validated_against_open_loans(library_of):
    statuses = {"K1": "yes", "K2": "no", "K3": "yes", "K4": "no", "K5": None}
    library = library_of(
        books=[(isbn, None, None, None, status) for isbn, status in statuses.items()],
        issued_status=[("L1", None, None, None, "K1"), ("L2", None, None, None, "K2")],
    )
    expected = [
        ("K1", "available_but_out"),
        ("K4", "out_without_loan"),
        ("K5", "bad_status"),
    ]
    assert_rows(audits.audit_book_status(library), expected, "isbn", "finding")


def test_co_borrowed_books_ignore_duplicate_loans_and_null_keys(library_of):
    borrowings = [
        (member, isbn) for member in ("C1", "C2", "", None) for isbn in ("K1", "", None)
    ]
    borrowings += [("C1", "K2"), ("C2", "K2"), (None, "K2")]
    loans = [("L1", member, None, None, isbn) for member, isbn in borrowings * 2]
    assert_rows(
        networks.co_borrowed_books(library_of(issued_status=loans)),
        [("", "K1", 3, 1.0)],
    )
    assert networks.co_borrowed_books(library_of()).isEmpty()
