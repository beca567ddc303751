"""Test job output against hand-calculated results for a small synthetic library dataset.

As of the reporting date, 2025-08-31, the open loans are L3 (30 days old), L4 (31), L5 (550), L6
(null issue date) and L7 (dated 5 days in the future).
"""

from __future__ import annotations

import pytest

from lendwright.jobs import find_jobs
from tests.support import assert_rows, normalize_value, collect_rows, write_tables

HOT_ISBN = "990-00-000-0000-0"
JULY, AUGUST = "2025-07-01", "2025-08-01"
TEN, ELEVEN, NOON = (f"2025-09-01 {hour}:00:00" for hour in (10, 11, 12))
RETURN_MESSAGE_PREFIX = "Thank you for returning the book: "

BRANCHES = [("B1", "E1", "1 High St", "+1"), ("B2", "E9", None, None)]
KIM, DESK, LOU = STAFF = [
    ("E1", "Kim", "Head", "100.06", "B1"),
    ("E104", "Desk", "Clerk", None, "B1"),
    ("E2", "Lou", "Head", "0.05", "b1"),
]
ANN, BO, NAMELESS, DI = MEMBERS = [
    ("C101", "Ann", "1 Elm St", "2025-07-31"),
    ("C2", "Bo", None, "2025-07-01"),
    ("C3", None, None, None),
    ("C4", "Di", None, "2022-03-29"),
]
FOX, OTHER_FOX, UNPRICED = BOOKS = [
    (HOT_ISBN, "Red Fox", "Classic", "6.05", "no", "Ames", "Elm"),
    ("K2", " red  FOX", "Classic", "6.00", "yes", "AMES", "Elm"),
    ("K3", "Red Fox", None, None, "YES", None, None),
]
L1, L2, L3, L4, L5, L6, L7 = LOANS = [
    ("L1", "C101", "Red Fox", JULY, HOT_ISBN, "E104"),
    ("L2", "C101", None, "2025-07-20", HOT_ISBN, "E1"),
    ("L3", "C2", "Red Fox", AUGUST, "K2", "E1"),
    ("L4", "C101", None, "2025-07-31", "K2", "E104"),
    ("L5", "C4", None, "2024-02-28", "K9", "E2"),
    ("L6", None, None, None, "K2", "e104"),
    ("L7", "C9", None, "2025-09-05", None, None),
]
RETURNS = [
    ("R1", "L1", None, "2025-07-10", None, " Good"),
    ("R1", "L1", None, "2025-07-10", None, " Good"),
    (None, "L1", None, None, None, None),
    ("R2", "L2", None, "2025-07-19", "K2", "GOOD"),
    ("R3", "L9", None, AUGUST, None, "Worn"),
]
FEEDS = {
    "desk_requests": [
        (1, ELEVEN, "issue", "N1", "C2", "K2", "E1"),
        (2, "2025-09-01 10:59:59", "issue", "N2", "C2", "K2", "E1"),
        (3, TEN, "issue", "N3", None, "K3", "E104"),
        (4, TEN, "issue", "N4", "C2", None, "E9"),
        (5, TEN, "return", "L4"),
        (6, TEN, "return", "L8"),
        (7, TEN, "Issue", "N7", "C3", "K2", "E1"),
    ],
    "book_intake": [(1, "K2"), (2, None), (3, "k2")],
    "loan_intake": [(1, "L1", "C9"), (2, "", "C9"), (3, "")],
    "address_changes": [
        (1, "C101", "2 Oak Rd", NOON),
        (2, "C101", "1 Elm St", TEN),
        (3, "C101", "overruled", ELEVEN),
        *[(4, "C101", None, ELEVEN)] * 2,
        (5, "C2", "x" * 31, TEN),
        (6, "C9", "unknown", TEN),
    ],
    # Some of these CSV lines are intentionally malformed.
    "import_lines": [
        (1, "books", "a.csv", 1, "header"),
        (2, "books", "a.csv", 2, 'K7,007,"a, ""b""",6.005,NULL,""," \\"\r'),
        (3, "books", "a.csv", 3, "K8,,,free,,,"),
        (4, "books", "a.csv", 4, 'K9,"unclosed,,,,,'),
        (5, "branch", "b.csv", 1, "header"),
        (6, "suppliers", "c.csv", 2, "S1"),
    ],
}

EXPECTED_UNORDERED = {
    "lookup_book": [FOX],
    "loans_by_employee": [("L1", "Red Fox"), ("L4", None)],
    "route_by_availability": [
        (1, "K2", " red  FOX", "yes", "available"),
        (2, "K2", " red  FOX", "yes", "available"),
        (3, "K3", "Red Fox", "YES", "unavailable"),
        (4, None, None, None, "unavailable"),
    ],
    # As of October 31, L3 is 91 days old, the new loan N1 60, and L5 611. L4 has been returned.
    "close_circulation_period": [("C2", 2, "45.50", 2), ("C4", 1, "290.50", 1)],
    "member_address_history": [
        ("C101", 1, "1 Elm St", None, ELEVEN),
        ("C101", 2, None, ELEVEN, NOON),
        ("C101", 3, "2 Oak Rd", NOON, None),
        *[(member_id, 1, None, None, None) for member_id in ("C2", "C3", "C4")],
    ],
    "import_books_csv": [(2, "K7", "007", 'a, "b"', "6.01", None, None, " \\")],
    "audit_returns": [
        *[("R1", "L1", "2025-07-10", False, True, False, False, False)] * 2,
        (None, "L1", None, False, True, True, False, False),
        ("R2", "L2", "2025-07-19", False, False, False, True, True),
        ("R3", "L9", AUGUST, True, False, False, False, False),
    ],
    "reconcile_open_loans": [("L1", 3, 1, 1)],
    "edition_groups": [("red fox", "ames", 2, HOT_ISBN, 5)],
    "check_foreign_keys": [
        ("branch", "manager_id", "E9", False, 1),
        ("employees", "branch_id", "b1", True, 1),
        ("issued_status", "issued_member_id", "C9", True, 1),
        ("issued_status", "issued_book_isbn", "K9", True, 1),
        ("issued_status", "issued_emp_id", "e104", True, 1),
        ("loan_intake", "issued_member_id", "C9", True, 2),
        ("return_status", "issued_id", "L9", False, 1),
    ],
    "check_primary_keys": [
        ("books", "K2", "repeated_key", 2),
        ("books", None, "null_key", 1),
        ("issued_status", "L1", "repeated_key", 2),
        ("issued_status", "", "repeated_key", 2),
        ("return_status", "R1", "repeated_key", 2),
        ("return_status", None, "null_key", 1),
    ],
    "branch_monthly_rollup": [
        ("branch_month", "B1", JULY, 3, 2, 1, "18.10"),
        ("branch_month", "B1", AUGUST, 1, 0, 1, "6.00"),
        ("branch", "B1", None, 4, 2, 2, "24.10"),
        ("total", None, None, 4, 2, 2, "24.10"),
    ],
    "top_employees_per_branch": [
        ("B1", 1, "E1", "Kim", 2, 0.5),
        ("B1", 2, "E104", "Desk", 2, 0.5),
        ("b1", 1, "E2", "Lou", 1, 1.0),
    ],
    "top_books_per_category": [
        ("Classic", JULY, 1, HOT_ISBN, "Red Fox", 2),
        ("Classic", JULY, 2, "K2", " red  FOX", 1),
        ("Classic", AUGUST, 1, "K2", " red  FOX", 1),
    ],
    "overdue_aging": [
        ("B1", "not_due", 1, "0.00"),
        ("B1", "31_60", 1, "0.50"),
        ("b1", "over_365", 1, "260.00"),
        (None, "undated", 1, "0.00"),
        (None, "not_due", 1, "0.00"),
    ],
    "cohort_retention": [
        (JULY, 0, 2, 1, 0.5),
        (JULY, 1, 2, 1, 0.5),
        ("2022-03-01", 23, 1, 1, 1.0),
    ],
    "lapsed_members": [("C3", None, None, 0), ("C4", "Di", "2024-02-28", 1)],
    "member_accounts": [
        ("C101", 3, 2, JULY, "2025-07-31", "18.10", 1, "0.50"),
        ("C2", 1, 1, AUGUST, AUGUST, "6.00", 1, "0.00"),
        ("C3", 0, 0, None, None, "0.00", 0, "0.00"),
        ("C4", 1, 1, "2024-02-28", "2024-02-28", "0.00", 1, "260.00"),
    ],
    "return_condition": [
        ("Classic", "good", 2, 2 / 3),
        ("Classic", "unrecorded", 1, 1 / 3),
    ],
    # Streaming jobs
    "stream_circulation": [(1, "N1", "C2", "2025-09-01", "K2", "E1")],
    "stream_desk_load": [("B1", TEN, 2, 1), ("B1", ELEVEN, 1, 1), (None, TEN, 1, 1)],
    "stream_address_upserts": [("C101", "2 Oak Rd", NOON, 1)],
    "stream_csv_import": [("books", "a.csv", 3, 2, 1), ("branch", "b.csv", 0, 0, 0)],
    "stream_book_counts": [
        (HOT_ISBN, "Red Fox", 2, "2025-07-20"),
        ("K2", " red  FOX", 3, AUGUST),
    ],
    "stream_branch_performance": [("B1", 6, 3, "36.20")],
    # Listing jobs
    "show_table": LOANS,
    "mailing_list": [("Ann", "1 Elm St"), ("Bo", None), (None, None), ("Di", None)],
    "monthly_pay": [
        ("E1", "Kim", "8.34"),
        ("E104", "Desk", None),
        ("E2", "Lou", "0.00"),
    ],
    "books_flagged_out": [(HOT_ISBN, "Red Fox")],
    "lookup_member": [ANN],
    "loans_since": [L3, L7],
    "premium_books_out": [FOX],
    "undated_returns": [RETURNS[2]],
    "postdated_loans": [("L7", "2025-09-05", "2025-08-31")],
    "recent_members": [ANN, BO],
    "recently_lent_books": [(HOT_ISBN, 2), ("K2", 2), (None, 1)],
    "membership_ages": [("C101", 31), ("C2", 61), ("C3", None), ("C4", 1251)],
    "days_past_due": [("L3", 0), ("L4", 1), ("L5", 520), ("L6", 0), ("L7", 0)],
    "loan_fines": [
        *[(*loan[:2], "0.00") for loan in (L3, L6, L7)],
        ("L4", "C101", "0.50"),
        ("L5", "C4", "260.00"),
    ],
    "staff_directory": [(*KIM, "1 High St", "+1"), (*DESK, "1 High St", "+1")],
    "loan_charges": [
        *[(loan_id, HOT_ISBN, "6.05") for loan_id in ("L1", "L2")],
        *[(loan_id, "K2", "6.00") for loan_id in ("L3", "L4", "L6")],
    ],
    "loan_history": [
        *[(HOT_ISBN, "Red Fox", loan[0], loan[3]) for loan in (L1, L2)],
        *[("K2", " red  FOX", loan[0], loan[3]) for loan in (L3, L4, L6)],
        ("K3", "Red Fox", None, None),
    ],
    "open_loans": [L3, L4, L5, L6, L7],
    "loans_without_return_date": [L1, L3, L4, L5, L6, L7],
    "pay_against_manager": [
        ("E1", "100.06", "E1", "100.06"),
        ("E104", None, "E1", "100.06"),
    ],
    "loan_slips": [
        ("L1", "Ann", "Red Fox", "Desk", "1 High St"),
        ("L2", "Ann", "Red Fox", "Kim", "1 High St"),
        ("L3", "Bo", " red  FOX", "Kim", "1 High St"),
        ("L4", "Ann", " red  FOX", "Desk", "1 High St"),
    ],
    "pending_returns": [(5, "L4", "K2", None), (6, "L8", None, None)],
    "return_receipts": [
        *[
            (return_id, "L1", f"{RETURN_MESSAGE_PREFIX}Red Fox")
            for return_id in ("R1", "R1", None)
        ],
        ("R2", "L2", f"{RETURN_MESSAGE_PREFIX}<NULL>"),
        ("R3", "L9", f"{RETURN_MESSAGE_PREFIX}<NULL>"),
    ],
    "stock_by_status": [("Classic", "no", 1), ("Classic", "yes", 1), (None, "YES", 1)],
    "loans_per_member": [(*ANN, 3), (*BO, 1), (*DI, 1)],
    "loans_per_day": [(loan[3], 1) for loan in LOANS],
    "keying_completeness": [
        *[(employee_id, 2, 1, 2) for employee_id in ("E1", "E104")],
        *[(employee_id, 1, 0, 1) for employee_id in ("E2", None)],
        ("e104", 1, 0, 0),
    ],
    "branch_payroll": [("B1", "100.06"), ("b1", "0.05")],
    "mean_salaries": [("Head", "50.06"), ("Clerk", None)],
    "publisher_availability": [("Elm", 2, 1, 1), (None, 1, 0, 0)],
    "repeat_readings": [("C101", HOT_ISBN)],
    "borrowed_titles": [("Red Fox",), (None,)],
    "price_points": [("6.1", 1), ("6.0", 1), (None, 1)],
}

EXPECTED_ORDERED = {
    "member_directory": [ANN, BO, DI, NAMELESS],
    "newest_loans": [L6, L7, L3, L4, L2, L1, L5],
    "largest_authors": [("AMES", 1), ("Ames", 1), (None, 1)],
    "most_lent_books": [("K2", " red  FOX", 3), (HOT_ISBN, "Red Fox", 2)],
}

JOBS = find_jobs()


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    stored_tables = {
        "branch": BRANCHES,
        "employees": STAFF,
        "members": MEMBERS,
        "books": BOOKS,
        "issued_status": LOANS,
        "return_status": RETURNS,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), stored_tables | FEEDS)


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_job_returns_expected_rows(spark, data_dir, name):
    assert_rows(JOBS[name](spark, data_dir), EXPECTED_UNORDERED[name])


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_job_returns_expected_rows_in_order(spark, data_dir, name):
    assert tuple(collect_rows(JOBS[name](spark, data_dir))) == normalize_value(
        EXPECTED_ORDERED[name]
    )


def test_every_listing_job_has_expected_rows():
    listing_names = {
        name for name, job in JOBS.items() if ".listings." in job.__module__
    }
    assert listing_names <= {*EXPECTED_UNORDERED, *EXPECTED_ORDERED}
