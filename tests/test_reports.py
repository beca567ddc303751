"""Tests for the standard reports, using a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from lendwright.functions.dates import today
from lendwright.reports import catalogue, loans, members, staff
from lendwright.reports.saved import run_book_loan_counts
from lendwright.sources.warehouse import TableExistsError
from tests.support import assert_rows, collect_rows

AS_OF_DATE = date(2024, 5, 1)

TABLES = {
    "branch": [("B1", "E1"), ("B2", "E9"), ("B3", "E1")],
    "employees": [
        ("E1", "Kim", "Head", "10.00", "B1"),
        ("E10", "Kim", "Clerk", None, "B2"),
        ("E2", "Lou", "Clerk", "5.00", "B1"),
        ("E3", "Idle", "Clerk", "5.00", "B3"),
    ],
    "members": [
        ("C1", "Ann", "1 Elm St", "2020-11-28"),
        ("C2", "Bo", None, "2020-11-27"),
    ],
    "books": [
        ("K1", "Fox", "Classic", "6.00", "yes"),
        ("K2", "Fox", "Classic", "6.50", "YES"),
        ("K3", "Owl", "Classic", None, "yes"),
        ("K4", "Elk", None, "9.00", "yes"),
    ],
    "issued_status": [
        ("L1", "C1", "thirty days", "2024-04-01", "K1", "E1"),
        ("L2", "C1", "thirty-one days", "2024-03-31", "K1", "E1"),
        ("L3", "C2", "returned twice", "2022-11-01", "K2", "E2"),
        ("L4", "C2", "return without id", "2022-10-31", "K3", "E10"),
        ("L5", "C2", "return without date", "2024-01-01", "K3", "E10"),
        ("L6", "C2", None, None, "K9", "E2"),
    ],
    "return_status": [
        ("R1", "L3", None, "2022-11-05"),
        ("R2", "L3", None, "2022-11-06"),
        (None, "L4", None, "2022-11-05"),
        ("R3", "L5"),
        ("R3", "L5"),
        ("R4", "L99", None, "2024-01-01"),
    ],
}


@pytest.fixture
def library(library_of):
    return library_of(**TABLES)


def test_unreturned_titles_filter_on_null_return_id(library):
    titles = ["thirty days", "thirty-one days", "return without id", None]
    assert_rows(loans.unreturned_titles(library), [(title,) for title in titles])


def test_overdue_loans_filter_on_null_return_date_and_report_days_since_issue(library):
    assert collect_rows(loans.overdue_loans(library, AS_OF_DATE)) == [
        ("C1", "Ann", "Fox", "2024-03-31", 31),
        ("C2", "Bo", "Owl", "2024-01-01", 121),
        ("C2", "Bo", "Owl", "2024-01-01", 121),
    ]


def test_fines_treat_loans_with_any_return_row_as_closed(library):
    fines_df = members.member_fines(library, AS_OF_DATE)
    assert_rows(fines_df, [("C1", 1, "0.50", 2), ("C2", 0, "0.00", 1)])


def test_reports_default_to_today(spark, library_of):
    issued_date = str(today(spark) - timedelta(40))
    library = library_of(
        members=[("C1",)], issued_status=[("L1", "C1", None, issued_date)]
    )
    assert_rows(members.member_fines(library), [("C1", 1, "5.00", 1)])


def test_branch_performance_counts_loan_with_two_returns_twice(library):
    assert_rows(
        staff.branch_performance(library), [("B1", 4, 2, "25.00"), ("B2", 3, 2, None)]
    )


def test_loans_with_null_price_are_counted_but_excluded_from_mean(library):
    assert collect_rows(catalogue.category_income(library)) == [
        ("Classic", 5, "18.50", "6.2")
    ]


def test_available_books_match_status_exactly_and_sort_null_prices_first(library):
    books_df = catalogue.available_books(library, "Classic")
    assert collect_rows(books_df) == [("Owl", None), ("Fox", "6.00")]


def test_premium_books_exceed_price_threshold_and_include_books_without_loans(library):
    popularity_df = catalogue.premium_book_popularity(library)
    assert collect_rows(popularity_df, "isbn", "times_issued") == [("K2", 1), ("K4", 0)]


def test_cutoff_dates_are_inclusive(library):
    assert collect_rows(members.new_active_members(library, AS_OF_DATE)) == [
        ("C1", "Ann", "2020-11-28", 2)
    ]
    expected_dates = [
        ("2022-11-01",),
        ("2024-01-01",),
        ("2024-03-31",),
        ("2024-04-01",),
    ]
    assert_rows(
        members.active_members(library, AS_OF_DATE), expected_dates, "issued_date"
    )


def test_employees_with_same_name_stay_distinct_and_lower_id_breaks_ties(library):
    assert collect_rows(staff.top_employees(library, 2), "emp_name", "branch_id") == [
        ("Kim", "B1"),
        ("Kim", "B2"),
    ]
    assert_rows(
        staff.repeat_issuers(library), [("E1", "Kim"), ("E10", "Kim"), ("E2", "Lou")]
    )


def test_employee_managers_excludes_branches_with_unknown_manager(library):
    expected = [("E1", "Kim"), ("E2", "Kim"), ("E3", "Kim")]
    assert_rows(staff.employee_managers(library), expected, "emp_id", "manager")


def test_replacing_saved_report_requires_overwrite(spark, data_dir_of, out_dir):
    original_df = run_book_loan_counts(spark, data_dir_of(**TABLES), out_dir)
    with pytest.raises(TableExistsError):
        run_book_loan_counts(spark, data_dir_of(), out_dir)
    assert run_book_loan_counts(spark, data_dir_of(), out_dir, overwrite=True).isEmpty()
    assert_rows(original_df, [("K1", "Fox", 2), ("K2", "Fox", 1), ("K3", "Owl", 2)])
