"""Tests for the side outputs and idempotency of bulk maintenance jobs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from lendwright import Changes, Library, Warehouse
from lendwright.exchange.imports import run_adopt_imported_books
from lendwright.maintenance import (
    book_counts,
    books,
    loans,
    members,
    merging,
    parents,
    returns,
)
from lendwright.operators.constraints import ConstraintError
from lendwright.schema import BOOKS, LOAN_INTAKE, LOANS
from lendwright.sources.increments import read_increment
from lendwright.sources.library import read_table, open_working_copy
from tests.support import assert_rows, collect_row_counts


def test_invalid_row_does_not_block_later_valid_row(spark, data_dir_of, out_dir, saved):
    intake = [
        (1, "K2", "bad price", None, "free"),
        (2, "K2", "first valid", None, "6.005"),
        (3, "K2", "second valid"),
        (4, "K1", "stored already"),
        (5, None, "no isbn"),
    ]
    data_dir = data_dir_of(books=[("K1", "stored")], book_intake=intake)
    catalogue = books.run_add_books(spark, data_dir, out_dir)
    expected = [("stored", None, None), ("first valid", "6.01", 2)]
    assert_rows(catalogue, expected, "book_title", "rental_price", "intake_id")
    reasons = [
        (1, "bad_value"),
        (3, "duplicate_key"),
        (4, "duplicate_key"),
        (5, "null_key"),
    ]
    assert_rows(saved(books.REJECTED_BOOKS), reasons, "intake_id", "outcome")


@pytest.mark.parametrize(
    "job",
    [
        loans.run_delete_loans,
        members.run_update_member_addresses,
        book_counts.run_merge_book_counts,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, out_dir, job):
    assert collect_row_counts(job(spark, awkward_dir, out_dir)) == collect_row_counts(
        job(spark, awkward_dir, out_dir)
    )


@pytest.mark.parametrize(
    ("job", "was_changed"),
    [
        (books.run_add_books, "intake_id IS NOT NULL"),
        (loans.run_append_offline_loans, "intake_id IS NOT NULL"),
        (books.run_upsert_books, "merge_action != 'unchanged'"),
        (books.run_release_returned_books, "changed"),
        (loans.run_backfill_loan_titles, "backfilled"),
    ],
)
def test_rerun_reports_no_changes(spark, awkward_dir, out_dir, job, was_changed):
    first, second = (job(spark, awkward_dir, out_dir) for _ in range(2))
    assert not first.filter(was_changed).isEmpty()
    assert second.filter(was_changed).isEmpty()
    assert collect_row_counts(first, *first.columns[:-1]) == collect_row_counts(
        second, *first.columns[:-1]
    )


@pytest.mark.parametrize(
    ("spec", "earlier", "later"),
    [
        (BOOKS, books.run_release_returned_books, books.run_add_books),
        (LOANS, loans.run_backfill_loan_titles, loans.run_append_offline_loans),
    ],
)
def test_audit_columns_do_not_leak_into_later_jobs(
    spark, awkward_dir, out_dir, saved, spec, earlier, later
):
    earlier(spark, awkward_dir, out_dir)
    assert later(spark, awkward_dir, out_dir).columns == [*spec.columns, "intake_id"]
    assert saved(spec.name).schema == spec.schema


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (run_adopt_imported_books, "books"),
        (members.run_register_unknown_borrowers, "members"),
    ],
)
def test_insert_does_not_rewrite_existing_rows(spark, awkward_dir, out_dir, job, table):
    job(spark, awkward_dir, out_dir)
    existing_dir, _appended_dir = Warehouse(spark, out_dir).folders(table)
    assert existing_dir.endswith(f"{awkward_dir}/{table}.parquet")


def test_deletes_single_loan_by_id(spark, data_dir_of):
    requests = [(1, "issued_status", "L1")]
    data_dir = data_dir_of(issued_status=[("L1",), ("L2",)], delete_requests=requests)
    assert_rows(
        loans.run_delete_loans(spark, data_dir, issued_id="L2"), [("L1",)], "issued_id"
    )


def test_book_counts_are_merged_incrementally(spark, data_dir_of, out_dir):
    def write_loan_data(*isbns: str) -> str:
        rows = [
            (f"L{n}", None, None, "2024-01-01", isbn) for n, isbn in enumerate(isbns)
        ]
        return data_dir_of(books=[("K1",), ("K2",), ("K3",)], issued_status=rows)

    def run_merge(**options):
        return book_counts.run_merge_book_counts(spark, source.root, out_dir, **options)

    source = open_working_copy(spark, write_loan_data("K1", "K2", "stranger"))
    run_merge()
    source.commit(
        Changes(
            append={LOANS.name: Library.open(spark, write_loan_data("K2", "K3")).loans}
        )
    )
    increment = read_increment(
        Warehouse(spark, out_dir), source.root, LOANS.name, "book_cnts"
    )
    assert_rows(increment.rows, [("K2",), ("K3",)], "issued_book_isbn")
    expected = [
        ("K1", 1, 1, "unchanged"),
        ("K2", 1, 2, "updated"),
        ("K3", 0, 1, "inserted"),
    ]
    assert_rows(run_merge().drop("book_title"), expected)
    assert_rows(run_merge(since=date(2020, 1, 1)).drop("book_title"), expected)

    source.save(
        LOANS.name,
        Library.open(spark, write_loan_data("K3", "K3")).loans,
        overwrite=True,
    )
    assert_rows(run_merge(), [("K3", 2)], "isbn", "no_issued")


def test_transitive_duplicates_merge_into_one_member(
    spark, data_dir_of, out_dir, saved
):
    member_rows = [
        ("C1", "Ann Lee", "1 Elm St", None),
        ("C2", "anne lee", " 1 ELM  st", "2021-01-01"),
        ("C3", "Anne Lea", "1 Elm St", "2020-01-01"),
        ("C4", "Anne Lea", "1 Elm St", "2020-01-01"),
        ("C5", "Ann Lee", "2 Oak Rd", None),
        ("C6", "", "2 Oak Rd", None),
    ]
    borrowers = {"L1": "C1", "L2": "C1", "L3": "C3", "L4": "c1", "L5": None}
    data_dir = data_dir_of(members=member_rows, issued_status=borrowers.items())
    duplicates = [("C1", "C3", 4, 2, 0), ("C2", "C3", 4, 0, 0), ("C4", "C3", 4, 0, 0)]
    survivors = [("C3", "C3", 4, 1, 3), ("C5", "C5", 1, 0, 0), ("C6", "C6", 1, 0, 0)]
    assert_rows(
        merging.run_merge_duplicate_members(spark, data_dir, out_dir),
        duplicates + survivors,
    )
    rerun_df = merging.run_merge_duplicate_members(spark, data_dir, out_dir)
    assert_rows(rerun_df, [("C3", "C3", 1, 3, 3), *survivors[1:]])
    assert_rows(saved("members"), [member_rows[2], *member_rows[4:]])
    assert_rows(
        saved(merging.REMOVED_MEMBERS), [(*member_rows[i], "C3") for i in (0, 1, 3)]
    )
    remapped_borrowers = borrowers | {"L1": "C3", "L2": "C3"}
    assert_rows(
        saved(LOANS.name), remapped_borrowers.items(), "issued_id", "issued_member_id"
    )


def test_feed_with_unexpected_column_is_rejected(spark, awkward_dir):
    feed = read_table(spark, awkward_dir, LOAN_INTAKE).withColumn(
        "due_date", F.lit("2025-01-01")
    )
    with pytest.raises(ConstraintError, match="due_date"):
        loans.append_offline_loans(Library.open(spark, awkward_dir), feed)


def test_archiving_does_not_drop_or_duplicate_loans(spark, awkward_dir, out_dir, saved):
    for _ in range(2):
        loans.run_archive_closed_loans(spark, awkward_dir, out_dir)
    live = collect_row_counts(saved(LOANS.name))
    archived = collect_row_counts(saved(loans.ARCHIVED_LOANS))
    assert archived and live + archived == collect_row_counts(
        Library.open(spark, awkward_dir).loans
    )


def test_invalid_address_changes_are_quarantined(spark, data_dir_of, out_dir, saved):
    changes = [
        (1, "C1", None, "2025-09-01"),
        (2, "C1", "x" * 31, "2025-09-02"),
        (3, "C9", "2 Oak Rd", "2025-09-02"),
    ]
    data_dir = data_dir_of(members=[("C1", "Ann", "1 Elm St")], address_changes=changes)
    updated_df = members.run_update_member_addresses(spark, data_dir, out_dir)
    assert_rows(updated_df, [("C1", "Ann", None, None, 1)])
    rejected_df = saved(members.REJECTED_ADDRESS_CHANGES)
    assert_rows(
        rejected_df, [(2, "too_long"), (3, "unknown_member")], "change_id", "reason"
    )


def test_address_exceeding_max_length_is_rejected(spark, data_dir_of):
    with pytest.raises(ConstraintError):
        members.run_set_member_address(
            spark, data_dir_of(members=[("C101",)]), address="x" * 31
        )


def test_consolidated_and_quarantined_returns_sum_to_input_count(
    spark, awkward_dir, out_dir, saved
):
    consolidated_df = returns.run_consolidate_returns(spark, awkward_dir, out_dir)
    rejected_counts = dict(
        saved(returns.REJECTED_RETURNS).groupBy("reason").sum("copies").collect()
    )
    assert (
        rejected_counts["surplus_return"]
        == consolidated_df.agg(F.sum(F.col("return_rows") - 1)).first()[0]
    )
    assert (
        consolidated_df.count() + sum(rejected_counts.values())
        == Library.open(spark, awkward_dir).returns.count()
    )


def test_deleting_parents_does_not_cascade(spark, data_dir_of, out_dir, saved):
    data_dir = data_dir_of(
        branch=[("B1", "E1")],
        employees=[("E1", None, None, None, "B1")],
        members=[("C1",), ("C2",)],
        issued_status=[("L1", "C1")],
        delete_requests=[
            (1, "employees", "E1"),
            (2, "branch", "B1"),
            (3, "members", "C1"),
            (4, "members", "C2"),
        ],
    )
    outcomes = parents.run_delete_unreferenced_parents(spark, data_dir, out_dir)
    expected = [(1, "deleted"), (2, "referenced"), (3, "referenced"), (4, "deleted")]
    assert_rows(outcomes, expected, "request_id", "outcome")
    assert saved("employees").isEmpty()
    assert_rows(saved("branch"), [("B1",)], "branch_id")
    assert_rows(saved("members"), [("C1",)], "member_id")
