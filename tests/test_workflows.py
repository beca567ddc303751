"""Tests for workflow idempotency and recovery after an interrupted run."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from lendwright import Library, Warehouse
from lendwright.analytics.ledger import LOAN_LEDGER, run_loan_ledger
from lendwright.circulation.desk import run_issue_books
from lendwright.cli import main
from lendwright.exchange.imports import run_import_library_csv
from lendwright.listings.browse import run_show_table
from lendwright.maintenance.sql import (
    ADD_BOOKS_SQL,
    DELETE_LOANS_SQL,
    UPDATE_MEMBER_ADDRESSES_SQL,
)
from lendwright.operators.constraints import ConstraintError
from lendwright.plans import closing, comparisons, repair, routine, tables
from lendwright.policy import CLOSING_DATE
from lendwright.reports import sql as report_sql
from lendwright.reports.saved import run_member_fines
from lendwright.reports.year_end import year_end_fines
from lendwright.schema import STORED_TABLES
from lendwright.sources.library import read_table, open_working_copy
from tests.desk_model import DeskModel
from tests.support import (
    SPECS,
    assert_matches_sql,
    assert_rows,
    collect_row_counts,
    connect,
)


def test_in_place_rebuild_is_idempotent(spark, awkward_dir, out_dir, saved):
    initial_counts = collect_row_counts(
        tables.run_rebuild_library_tables(spark, awkward_dir, out_dir)
    )
    assert (
        collect_row_counts(tables.run_rebuild_library_tables(spark, out_dir, out_dir))
        == initial_counts
    )
    assert collect_row_counts(saved("return_status")) == collect_row_counts(
        Library.open(spark, awkward_dir).returns
    )


def test_child_tables_must_be_dropped_before_parents(spark, awkward_dir):
    warehouse = open_working_copy(spark, awkward_dir)
    with pytest.raises(ConstraintError, match="issued_status"):
        tables.drop_stored_table(warehouse, "members")
    for name in ("issued_status", "members", "members"):
        tables.drop_stored_table(warehouse, name)
    assert warehouse.table_names == ["branch", "employees", "books", "return_status"]


def test_drops_persist_across_runs_until_warehouse_is_empty(
    spark, awkward_dir, out_dir
):
    remaining_tables = list(STORED_TABLES)
    while remaining_tables:
        description_df = tables.run_drop_table(
            spark, awkward_dir, out_dir, remaining_tables.pop()
        )
        assert Warehouse(spark, out_dir).table_names == remaining_tables
    assert description_df.isEmpty()


def test_rebuild_commits_one_version_and_resets_processing_state(
    spark, awkward_dir, out_dir
):
    run_issue_books(spark, awkward_dir, out_dir)
    year_end_fines(spark, awkward_dir, out_dir)
    version = Warehouse(spark, out_dir).version
    tables.run_rebuild_library_tables(spark, awkward_dir, out_dir)
    rebuilt = Warehouse(spark, out_dir)
    assert (rebuilt.version, set(rebuilt.table_names)) == (
        version + 1,
        {*STORED_TABLES, "fines"},
    )
    run_issue_books(spark, awkward_dir, out_dir)
    DeskModel(awkward_dir).apply("issue").assert_equals(Warehouse(spark, out_dir))

    run_import_library_csv(spark, awkward_dir, out_dir)
    imported = Warehouse(spark, out_dir)
    assert "desk_outcomes" not in imported and "last_applied_seq" not in imported.marks


def test_fines_support_current_date_custom_policy_and_show_table(
    spark, data_dir_of, out_dir
):
    data_dir = data_dir_of(
        members=[("C1",)], issued_status=[("L1", "C1", None, "2025-08-21")]
    )
    assert_rows(year_end_fines(spark, data_dir), [("C1", 0, "0.00", 1)])
    assert_rows(run_member_fines(spark, data_dir), [(1,)], "overdue_books")
    policy_options = {
        "as_of": CLOSING_DATE,
        "grace_days": 7,
        "daily_fine": Decimal("0.10"),
    }
    run_member_fines(spark, data_dir, out_dir, **policy_options)
    assert_rows(run_show_table(spark, out_dir, "fines"), [("C1", 1, "0.30", 1)])


def test_resumed_repair_logs_net_changes(
    spark, data_dir_of, out_dir, saved, monkeypatch
):
    return_row = ("R1", "L1", None, "2025-01-09")
    data_dir = data_dir_of(
        books=[("K1", "Old", None, None, "no"), ("K2", "Same")],
        issued_status=[("L1", None, None, "2025-01-01", "K1")],
        return_status=[return_row, return_row, ("R2", None)],
        book_intake=[(1, "K1", "New"), (2, "K2", "Same"), (3, "K3", "Fresh")],
        loan_intake=[(1, "L2", None, None, "K3"), (2, "L3", None, None, "K9")],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(repair, "release_returned_books", lambda _: 1 / 0)
        repair.run_repair_library(spark, data_dir, out_dir)
    expected = [
        ("books", "K1", 1, 1, ["book_title", "status"]),
        ("books", "K3", 0, 1, []),
        ("issued_status", "L1", 1, 1, ["issued_book_name"]),
        ("issued_status", "L2", 0, 1, []),
        ("return_status", "L1", 2, 1, ["return_book_name", "return_book_isbn"]),
        ("return_status", None, 1, 0, []),
    ]
    assert_rows(repair.run_repair_library(spark, data_dir, out_dir), expected)
    assert repair.run_repair_library(spark, data_dir, out_dir).isEmpty()
    assert_rows(
        saved(repair.REMOVED_RETURNS),
        [("surplus_return",), ("unknown_loan",)],
        "reason",
    )


def test_audit_finds_stale_metrics_after_deleted_and_late_arriving_loans(
    spark, data_dir_of, out_dir, saved
):
    data_dir = data_dir_of(
        members=[("C1",)],
        books=[("K1",), ("K2",)],
        issued_status=[("IS104", "C1", None, "2025-07-30", "K1")],
        loan_intake=[(1, "IS104", "C1", "2025-08-30", "K2")],
    )
    expected = [
        ("book_cnts", "K1", "no_issued", "1.00", None),
        ("book_cnts", "K2", "no_issued", None, "1.00"),
        ("fines", "C1", "overdue_books", "1.00", "0.00"),
        ("fines", "C1", "total_fines", "1.00", "0.00"),
    ]
    assert_rows(comparisons.run_audit_saved_reports(spark, data_dir, out_dir), expected)
    assert_rows(saved("fines"), [("C1", 1, "1.00", 1)])


def test_policy_comparison_returns_only_affected_members(spark, data_dir_of):
    issue_dates = {
        "C1": "2025-08-10",
        "C2": "2025-08-09",
        "C3": "2024-08-30",
        "C4": "2025-07-23",
    }
    data_dir = data_dir_of(
        members=zip(issue_dates),
        issued_status=[
            (member_id, member_id, None, day) for member_id, day in issue_dates.items()
        ],
        return_status=[(None, "C3")],
    )
    # C4 is excluded because its 39-day-old loan incurs a 4.50 fine under both policies.
    expected = [("C2", 0, "0.00", 1, 1, "0.25", 1), ("C3", 0, "0.00", 1, 0, "0.00", 0)]
    assert_rows(comparisons.run_compare_lending_policies(spark, data_dir), expected)


def test_refresh_replaces_all_reports_in_one_version(
    spark, awkward_dir, data_dir_of, out_dir
):
    closing.run_refresh_saved_reports(spark, awkward_dir, out_dir)
    totals_df = closing.run_refresh_saved_reports(
        spark, data_dir_of(), out_dir, as_of=None
    )
    assert_rows(totals_df, [(0, "0.00")] * 4, "row_count", "total")
    assert Warehouse(spark, out_dir).version == 2


def test_ledger_month_overwrite_preserves_other_partitions(spark, data_dir_of, out_dir):
    def write_loans(*issue_dates):
        return data_dir_of(
            issued_status=[
                (f"L{n}", None, None, day) for n, day in enumerate(issue_dates)
            ]
        )

    run_loan_ledger(
        spark, write_loans("2025-01-31", "2025-02-01", "2025-03-01", None), out_dir
    )
    run_loan_ledger(
        spark, write_loans("2025-02-28", "2025-03-09"), out_dir, month=date(2025, 2, 14)
    )
    ledger_df = run_loan_ledger(spark, write_loans(), out_dir, month=date(2025, 1, 1))
    expected = [
        ("2025-02-28", "2025-02-01"),
        ("2025-03-01", "2025-03-01"),
        (None, None),
    ]
    assert_rows(ledger_df, expected, "issued_date", "issue_month")
    assert len(Warehouse(spark, out_dir).folders(LOAN_LEDGER)) == 3


def test_routine_resumes_and_tasks_read_upstream_changes(
    spark, awkward_dir, data_dir_of, out_dir, saved
):
    tasks = routine.build_routine_tasks(
        partial(read_table, spark, awkward_dir), CLOSING_DATE
    )
    routine.execute_pending_tasks(
        open_working_copy(spark, awkward_dir, out_dir), tasks[:14], str(CLOSING_DATE)
    )
    folders_before_resume = Warehouse(spark, out_dir).folders("overdue_loans")
    summary_df = routine.run_all_tasks(spark, awkward_dir, out_dir)
    assert_rows(summary_df, [(task_no,) for task_no in range(1, 20)], "task_no")
    assert Warehouse(spark, out_dir).folders("overdue_loans") == folders_before_resume

    maintenance_queries = {
        "books": ADD_BOOKS_SQL,
        "members": UPDATE_MEMBER_ADDRESSES_SQL,
        "issued_status": DELETE_LOANS_SQL,
    }
    with connect(awkward_dir) as connection:
        expected_tables = {
            name: connection.sql(maintenance_queries.get(name, f"FROM {name}"))
            .select(*spec.columns)
            .fetchall()
            for name, spec in SPECS.items()
        }
    expected_dir = data_dir_of(**expected_tables)
    expected_counts = [(len(expected_tables[name]),) for name in maintenance_queries]
    assert_rows(summary_df.filter("task_no <= 3"), expected_counts, "row_count")
    model = DeskModel(expected_dir)
    for task in tasks[3:]:
        if task.name in ("return_books", "issue_books"):
            model.apply(task.name.removesuffix("_books"))
            expected_tables |= {
                "issued_status": model.loans.values(),
                "return_status": model.returns,
            }
            expected_dir = data_dir_of(**expected_tables)
        else:
            sql = getattr(report_sql, f"{task.name.upper()}_SQL")
            assert_matches_sql(saved(task.table), sql, expected_dir)
    assert_rows(saved("books"), model.status.items(), "isbn", "status")


def test_cli_passes_typed_options(spark, data_dir_of, out_dir, tmp_path, capsys):
    data_dir = data_dir_of(
        members=[("C1",)], issued_status=[("L1", "C1", None, "2024-01-01")]
    )
    base_args = ["member_fines", data_dir, "--out-dir", out_dir]
    main([*base_args, "--as-of", "2024-02-03"])
    assert "1.50" in capsys.readouterr().out
    main([*base_args, "--overwrite", "--result-dir", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).first()["total_fines"] > 100
