"""The library's whole routine: nineteen changes, reports and desk procedures, in a fixed order."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.circulation.desk import issue_books, return_books
from lendwright.functions.dates import today
from lendwright.maintenance.books import add_books
from lendwright.maintenance.loans import delete_loans
from lendwright.maintenance.members import update_member_addresses
from lendwright.operators.joins import union_all
from lendwright.policy import CLOSING_DATE
from lendwright.reports import catalogue, loans, members, saved, staff
from lendwright.schema import (
    ADDRESS_CHANGES,
    BOOK_INTAKE,
    BOOKS,
    DELETE_REQUESTS,
    DESK_REQUESTS,
    LOANS,
    MEMBERS,
    RETURNS,
    STORED_TABLES,
    TableSpec,
)
from lendwright.sources.library import Library, read_table, open_working_copy
from lendwright.sources.warehouse import Changes, Warehouse

PROGRESS_NAME = "routine"


@dataclass(frozen=True)
class Task:
    """One step: its name, the table that shows its result, and the changes that it makes."""

    name: str
    table: str
    changes: Callable[[Warehouse], Changes]


def build_routine_tasks(
    read_feed: Callable[[TableSpec], DataFrame], as_of: date
) -> list[Task]:
    """The nineteen tasks. Each sees the tables as the tasks before it left them."""

    def change(apply: Callable, target: TableSpec, feed: TableSpec) -> Task:
        return Task(
            apply.__name__,
            target.name,
            lambda warehouse: apply(Library.of(warehouse), read_feed(feed)),
        )

    def procedure(apply: Callable, target: TableSpec) -> Task:
        return Task(
            apply.__name__,
            target.name,
            partial(apply, requests=read_feed(DESK_REQUESTS)),
        )

    def report(build: Callable, *arguments: object, table: str | None = None) -> Task:
        name = table or build.__name__
        return Task(
            build.__name__,
            name,
            lambda warehouse: Changes(
                replace={name: build(Library.of(warehouse), *arguments)}
            ),
        )

    return [
        change(add_books, BOOKS, BOOK_INTAKE),
        change(update_member_addresses, MEMBERS, ADDRESS_CHANGES),
        change(delete_loans, LOANS, DELETE_REQUESTS),
        report(loans.loans_by_employee, loans.SELF_SERVICE_DESK),
        report(staff.repeat_issuers),
        report(catalogue.book_loan_counts, table=saved.BOOK_COUNTS),
        report(catalogue.available_books, catalogue.FEATURED_CATEGORY),
        report(catalogue.category_income),
        report(members.new_active_members, as_of),
        report(staff.employee_managers),
        report(catalogue.premium_book_popularity),
        report(loans.unreturned_titles),
        report(loans.overdue_loans, as_of),
        procedure(return_books, RETURNS),
        report(staff.branch_performance, table=saved.PERFORMANCE_REPORT),
        report(members.active_members, as_of, table=saved.ACTIVE_MEMBERS),
        report(staff.top_employees),
        procedure(issue_books, LOANS),
        report(members.member_fines, as_of, table=saved.FINES),
    ]


def execute_pending_tasks(
    warehouse: Warehouse, tasks: Sequence[Task], run_name: str
) -> list[int]:
    """Do the tasks that the run of this name has not committed yet; return each task's version."""
    progress = warehouse.marks.get(PROGRESS_NAME, {})
    versions = progress["versions"] if progress.get("run") == run_name else []
    for stage in _group_into_stages(tasks[len(versions) :]):
        versions = versions + [warehouse.version + 1] * len(stage)
        mark = Changes(marks={PROGRESS_NAME: {"run": run_name, "versions": versions}})
        warehouse.commit(reduce(or_, (task.changes(warehouse) for task in stage), mark))
    return versions


def _group_into_stages(tasks: Sequence[Task]) -> Iterator[list[Task]]:
    """Reports that follow one another read the same state, so they run side by side."""
    for alters_library, group in groupby(
        tasks, lambda task: task.table in STORED_TABLES
    ):
        if alters_library:
            yield from ([task] for task in group)
        else:
            yield list(group)


def run_all_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Set up the tables and run the day's nineteen tasks, resuming where a stopped run left off.

    Returns one row per task, with the table that it wrote and how many rows that had just then.
    """
    as_of = as_of or today(spark)
    warehouse = open_working_copy(spark, data_dir, out_dir)
    tasks = build_routine_tasks(partial(read_table, spark, data_dir), as_of)
    versions = execute_pending_tasks(warehouse, tasks, as_of.isoformat())
    tables = (
        Warehouse(spark, warehouse.root, v).read(t.table)
        for t, v in zip(tasks, versions)
    )
    return union_all(
        table.agg(
            F.lit(number).alias("task_no"),
            F.lit(task.name).alias("task_name"),
            F.lit(task.table).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for number, (task, table) in enumerate(zip(tasks, tables), start=1)
    )
