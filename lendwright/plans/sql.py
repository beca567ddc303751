"""The workflows' results in plain DuckDB SQL, which the tests compare the jobs with."""

from lendwright.circulation.sql import REPLAYED_LOG
from lendwright.functions.sql import AS_OF_DATE, LOANS_WITH_RETURN, over
from lendwright.maintenance.sql import (
    APPEND_OFFLINE_LOANS_SQL,
    BACKFILL_LOAN_TITLES_SQL,
    CONSOLIDATE_RETURNS_SQL,
    RELEASE_RETURNED_BOOKS_SQL,
    UPSERT_BOOKS_SQL,
)
from lendwright.reports.sql import (
    ACTIVE_MEMBERS_SQL,
    BOOK_LOAN_COUNTS_SQL,
    BRANCH_PERFORMANCE_SQL,
    FINES_TEMPLATE,
    MEMBER_FINES_SQL,
)
from lendwright.schema import STORED_TABLES


def _describe_tables_sql(tables: list[str]) -> str:
    return "UNION ALL".join(
        f"""
        SELECT '{table}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
               '{field.data_type.simpleString()}' AS data_type, count(*) AS row_count,
               count(*) - count({field.name}) AS null_count
        FROM {table}
        """
        for table in tables
        for ordinal, field in enumerate(STORED_TABLES[table].fields, start=1)
    )


REBUILD_LIBRARY_TABLES_SQL = _describe_tables_sql(list(STORED_TABLES))

DROP_TABLE_SQL = _describe_tables_sql(
    [table for table in STORED_TABLES if table != "return_status"]
)

COPY_TABLE_SQL = "SELECT * FROM members"

SAVE_OPEN_LOANS_SQL = (
    "SELECT * FROM issued_status ANTI JOIN return_status USING (issued_id)"
)

REFRESH_SAVED_REPORTS_SQL = "UNION ALL".join(
    f"""
    SELECT '{name}' AS report_name, count(*) AS row_count,
           coalesce({total}, 0)::DECIMAL(20, 2) AS total
    FROM ({report})
    """
    for name, total, report in [
        ("book_cnts", "sum(no_issued)", BOOK_LOAN_COUNTS_SQL),
        ("performance_report", "sum(revenue)", BRANCH_PERFORMANCE_SQL),
        ("active_members", "count(DISTINCT member_id)", ACTIVE_MEMBERS_SQL),
        ("fines", "sum(total_fines)", MEMBER_FINES_SQL),
    ]
)

CLOSE_CIRCULATION_PERIOD_SQL = f"""
WITH outcomes AS {REPLAYED_LOG},
all_loans AS (
    SELECT issued_id, issued_member_id, issued_date FROM issued_status
    UNION ALL
    SELECT issued_id, member_id, requested_at::DATE FROM outcomes WHERE outcome = 'issued'
), all_returns AS (
    SELECT issued_id FROM return_status
    UNION ALL
    SELECT issued_id FROM outcomes WHERE outcome IN ('returned', 'unknown_loan')
)
{FINES_TEMPLATE.format(day="2025-10-31", loans="all_loans", returns="all_returns")}
"""

_REPORT_METRICS = "UNION ALL".join(
    f"""
    SELECT '{name}' AS report_name, {key} AS row_key, '{measure}' AS measure,
           sum({1 if measure == "rows" else measure})::DECIMAL(20, 2) AS value
    FROM ({report}) GROUP BY {key}
    """
    for name, report, key, measures in [
        ("book_cnts", BOOK_LOAN_COUNTS_SQL, "isbn", "no_issued"),
        (
            "performance_report",
            BRANCH_PERFORMANCE_SQL,
            "branch_id",
            "number_book_issued number_of_book_return revenue",
        ),
        ("active_members", ACTIVE_MEMBERS_SQL, "member_id", "rows"),
        (
            "fines",
            MEMBER_FINES_SQL,
            "member_id",
            "overdue_books total_fines total_issued",
        ),
    ]
    for measure in measures.split()
)

AUDIT_SAVED_REPORTS_SQL = f"""
WITH remaining AS MATERIALIZED (FROM issued_status WHERE issued_id <> 'IS104'),
grown AS MATERIALIZED {over(APPEND_OFFLINE_LOANS_SQL, issued_status="FROM remaining")}
SELECT report_name, row_key, measure, saved.value AS saved_value, fresh.value AS current_value
FROM ({_REPORT_METRICS}) saved
FULL JOIN {over(_REPORT_METRICS, issued_status="FROM grown")} fresh USING (report_name, row_key, measure)
WHERE saved.value IS DISTINCT FROM fresh.value
"""


def _policy_metrics_sql(
    prefix: str, grace_days: int, daily_fine: str, window_start: str
) -> str:
    late_days = (
        f"if(returned, 0, greatest({AS_OF_DATE} - issued_date - {grace_days}, 0))"
    )
    return f"""
        count(*) FILTER ({late_days} > 0) AS {prefix}overdue_books,
        (sum({late_days}) * {daily_fine})::DECIMAL(20, 2) AS {prefix}total_fines,
        count(*) FILTER (issued_date >= DATE '{window_start}') AS {prefix}recent_loans"""


COMPARE_LENDING_POLICIES_SQL = f"""
SELECT member_id, {_policy_metrics_sql("", 30, "0.50", "2024-02-29")},
       {_policy_metrics_sql("proposed_", 21, "0.25", "2024-08-31")}
FROM members JOIN {LOANS_WITH_RETURN} ON issued_member_id = member_id
GROUP BY member_id
HAVING overdue_books <> proposed_overdue_books OR total_fines <> proposed_total_fines
    OR recent_loans <> proposed_recent_loans
"""


def _net_changes_sql(table: str, key: str, repaired: str) -> str:
    differing = ", ".join(
        f"CASE WHEN bool_or(was.{name} IS DISTINCT FROM became.{name}) THEN '{name}' END"
        for name in STORED_TABLES[table].columns
    )
    return f"""
    SELECT '{table}' AS table_name, {key} AS row_key, count(was.here) AS rows_before,
           count(DISTINCT became.here) AS rows_after,
           if(rows_before * rows_after = 0, [],
              [name FOR name IN [{differing}] IF name IS NOT NULL]) AS changed_columns
    FROM (SELECT *, true AS here FROM {table}) was
    FULL JOIN (SELECT *, true AS here FROM {repaired}) became USING ({key})
    GROUP BY row_key
    """


REPAIR_LIBRARY_SQL = f"""
WITH merged AS MATERIALIZED ({UPSERT_BOOKS_SQL}),
grown AS MATERIALIZED {over(APPEND_OFFLINE_LOANS_SQL, books="FROM merged")},
titled AS MATERIALIZED
    {over(BACKFILL_LOAN_TITLES_SQL, books="FROM merged", issued_status="FROM grown")},
single AS MATERIALIZED {over(CONSOLIDATE_RETURNS_SQL, issued_status="FROM titled")},
released AS {
    over(
        RELEASE_RETURNED_BOOKS_SQL,
        books="FROM merged",
        issued_status="FROM titled",
        return_status="FROM single",
    )
}
FROM (
    {_net_changes_sql("books", "isbn", "released")}
    UNION ALL {_net_changes_sql("issued_status", "issued_id", "titled")}
    UNION ALL {_net_changes_sql("return_status", "issued_id", "single")}
)
WHERE rows_before <> rows_after OR len(changed_columns) > 0
"""
