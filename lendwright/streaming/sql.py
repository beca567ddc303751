"""DuckDB reference queries that the tests use to check the streaming jobs' final results."""

from lendwright.circulation.sql import REPLAYED_LOG
from lendwright.exchange.sql import FILE_ROWS
from lendwright.functions.sql import AS_OF_DATE, LOANS_WITH_RETURN
from lendwright.maintenance.sql import LATEST_ADDRESS_CHANGES, VALIDATED_OFFLINE_LOANS
from lendwright.reports.sql import BRANCH_PERFORMANCE_SQL

STREAM_CSV_IMPORT_SQL = f"""
WITH data_lines AS (
    {" UNION ALL ".join(f"SELECT line_id, well_formed FROM {rows}" for rows in FILE_ROWS.values())}
)
SELECT table_name, file_name, count(well_formed) AS data_lines,
       count(*) FILTER (well_formed) AS accepted_lines,
       count(*) FILTER (NOT well_formed) AS malformed_lines
FROM import_lines LEFT JOIN data_lines USING (line_id)
WHERE table_name IN {tuple(FILE_ROWS)}
GROUP BY ALL
"""

STREAM_LOAN_INTAKE_SQL = (
    f"SELECT intake_id, issued_id, outcome FROM {VALIDATED_OFFLINE_LOANS}"
)

STREAM_DISTINCT_RETURNS_SQL = "SELECT DISTINCT * FROM return_status"

STREAM_ADDRESS_UPSERTS_SQL = f"""
SELECT member_id, new_address AS member_address, changed_at, change_id FROM {LATEST_ADDRESS_CHANGES}
"""

STREAM_BOOK_COUNTS_SQL = """
SELECT isbn, book_title, count(*) AS no_issued, max(issued_date) AS last_issued
FROM issued_status JOIN books ON isbn = issued_book_isbn
GROUP BY ALL
"""

STREAM_BRANCH_PERFORMANCE_SQL = BRANCH_PERFORMANCE_SQL

STREAM_OVERDUE_ALERTS_SQL = f"""
SELECT issued_id, issued_member_id, issued_date + 30 AS due_date, first_return AS cleared_on
FROM {LOANS_WITH_RETURN}
WHERE due_date < {AS_OF_DATE} AND (first_return IS NULL OR first_return > due_date)
"""

STREAM_CIRCULATION_SQL = f"""
SELECT seq, issued_id, member_id AS issued_member_id, requested_at::DATE AS issued_date,
       isbn AS issued_book_isbn, emp_id AS issued_emp_id
FROM {REPLAYED_LOG} WHERE outcome = 'issued'
"""

STREAM_DESK_LOAD_SQL = """
SELECT branch_id, date_trunc('hour', requested_at) AS window_start, count(*) AS requests,
       count(DISTINCT member_id) AS distinct_members
FROM desk_requests LEFT JOIN employees USING (emp_id)
WHERE kind = 'issue'
GROUP BY ALL
"""

STREAM_MEMBER_VISITS_SQL = """
WITH gaps AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY member_id ORDER BY requested_at)
              AS gap
    FROM desk_requests WHERE kind = 'issue' AND member_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
              OVER (PARTITION BY member_id ORDER BY requested_at) AS visit
    FROM gaps
)
SELECT member_id, min(requested_at) AS visit_start, max(requested_at) AS visit_end,
       count(*) AS requests, count(DISTINCT isbn) AS distinct_books
FROM numbered GROUP BY member_id, visit
"""
