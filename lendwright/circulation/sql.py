"""DuckDB SQL reference implementations of the desk procedures, used by tests to verify the jobs."""

from lendwright.functions.sql import within_length_limits, known

_ISSUES = f"""(
    SELECT *, issued_id IS NOT NULL AND {within_length_limits(issued_id=10)}
              AND issued_id NOT IN (SELECT issued_id FROM issued_status)
              AND seq = min(seq) OVER (PARTITION BY issued_id)
              AND {known("member_id", "member_id", "members")}
              AND {known("emp_id", "emp_id", "employees")} AS sound
    FROM desk_requests WHERE kind = 'issue'
)"""

_RETURNS = f"""(
    SELECT * EXCLUDE (isbn), {within_length_limits(return_id=10, issued_id=10, book_quality=10)} AS sound
    FROM desk_requests WHERE kind = 'return'
)"""

# Every request with its outcome, computed by replaying each book's requests sequentially.
REPLAYED_LOG = f"""(
    WITH RECURSIVE issues AS {_ISSUES}, returns AS {_RETURNS},
    loans AS (
        SELECT issued_id, issued_book_isbn AS isbn, true AS stored FROM issued_status
        UNION ALL SELECT issued_id, isbn, false FROM issues WHERE sound
    ), calls AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY seq) AS step
        FROM (
            SELECT seq, kind, issued_id, isbn, sound, false AS stored FROM issues
            UNION ALL
            SELECT seq, kind, issued_id, isbn, sound, stored
            FROM returns LEFT JOIN loans USING (issued_id)
        )
    ), replay(isbn, step, seq, outcome, available, lent) AS (
        SELECT DISTINCT isbn, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR,
               coalesce(status = 'yes', false), []::VARCHAR[]
        FROM calls LEFT JOIN books USING (isbn)
        UNION ALL
        SELECT calls.isbn, calls.step, calls.seq, CASE
                   WHEN kind = 'issue' AND (NOT available OR books.isbn IS NULL) THEN 'unavailable'
                   WHEN NOT sound THEN 'rejected'
                   WHEN kind = 'issue' THEN 'issued'
                   WHEN stored OR list_contains(lent, issued_id) THEN 'returned'
                   ELSE 'unknown_loan'
               END AS verdict,
               CASE verdict WHEN 'issued' THEN false WHEN 'returned' THEN true ELSE available END,
               if(verdict = 'issued', list_append(lent, issued_id), lent)
        FROM replay
        JOIN calls ON calls.isbn = replay.isbn AND calls.step = replay.step + 1
        LEFT JOIN books ON books.isbn = calls.isbn
    )
    SELECT request.* REPLACE (calls.isbn AS isbn), coalesce(replay.outcome, CASE
        WHEN calls.kind IS NULL THEN 'ignored'
        WHEN calls.kind = 'issue' THEN 'unavailable'
        WHEN NOT sound THEN 'rejected'
        WHEN stored THEN 'returned'
        ELSE 'unknown_loan'
    END) AS outcome
    FROM desk_requests request
    LEFT JOIN calls ON calls.seq = request.seq
    LEFT JOIN replay ON replay.seq = request.seq
)"""

ROUTE_BY_AVAILABILITY_SQL = """
SELECT seq, isbn, book_title, status, if(status = 'yes', 'available', 'unavailable') AS route
FROM desk_requests LEFT JOIN books USING (isbn)
WHERE kind = 'issue'
"""

RETURN_BOOKS_SQL = f"""
SELECT seq,
       CASE WHEN NOT sound THEN 'rejected' WHEN loan.issued_id IS NULL THEN 'unknown_loan'
            ELSE 'returned' END AS outcome,
       CASE WHEN sound THEN issued_book_isbn END AS isbn,
       CASE WHEN sound
            THEN 'Thank you for returning the book: ' || coalesce(issued_book_name, '<NULL>')
       END AS message
FROM {_RETURNS} request LEFT JOIN issued_status loan ON loan.issued_id = request.issued_id
"""

ISSUE_BOOKS_SQL = f"""
SELECT seq, outcome, CASE outcome
    WHEN 'issued' THEN 'Book records added successfully for book isbn : '
    WHEN 'unavailable'
        THEN 'Sorry to inform you the book you have requested is unavailable book_isbn: '
END || coalesce(isbn, '<NULL>') AS message
FROM (
    SELECT seq, isbn, CASE
        WHEN status IS DISTINCT FROM 'yes' OR bool_or(sound) OVER earlier THEN 'unavailable'
        WHEN sound THEN 'issued' ELSE 'rejected'
    END AS outcome
    FROM {_ISSUES} LEFT JOIN books USING (isbn)
    WINDOW earlier AS (
        PARTITION BY isbn ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
"""

APPLY_CIRCULATION_SQL = f"SELECT seq, kind, outcome FROM {REPLAYED_LOG}"

RESUME_CIRCULATION_SQL = f"""
SELECT isbn,
       CASE arg_max(outcome, seq) FILTER (outcome IN ('issued', 'returned'))
            WHEN 'issued' THEN 'no' WHEN 'returned' THEN 'yes' ELSE books.status END AS status,
       count(*) FILTER (outcome = 'issued') AS issues_granted,
       count(*) FILTER (kind = 'issue' AND outcome <> 'issued') AS issues_refused
FROM books LEFT JOIN {REPLAYED_LOG} USING (isbn)
GROUP BY isbn, books.status
"""

BOOK_WAITING_LISTS_SQL = f"""
WITH outcomes AS MATERIALIZED {REPLAYED_LOG},
waiting AS (
    SELECT isbn, member_id, count(*) AS requests, min(seq) AS first_seq,
           arg_min(requested_at, seq) AS waiting_since
    FROM outcomes refused SEMI JOIN members USING (member_id)
    WHERE outcome = 'unavailable' AND NOT EXISTS (
        FROM outcomes later
        WHERE later.outcome = 'issued' AND later.seq > refused.seq
          AND later.isbn = refused.isbn AND later.member_id = refused.member_id)
    GROUP BY ALL
)
SELECT waiting.*, row_number() OVER (PARTITION BY isbn ORDER BY first_seq) AS queue_position,
       queue_position = 1 AND status IS NOT DISTINCT FROM 'yes' AS ready
FROM waiting JOIN ({RESUME_CIRCULATION_SQL}) USING (isbn)
"""
