"""DuckDB reference queries used by the tests to validate the analytics jobs."""

from lendwright.functions.sql import (
    AS_OF_DATE,
    LOANS_WITH_RETURN,
    MONTH_ENDS,
    fines,
    normalize_text,
)

_AGE = f"{AS_OF_DATE} - issued_date"
_ISSUE_MONTH = "date_trunc('month', issued_date)::DATE"

MONTH_END_FINES_SQL = f"""
WITH open_loans AS (
    SELECT month_end, issued_member_id, month_end - issued_date AS age
    FROM issued_status loan
    JOIN members ON member_id = issued_member_id
    JOIN {MONTH_ENDS} ON issued_date <= month_end
    ANTI JOIN return_status back
        ON back.issued_id = loan.issued_id AND (return_date IS NULL OR return_date <= month_end)
)
SELECT month_end, count(age) AS open_loans, count(*) FILTER (age > 30) AS overdue_books,
       count(DISTINCT issued_member_id) FILTER (age > 30) AS members_fined,
       {fines("age")} AS total_fines
FROM {MONTH_ENDS} LEFT JOIN open_loans USING (month_end)
GROUP BY month_end
"""

LATE_RETURN_FINES_SQL = f"""
SELECT member_id, count(*) AS late_returns,
       sum(first_return - issued_date - 30)::BIGINT AS days_late,
       {fines("first_return - issued_date")} AS total_fines
FROM {LOANS_WITH_RETURN} JOIN members ON member_id = issued_member_id
WHERE first_return - issued_date > 30
GROUP BY member_id
"""

OVERDUE_AGING_SQL = f"""
SELECT branch_id, CASE
           WHEN age > 365 THEN 'over_365' WHEN age > 90 THEN '91_365' WHEN age > 60 THEN '61_90'
           WHEN age > 30 THEN '31_60' WHEN age IS NULL THEN 'undated' ELSE 'not_due'
       END AS age_band,
       count(*) AS open_loans, {fines("age")} AS total_fines
FROM (SELECT *, {_AGE} AS age FROM issued_status ANTI JOIN return_status USING (issued_id))
LEFT JOIN employees ON emp_id = issued_emp_id
GROUP BY ALL
"""

OVERDUE_NOTICES_SQL = f"""
SELECT member_id, member_name, member_address,
       coalesce(trim(member_address, ' '), '') <> '' AS deliverable,
       list(issued_id ORDER BY issued_date, issued_id) AS loan_ids, {fines(_AGE)} AS total_fines,
       'You have ' || count(*) || ' overdue loan(s). Your fines come to ' || total_fines
           || '. Please bring the books back.' AS message
FROM issued_status
ANTI JOIN return_status USING (issued_id)
JOIN members ON member_id = issued_member_id
WHERE {_AGE} > 30
GROUP BY member_id, member_name, member_address
"""

LOAN_LEDGER_SQL = f"""
SELECT issued_id, issued_date, {_ISSUE_MONTH} AS issue_month, issued_member_id, member_name,
       issued_book_isbn, book_title, category, rental_price, branch_id, first_return AS return_date,
       CASE WHEN returned THEN 'returned' WHEN {_AGE} > 30 THEN 'overdue' ELSE 'open' END
           AS loan_state,
       if(returned, first_return - issued_date, {_AGE})::INTEGER AS days_out
FROM {LOANS_WITH_RETURN}
LEFT JOIN members ON member_id = issued_member_id
LEFT JOIN books ON isbn = issued_book_isbn
LEFT JOIN employees ON emp_id = issued_emp_id
"""

MEMBER_ACCOUNTS_SQL = f"""
SELECT member_id, count(issued_id) AS loans, count(DISTINCT issued_book_isbn) AS distinct_books,
       min(issued_date) AS first_loan, max(issued_date) AS last_loan,
       coalesce(sum(rental_price), 0)::DECIMAL(20, 2) AS rental_charges,
       count(*) FILTER (NOT returned) AS open_loans,
       {fines(f"if(returned, 0, {_AGE})")} AS total_fines
FROM members
LEFT JOIN {LOANS_WITH_RETURN} ON member_id = issued_member_id
LEFT JOIN books ON isbn = issued_book_isbn
GROUP BY member_id
"""

LAPSED_MEMBERS_SQL = f"""
SELECT member_id, member_name, max(issued_date) AS last_loan,
       count(*) FILTER (NOT returned) AS open_loans
FROM members LEFT JOIN {LOANS_WITH_RETURN} ON member_id = issued_member_id
GROUP BY member_id, member_name
HAVING count(*) FILTER (greatest(reg_date, issued_date) >= DATE '2024-02-29') = 0
"""

COHORT_RETENTION_SQL = """
WITH cohorts AS (
    SELECT member_id, date_trunc('month', reg_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM members
)
SELECT cohort_month, date_diff('month', cohort_month, issued_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT member_id) AS borrowers, borrowers / cohort_size AS retention
FROM cohorts JOIN issued_status ON member_id = issued_member_id
WHERE issued_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
"""

BRANCH_MONTHLY_ROLLUP_SQL = f"""
SELECT CASE WHEN branch_id IS NULL THEN 'total' WHEN issue_month IS NULL THEN 'branch'
            ELSE 'branch_month' END AS grain,
       branch_id, issue_month, count(*) AS loans, count(*) FILTER (loan.returned) AS returned,
       count(DISTINCT issued_member_id) AS borrowers,
       coalesce(sum(rental_price), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, {_ISSUE_MONTH} AS issue_month FROM {LOANS_WITH_RETURN}) loan
JOIN books ON isbn = issued_book_isbn
JOIN employees ON emp_id = issued_emp_id
SEMI JOIN branch USING (branch_id)
WHERE issued_date IS NOT NULL
GROUP BY ROLLUP (branch_id, issue_month)
"""

TOP_EMPLOYEES_PER_BRANCH_SQL = """
SELECT branch_id,
       (row_number() OVER (PARTITION BY branch_id ORDER BY count(*) DESC, emp_id))
           ::INTEGER AS place,
       emp_id, emp_name, count(*) AS books_issued,
       count(*) / sum(count(*)) OVER (PARTITION BY branch_id) AS branch_share
FROM employees JOIN issued_status ON emp_id = issued_emp_id
WHERE branch_id IS NOT NULL
GROUP BY branch_id, emp_id, emp_name
QUALIFY place <= 3
"""

DAILY_OPEN_LOANS_SQL = f"""
WITH spans AS (
    SELECT category, issued_date,
           CASE WHEN first_return > issued_date THEN first_return WHEN returned THEN issued_date END
               AS ended
    FROM {LOANS_WITH_RETURN} JOIN books ON isbn = issued_book_isbn
    WHERE issued_date IS NOT NULL
), days AS (SELECT DATE '2022-09-01' + range::INTEGER AS calendar_day FROM range(1096))
SELECT category, calendar_day, count(*) FILTER (issued_date = calendar_day) AS issued,
       count(*) FILTER (ended = calendar_day) AS returned,
       count(*) FILTER (issued_date <= calendar_day AND (ended IS NULL OR ended > calendar_day))
           AS open_loans
FROM spans, days
GROUP BY ALL
"""

BOOK_UTILIZATION_SQL = f"""
WITH covered AS (
    SELECT issued_book_isbn AS isbn, calendar_day
    FROM {LOANS_WITH_RETURN}
    JOIN (SELECT {AS_OF_DATE} - range::INTEGER AS calendar_day FROM range(365))
        ON calendar_day >= issued_date AND (NOT returned OR calendar_day < first_return)
)
SELECT isbn, count(DISTINCT calendar_day)::INTEGER AS days_out, days_out / 365 AS utilization
FROM books LEFT JOIN covered USING (isbn)
GROUP BY isbn
"""

TOP_BOOKS_PER_CATEGORY_SQL = f"""
SELECT category, issue_month,
       (row_number() OVER (PARTITION BY category, issue_month ORDER BY times_issued DESC, isbn))
           ::INTEGER AS place,
       isbn, book_title, times_issued
FROM (
    SELECT category, {_ISSUE_MONTH} AS issue_month, isbn, book_title, count(*) AS times_issued
    FROM issued_status JOIN books ON isbn = issued_book_isbn
    WHERE issued_date IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
"""

RETURN_CONDITION_SQL = """
SELECT category, coalesce(nullif(lower(trim(book_quality, ' ')), ''), 'unrecorded') AS quality,
       count(*) AS return_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM (SELECT DISTINCT * FROM return_status)
JOIN issued_status USING (issued_id)
JOIN books ON isbn = issued_book_isbn
GROUP BY category, quality
"""

MANAGEMENT_CHAIN_SQL = """
WITH RECURSIVE reports_to AS (
    SELECT worker.emp_id, manager_id, boss.emp_name AS manager
    FROM employees worker
    JOIN branch USING (branch_id)
    JOIN employees boss ON boss.emp_id = manager_id
), chain(emp_id, superior_id, superior_name, passed) AS (
    SELECT emp_id, emp_id, emp_name, [emp_id] FROM employees
    UNION ALL
    SELECT chain.emp_id, manager_id, manager, list_append(passed, manager_id)
    FROM chain JOIN reports_to ON reports_to.emp_id = superior_id
    WHERE NOT list_contains(passed, manager_id)
)
SELECT emp_id, superior_id, superior_name, (len(passed) - 1)::INTEGER AS levels_up
FROM chain WHERE emp_id <> superior_id
"""

MEMBER_HOUSEHOLDS_SQL = f"""
WITH RECURSIVE residences AS (
    SELECT member_id, {normalize_text("member_address")} AS address FROM members
    UNION
    SELECT member_id, {normalize_text("new_address")} FROM address_changes SEMI JOIN members USING (member_id)
), linked(member_id, other) AS (
    SELECT member_id, member_id FROM members
    UNION
    SELECT linked.member_id, neighbour.member_id
    FROM linked
    JOIN residences own ON own.member_id = other
    JOIN residences neighbour ON neighbour.address = own.address AND own.address <> ''
)
SELECT member_id, min(other) AS household_id, count(*) AS household_size
FROM linked GROUP BY member_id
"""

CO_BORROWED_BOOKS_SQL = """
WITH readers AS (
    SELECT *, count(*) OVER (PARTITION BY isbn) AS size
    FROM (SELECT DISTINCT issued_book_isbn AS isbn, issued_member_id AS reader FROM issued_status)
    WHERE reader IS NOT NULL
)
SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, count(*) AS shared_readers,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM readers a JOIN readers b ON a.reader = b.reader AND a.isbn < b.isbn
GROUP BY a.isbn, b.isbn, a.size, b.size
HAVING count(*) >= 3
"""

# Exact results used to validate the approximate aggregations.

EXACT_ACTIVE_MEMBERS_SQL = f"""
SELECT month_end, count(issued_id) AS loans, count(DISTINCT issued_member_id) AS active_members
FROM {MONTH_ENDS}
LEFT JOIN issued_status ON date_diff('month', issued_date, month_end) BETWEEN 0 AND 17
GROUP BY ALL
"""

EXACT_CATEGORY_BORROWERS_SQL = """
SELECT category, year(issued_date) AS loan_year, count(*) AS loans,
       count(DISTINCT issued_member_id) AS borrowers
FROM issued_status JOIN books ON isbn = issued_book_isbn
WHERE issued_date IS NOT NULL
GROUP BY category, ROLLUP (loan_year)
"""

LOAN_DURATIONS_SQL = f"""
SELECT category, list(first_return - issued_date) AS durations
FROM {LOANS_WITH_RETURN} JOIN books ON isbn = issued_book_isbn
WHERE first_return >= issued_date
GROUP BY ALL
"""

LOANS_PER_KEY_SQL = """
SELECT name AS column_name, value AS key_value, count(*) AS loans
FROM (UNPIVOT issued_status ON issued_member_id, issued_book_isbn, issued_emp_id)
GROUP BY ALL
"""
