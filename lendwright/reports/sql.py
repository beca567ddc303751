"""Reference DuckDB queries for the standard reports, used by the tests to verify job output."""

from lendwright.functions.sql import mean

LOOKUP_BOOK_SQL = "SELECT * FROM books WHERE isbn = '990-00-000-0000-0'"

AVAILABLE_BOOKS_SQL = """
SELECT book_title, rental_price
FROM books
WHERE category = 'Classic' AND status = 'yes'
ORDER BY rental_price DESC NULLS FIRST, isbn
"""

BOOK_LOAN_COUNTS_SQL = """
SELECT isbn, book_title, count(*) AS no_issued
FROM issued_status JOIN books ON isbn = issued_book_isbn
GROUP BY ALL
"""

PREMIUM_BOOK_POPULARITY_SQL = """
SELECT isbn, book_title, rental_price,
       (SELECT count(*) FROM issued_status WHERE issued_book_isbn = isbn) AS times_issued
FROM books
WHERE rental_price > 6
ORDER BY times_issued DESC, isbn
"""

CATEGORY_INCOME_SQL = f"""
SELECT category, count(*) AS books_issued, sum(rental_price)::DECIMAL(20, 2) AS total_income,
       {mean("sum(rental_price)", "count(rental_price)", 1)} AS avg_rental_price
FROM issued_status JOIN books ON isbn = issued_book_isbn
GROUP BY ALL
ORDER BY total_income DESC NULLS FIRST, category NULLS FIRST
"""

REPEAT_ISSUERS_SQL = """
SELECT emp_id AS issued_emp_id, emp_name
FROM employees
WHERE (SELECT count(*) FROM issued_status loan WHERE loan.issued_emp_id = emp_id) > 1
"""

TOP_EMPLOYEES_SQL = """
SELECT emp_name, position, books_issued, branch_id
FROM (
    SELECT *, (SELECT count(*) FROM issued_status WHERE issued_emp_id = emp_id) AS books_issued
    FROM employees
)
WHERE books_issued > 0
ORDER BY books_issued DESC, emp_id
LIMIT 3
"""

EMPLOYEE_MANAGERS_SQL = """
SELECT worker.*, manager_id, boss.emp_name AS manager
FROM employees worker
JOIN branch USING (branch_id)
JOIN employees boss ON boss.emp_id = manager_id
"""

BRANCH_PERFORMANCE_SQL = """
SELECT branch_id, count(*) AS number_book_issued, count(return_id) AS number_of_book_return,
       sum(rental_price)::DECIMAL(20, 2) AS revenue
FROM issued_status
LEFT JOIN return_status USING (issued_id)
JOIN books ON isbn = issued_book_isbn
JOIN employees ON emp_id = issued_emp_id
SEMI JOIN branch USING (branch_id)
GROUP BY ALL
"""

NEW_ACTIVE_MEMBERS_SQL = """
SELECT member_id, member_name, reg_date, count(*) AS books_issued
FROM issued_status JOIN members ON member_id = issued_member_id
WHERE reg_date >= DATE '2022-03-30'
GROUP BY ALL
ORDER BY reg_date DESC, member_id
"""

ACTIVE_MEMBERS_SQL = """
SELECT members.*, issued_date
FROM issued_status JOIN members ON member_id = issued_member_id
WHERE issued_date >= DATE '2024-02-29'
"""

# Template for member fines, parameterized by the as-of date and the loans and returns tables.
FINES_TEMPLATE = """
SELECT issued_member_id AS member_id, count(late_days) AS overdue_books,
       (coalesce(sum(late_days), 0) * 0.50)::DECIMAL(20, 2) AS total_fines,
       count(*) AS total_issued
FROM (
    SELECT *, nullif(greatest(DATE '{day}' - issued_date - 30, 0), 0) AS late_days
    FROM {loans} ANTI JOIN {returns} USING (issued_id)
)
WHERE issued_member_id IN (SELECT member_id FROM members)
GROUP BY ALL
"""

MEMBER_FINES_SQL = FINES_TEMPLATE.format(
    day="2025-08-31", loans="issued_status", returns="return_status"
)

LOANS_BY_EMPLOYEE_SQL = """
SELECT issued_id, issued_book_name FROM issued_status WHERE issued_emp_id = 'E104'
"""

UNRETURNED_TITLES_SQL = """
SELECT issued_book_name FROM issued_status ANTI JOIN return_status USING (issued_id)
UNION
SELECT issued_book_name FROM issued_status JOIN return_status USING (issued_id)
WHERE return_id IS NULL
"""

OVERDUE_LOANS_SQL = """
SELECT issued_member_id, member_name, book_title, issued_date,
       (DATE '2025-08-31' - issued_date)::INTEGER AS over_dues_days
FROM issued_status
LEFT JOIN return_status USING (issued_id)
JOIN members ON member_id = issued_member_id
JOIN books ON isbn = issued_book_isbn
WHERE over_dues_days > 30 AND return_date IS NULL
ORDER BY issued_member_id, issued_id
"""
