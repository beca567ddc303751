"""DuckDB reference queries used to test the listing jobs."""

from lendwright.functions.sql import AS_OF_DATE, mean

SHOW_TABLE_SQL = "SELECT * FROM issued_status"

MAILING_LIST_SQL = "SELECT member_name, member_address FROM members"

MONTHLY_PAY_SQL = f"""
SELECT emp_id, emp_name AS employee, {mean("salary", "12", 2)} AS monthly_pay FROM employees
"""

BOOKS_FLAGGED_OUT_SQL = "SELECT isbn, book_title FROM books WHERE status = 'no'"

LOOKUP_MEMBER_SQL = "SELECT * FROM members WHERE member_id = 'C101'"

LOANS_SINCE_SQL = "SELECT * FROM issued_status WHERE issued_date >= DATE '2025-08-01'"

PREMIUM_BOOKS_OUT_SQL = "SELECT * FROM books WHERE rental_price > 6 AND status = 'no'"

UNDATED_RETURNS_SQL = "SELECT * FROM return_status WHERE return_date IS NULL"

MEMBER_DIRECTORY_SQL = (
    "SELECT * FROM members ORDER BY member_name NULLS LAST, member_id"
)

NEWEST_LOANS_SQL = (
    "SELECT * FROM issued_status ORDER BY issued_date DESC NULLS FIRST, issued_id"
)

STAFF_DIRECTORY_SQL = """
SELECT employees.*, branch_address, contact_no FROM employees JOIN branch USING (branch_id)
"""

LOAN_CHARGES_SQL = """
SELECT issued_id, isbn, rental_price FROM issued_status JOIN books ON isbn = issued_book_isbn
"""

LOAN_HISTORY_SQL = """
SELECT isbn, book_title, issued_id, issued_date
FROM books LEFT JOIN issued_status ON isbn = issued_book_isbn
"""

OPEN_LOANS_SQL = "SELECT * FROM issued_status ANTI JOIN return_status USING (issued_id)"

LOANS_WITHOUT_RETURN_DATE_SQL = """
SELECT issued_status.*
FROM issued_status LEFT JOIN return_status USING (issued_id)
WHERE return_date IS NULL
"""

PAY_AGAINST_MANAGER_SQL = """
SELECT worker.emp_id, worker.salary, manager_id, boss.salary AS manager_salary
FROM employees worker JOIN branch USING (branch_id) JOIN employees boss ON boss.emp_id = manager_id
"""

LOAN_SLIPS_SQL = """
SELECT issued_id, member_name, book_title, emp_name, branch_address
FROM issued_status
JOIN members ON member_id = issued_member_id
JOIN books ON isbn = issued_book_isbn
LEFT JOIN employees ON emp_id = issued_emp_id
LEFT JOIN branch USING (branch_id)
"""

PENDING_RETURNS_SQL = """
SELECT seq, issued_id, issued_book_isbn, issued_book_name
FROM desk_requests LEFT JOIN issued_status USING (issued_id)
WHERE kind = 'return'
"""

RETURN_RECEIPTS_SQL = """
SELECT return_id, issued_id,
       'Thank you for returning the book: ' || coalesce(issued_book_name, '<NULL>') AS message
FROM return_status LEFT JOIN issued_status USING (issued_id)
"""

STOCK_BY_STATUS_SQL = (
    "SELECT category, status, count(*) AS books FROM books GROUP BY ALL"
)

LOANS_PER_MEMBER_SQL = """
SELECT members.*, count(*) AS loans
FROM members JOIN issued_status ON member_id = issued_member_id
GROUP BY ALL
"""

LOANS_PER_DAY_SQL = (
    "SELECT issued_date, count(*) AS loans FROM issued_status GROUP BY ALL"
)

KEYING_COMPLETENESS_SQL = """
SELECT issued_emp_id, count(*) AS loans, count(issued_book_name) AS titled,
       count(issued_date) AS dated
FROM issued_status GROUP BY ALL
"""

BRANCH_PAYROLL_SQL = """
SELECT branch_id, sum(salary)::DECIMAL(20, 2) AS payroll FROM employees GROUP BY ALL
"""

MEAN_SALARIES_SQL = f"""
SELECT position, {mean("sum(salary)", "count(salary)", 2)} AS mean_salary
FROM employees GROUP BY ALL
"""

PUBLISHER_AVAILABILITY_SQL = """
SELECT publisher, count(*) AS books, count(*) FILTER (status = 'yes') AS available,
       count(*) FILTER (status = 'no') AS lent
FROM books GROUP BY ALL
"""

REPEAT_READINGS_SQL = """
SELECT issued_member_id AS member_id, issued_book_isbn AS isbn
FROM issued_status
WHERE member_id IS NOT NULL AND isbn IS NOT NULL
GROUP BY member_id, isbn HAVING count(*) > 1
"""

BORROWED_TITLES_SQL = "SELECT DISTINCT issued_book_name FROM issued_status"

LARGEST_AUTHORS_SQL = """
SELECT author, count(*) AS books FROM books GROUP BY ALL ORDER BY 2 DESC, author NULLS LAST
"""

MOST_LENT_BOOKS_SQL = """
SELECT isbn, book_title, count(*) AS loans
FROM books JOIN issued_status ON isbn = issued_book_isbn
GROUP BY ALL ORDER BY loans DESC, isbn LIMIT 10
"""

PRICE_POINTS_SQL = """
SELECT round(rental_price, 1)::DECIMAL(10, 1) AS price_point, count(*) AS books
FROM books GROUP BY ALL
"""

POSTDATED_LOANS_SQL = f"""
SELECT issued_id, issued_date, {AS_OF_DATE} AS checked_on
FROM issued_status WHERE issued_date > checked_on
"""

RECENT_MEMBERS_SQL = "SELECT * FROM members WHERE reg_date >= DATE '2022-03-30'"

RECENTLY_LENT_BOOKS_SQL = """
SELECT issued_book_isbn AS isbn, count(*) AS loans
FROM issued_status WHERE issued_date >= DATE '2024-02-29' GROUP BY ALL
"""

MEMBERSHIP_AGES_SQL = f"""
SELECT member_id, ({AS_OF_DATE} - reg_date)::INTEGER AS days_a_member FROM members
"""

DAYS_PAST_DUE_SQL = f"""
SELECT issued_id, greatest({AS_OF_DATE} - issued_date - 30, 0)::INTEGER AS days_late
FROM ({OPEN_LOANS_SQL})
"""

LOAN_FINES_SQL = f"""
SELECT issued_id, issued_member_id,
       (greatest({AS_OF_DATE} - issued_date - 30, 0) * 0.50)::DECIMAL(20, 2) AS fine
FROM ({OPEN_LOANS_SQL})
"""
