"""DuckDB SQL queries that provide the ground truth for evaluating the models in tests."""

from lendwright.functions.sql import AS_OF_DATE

LATE_LABELS_SQL = """
SELECT issued_id, count(*) FILTER (return_date - issued_date <= 30) = 0 AS was_late
FROM issued_status LEFT JOIN return_status USING (issued_id)
WHERE issued_date BETWEEN DATE '2025-04-01' AND DATE '2025-07-31'
GROUP BY issued_id
"""

KNOWN_BORROWINGS_SQL = """
SELECT member_id, isbn, issued_date
FROM issued_status
JOIN members ON member_id = issued_member_id
JOIN books ON isbn = issued_book_isbn
WHERE issued_date IS NOT NULL
"""

ACTUAL_CATEGORY_LOANS_SQL = """
SELECT category, issue_month,
       count(*) FILTER (date_trunc('month', issued_date) = issue_month) AS actual_loans
FROM issued_status JOIN books ON isbn = issued_book_isbn,
     (SELECT make_date(2025, range, 1) AS issue_month FROM range(3, 9))
WHERE category IS NOT NULL
GROUP BY category, issue_month HAVING min(issued_date) < DATE '2025-03-01'
"""

MEMBER_MEASURES_SQL = f"""
SELECT member_id, ({AS_OF_DATE} - max(issued_date))::INTEGER AS recency_days, count(*) AS loans,
       coalesce(sum(rental_price), 0)::DECIMAL(20, 2) AS rental_charges
FROM issued_status
JOIN members ON member_id = issued_member_id
LEFT JOIN books ON isbn = issued_book_isbn
WHERE issued_date <= {AS_OF_DATE}
GROUP BY member_id
"""
