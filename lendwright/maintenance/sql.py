"""DuckDB reference queries that the tests use to verify the output of the maintenance jobs."""

from lendwright.functions.sql import (
    SIMILAR_MEMBERS,
    AS_OF_DATE,
    LOANS_WITH_RETURN,
    parse_amount,
    day,
    within_length_limits,
    known,
)

BOOK_IS_VALID = f"""(
    {within_length_limits(isbn=50, book_title=80, category=30, status=10, author=30, publisher=30)}
    AND (rental_price IS NULL OR {parse_amount("rental_price")} IS NOT NULL)
)"""

OFFLINE_LOAN_IS_VALID = f"""(
    {within_length_limits(issued_id=10, issued_member_id=30, issued_book_isbn=50, issued_emp_id=10)}
    AND (issued_date IS NULL OR {day("issued_date")} IS NOT NULL)
)"""

_VALID_BOOKS = f"""(
    SELECT isbn, book_title, category, {parse_amount("rental_price")} AS rental_price, status, author,
           publisher, intake_id
    FROM book_intake WHERE isbn IS NOT NULL AND {BOOK_IS_VALID}
)"""

VALIDATED_OFFLINE_LOANS = f"""(
    SELECT *, coalesce(fault, CASE
        WHEN issued_id IN (SELECT issued_id FROM issued_status)
          OR intake_id > min(intake_id) FILTER (fault IS NULL) OVER (PARTITION BY issued_id)
        THEN 'duplicate_key' ELSE 'loaded' END) AS outcome
    FROM (
        SELECT *, CASE
            WHEN NOT {OFFLINE_LOAN_IS_VALID} THEN 'bad_value'
            WHEN issued_id IS NULL THEN 'null_key'
            WHEN NOT ({known("issued_member_id", "member_id", "members")}
                      AND {known("issued_book_isbn", "isbn", "books")}
                      AND {known("issued_emp_id", "emp_id", "employees")}) THEN 'missing_parent'
        END AS fault
        FROM loan_intake
    )
)"""

_VALID_ADDRESS_CHANGES = f"""(
    SELECT * FROM address_changes SEMI JOIN members USING (member_id) WHERE {within_length_limits(new_address=30)}
)"""

LATEST_ADDRESS_CHANGES = f"""(
    SELECT * FROM {_VALID_ADDRESS_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

ADD_BOOKS_SQL = f"""
SELECT *, NULL::BIGINT AS intake_id FROM books
UNION ALL
SELECT * FROM {_VALID_BOOKS} ANTI JOIN books USING (isbn)
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY intake_id) = 1
"""

UPSERT_BOOKS_SQL = f"""
WITH offered AS (
    SELECT * EXCLUDE (intake_id) FROM {_VALID_BOOKS}
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY intake_id DESC) = 1
), corrected AS (
    SELECT offered.* REPLACE (books.status AS status) FROM offered JOIN books USING (isbn)
    EXCEPT SELECT * FROM books
)
SELECT *, 'inserted' AS merge_action FROM offered ANTI JOIN books USING (isbn)
UNION ALL SELECT *, 'updated' FROM corrected
UNION ALL SELECT *, 'unchanged' FROM books ANTI JOIN corrected USING (isbn)
"""

RELEASE_RETURNED_BOOKS_SQL = f"""
SELECT books.* REPLACE (if(returned, 'yes', status) AS status),
       coalesce(returned, false) AND books.status IS DISTINCT FROM 'yes' AS changed
FROM books LEFT JOIN (
    SELECT * FROM {LOANS_WITH_RETURN}
    QUALIFY row_number() OVER (
        PARTITION BY issued_book_isbn ORDER BY issued_date DESC NULLS LAST, issued_id DESC) = 1
) ON isbn = issued_book_isbn
"""

FLAG_LENT_BOOKS_SQL = f"""
SELECT * REPLACE (
    if(isbn IN (SELECT issued_book_isbn FROM {LOANS_WITH_RETURN} WHERE NOT returned), 'no', status)
    AS status)
FROM books
"""

NORMALIZE_BOOK_STATUS_SQL = """
SELECT * REPLACE (
    CASE lower(trim(status, ' ')) WHEN 'yes' THEN 'yes' WHEN 'no' THEN 'no' ELSE status END
    AS status)
FROM books
"""

UPDATE_MEMBER_ADDRESSES_SQL = f"""
SELECT member_id, member_name, if(change_id IS NULL, member_address, new_address) AS member_address,
       reg_date, change_id
FROM members LEFT JOIN {LATEST_ADDRESS_CHANGES} USING (member_id)
"""

SET_MEMBER_ADDRESS_SQL = """
SELECT * REPLACE (if(member_id = 'C101', '726 New st', member_address) AS member_address)
FROM members
"""

REGISTER_UNKNOWN_BORROWERS_SQL = f"""
SELECT * FROM members
UNION
SELECT issued_member_id, NULL, NULL, NULL FROM loan_intake
WHERE NOT {known("issued_member_id", "member_id", "members")} AND {within_length_limits(issued_member_id=10)}
"""

MEMBER_ADDRESS_HISTORY_SQL = f"""
WITH reported AS (
    SELECT member_id, member_address, NULL::TIMESTAMP AS valid_from FROM members
    UNION ALL
    SELECT member_id, new_address, changed_at FROM {_VALID_ADDRESS_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY member_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
    SELECT * FROM reported
    QUALIFY valid_from IS NULL OR member_address IS DISTINCT FROM
        lag(member_address) OVER (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)
)
SELECT member_id, (row_number() OVER in_order)::INTEGER AS version_no, member_address, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)
"""

APPEND_OFFLINE_LOANS_SQL = f"""
SELECT *, NULL::BIGINT AS intake_id FROM issued_status
UNION ALL
SELECT issued_id, issued_member_id, NULL, {day("issued_date")}, issued_book_isbn, issued_emp_id,
       intake_id
FROM {VALIDATED_OFFLINE_LOANS} WHERE outcome = 'loaded'
"""

DELETE_LOANS_SQL = """
SELECT * FROM issued_status
ANTI JOIN delete_requests ON table_name = 'issued_status' AND key_value = issued_id
"""

DELETE_POSTDATED_LOANS_SQL = f"""
SELECT * FROM issued_status WHERE issued_date IS NULL OR issued_date <= {AS_OF_DATE}
"""

ARCHIVE_CLOSED_LOANS_SQL = """
SELECT * FROM issued_status
EXCEPT
SELECT * FROM issued_status SEMI JOIN return_status USING (issued_id)
WHERE issued_date < DATE '2024-02-29'
"""

BACKFILL_LOAN_TITLES_SQL = """
SELECT loan.* REPLACE (coalesce(issued_book_name, book_title) AS issued_book_name),
       loan.issued_book_name IS NULL AND book_title IS NOT NULL AS backfilled
FROM issued_status loan LEFT JOIN books ON isbn = issued_book_isbn
"""

CONSOLIDATE_RETURNS_SQL = """
SELECT return_id, issued_id,
       coalesce(return_book_name, left(issued_book_name, 50)) AS return_book_name, return_date,
       coalesce(return_book_isbn, issued_book_isbn) AS return_book_isbn, book_quality, return_rows
FROM issued_status JOIN (
    SELECT *, count(*) OVER (PARTITION BY issued_id) AS return_rows FROM return_status
    QUALIFY row_number() OVER (
        PARTITION BY issued_id
        ORDER BY return_date, return_id, return_book_name, return_book_isbn, book_quality) = 1
) USING (issued_id)
"""

DELETE_UNREFERENCED_PARENTS_SQL = """
WITH parents(table_name, key_value, children) AS (
    SELECT 'members', member_id,
           (SELECT count(*) FROM issued_status WHERE issued_member_id = member_id) FROM members
    UNION ALL
    SELECT 'books', isbn,
           (SELECT count(*) FROM issued_status WHERE issued_book_isbn = isbn)
           + (SELECT count(*) FROM return_status WHERE return_book_isbn = isbn) FROM books
    UNION ALL
    SELECT 'employees', emp_id,
           (SELECT count(*) FROM issued_status WHERE issued_emp_id = emp_id) FROM employees
    UNION ALL
    SELECT 'branch', branch_id,
           (SELECT count(*) FROM employees WHERE employees.branch_id = branch.branch_id) FROM branch
)
SELECT request_id, table_name, key_value,
       CASE WHEN children > 0 THEN 'referenced' WHEN children = 0 THEN 'deleted'
            ELSE 'not_found' END AS outcome,
       coalesce(children, 0) AS child_rows
FROM delete_requests LEFT JOIN parents USING (table_name, key_value)
WHERE table_name IN ('members', 'books', 'employees', 'branch')
"""

MERGE_BOOK_COUNTS_SQL = """
SELECT isbn, book_title, count(*) FILTER (issued_date < DATE '2025-08-01') AS previous_count,
       count(*) AS no_issued,
       CASE previous_count WHEN 0 THEN 'inserted' WHEN no_issued THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM issued_status JOIN books ON isbn = issued_book_isbn
GROUP BY isbn, book_title
"""

MERGE_DUPLICATE_MEMBERS_SQL = f"""
WITH RECURSIVE alike AS MATERIALIZED ({SIMILAR_MEMBERS}),
links AS (SELECT member_a, member_b FROM alike UNION ALL SELECT member_b, member_a FROM alike),
person(member_id, other) AS (
    SELECT member_id, member_id FROM members
    UNION SELECT member_id, member_b FROM person JOIN links ON member_a = other
), memberships AS (
    SELECT member_id AS other, reg_date, count(issued_id) AS loans
    FROM members LEFT JOIN issued_status ON issued_member_id = member_id GROUP BY ALL
)
SELECT member_id, first(other ORDER BY reg_date, other) AS kept_id, count(*) AS memberships,
       max(loans) FILTER (other = member_id) AS loans_before,
       if(kept_id = member_id, sum(loans), 0)::BIGINT AS loans_after
FROM person JOIN memberships USING (other)
GROUP BY member_id
"""
