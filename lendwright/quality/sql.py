"""The checks and audits in plain DuckDB SQL, which the tests compare the jobs with."""

from lendwright.functions.sql import (
    SIMILAR_MEMBERS,
    LOANS_WITH_RETURN,
    parse_amount,
    day,
    normalize_text,
)

CHECK_PRIMARY_KEYS_SQL = """
WITH keys(table_name, key_value) AS (
    SELECT 'books', isbn FROM books
    UNION ALL SELECT 'books', isbn FROM book_intake
    UNION ALL SELECT 'issued_status', issued_id FROM issued_status
    UNION ALL SELECT 'issued_status', issued_id FROM loan_intake
    UNION ALL SELECT 'return_status', return_id FROM return_status
)
SELECT *, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count
FROM keys GROUP BY ALL HAVING row_count > 1 OR key_value IS NULL
"""

CHECK_FOREIGN_KEYS_SQL = "UNION ALL".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_value,
           {declared} AS declared, count(*) AS row_count
    FROM {child} child ANTI JOIN {parent} parent ON child.{column} = parent.{key}
    WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for child, column, parent, key, declared in [
        ("employees", "branch_id", "branch", "branch_id", True),
        ("issued_status", "issued_member_id", "members", "member_id", True),
        ("issued_status", "issued_book_isbn", "books", "isbn", True),
        ("issued_status", "issued_emp_id", "employees", "emp_id", True),
        ("loan_intake", "issued_member_id", "members", "member_id", True),
        ("loan_intake", "issued_book_isbn", "books", "isbn", True),
        ("loan_intake", "issued_emp_id", "employees", "emp_id", True),
        ("return_status", "return_book_isbn", "books", "isbn", True),
        ("return_status", "issued_id", "issued_status", "issued_id", False),
        ("branch", "manager_id", "employees", "emp_id", False),
    ]
)

CHECK_COLUMN_TYPES_SQL = rf"""
WITH cells AS (
    SELECT 'book_intake' AS table_name, *
    FROM (UNPIVOT book_intake ON COLUMNS(* EXCLUDE intake_id) INTO NAME column_name VALUE raw_value)
    UNION ALL
    SELECT 'loan_intake', *
    FROM (UNPIVOT loan_intake ON COLUMNS(* EXCLUDE intake_id) INTO NAME column_name VALUE raw_value)
), limits(column_name, max_length) AS (
    VALUES ('isbn', 50), ('book_title', 80), ('category', 30), ('status', 10), ('author', 30),
           ('publisher', 30), ('issued_id', 10), ('issued_member_id', 30),
           ('issued_book_isbn', 50), ('issued_emp_id', 10)
)
SELECT table_name, intake_id, column_name, raw_value, CASE
    WHEN column_name = 'issued_date' AND {day("raw_value")} IS NULL THEN 'bad_date'
    WHEN column_name = 'rental_price' AND {parse_amount("raw_value")} IS NULL
        THEN if(regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?'), 'overflow', 'bad_number')
    WHEN length(rtrim(raw_value, ' ')) > max_length THEN 'too_long'
END AS problem
FROM cells LEFT JOIN limits USING (column_name)
WHERE problem IS NOT NULL
"""

TRY_PRIMARY_KEY_SQL = """
SELECT issued_id AS key_value, if(issued_id IS NULL, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count
FROM return_status GROUP BY issued_id HAVING row_count > 1 OR issued_id IS NULL
"""

TRY_FOREIGN_KEY_SQL = """
SELECT issued_id AS missing_value, count(*) AS row_count
FROM return_status ANTI JOIN issued_status USING (issued_id)
WHERE issued_id IS NOT NULL GROUP BY ALL
"""

AUDIT_RETURNS_SQL = """
SELECT return_id, back.issued_id, return_date,
       loan.issued_id IS NULL AS unknown_loan,
       count(back.issued_id) OVER (PARTITION BY back.issued_id) > 1 AS repeated_return,
       return_id IS NULL OR return_date IS NULL AS incomplete,
       coalesce(return_date < issued_date, false) AS before_issue,
       coalesce(return_book_isbn <> issued_book_isbn, false) AS wrong_book
FROM return_status back LEFT JOIN issued_status loan ON loan.issued_id = back.issued_id
QUALIFY unknown_loan OR repeated_return OR incomplete OR before_issue OR wrong_book
"""

AUDIT_BOOK_STATUS_SQL = f"""
SELECT isbn, status, count(*) FILTER (NOT returned) AS open_loans, CASE
    WHEN status IS NULL OR status NOT IN ('yes', 'no') THEN 'bad_status'
    WHEN status = 'yes' AND open_loans > 0 THEN 'available_but_out'
    WHEN status = 'no' AND open_loans = 0 THEN 'out_without_loan'
END AS finding
FROM books LEFT JOIN {LOANS_WITH_RETURN} ON isbn = issued_book_isbn
GROUP BY isbn, status HAVING finding IS NOT NULL
"""

RECONCILE_OPEN_LOANS_SQL = """
SELECT issued_id, count(*) AS return_rows, count(*) - count(return_id) AS rows_without_id,
       count(*) - count(return_date) AS rows_without_date
FROM issued_status JOIN return_status USING (issued_id)
GROUP BY issued_id HAVING rows_without_id > 0 OR rows_without_date > 0
"""

OVERLAPPING_LOANS_SQL = f"""
SELECT loan.issued_id, loan.issued_book_isbn, loan.issued_date, count(*) AS still_out
FROM issued_status loan JOIN {LOANS_WITH_RETURN} earlier USING (issued_book_isbn)
WHERE earlier.issued_date < loan.issued_date AND (NOT returned OR first_return > loan.issued_date)
GROUP BY ALL
"""

EDITION_GROUPS_SQL = f"""
SELECT {normalize_text("book_title")} AS title_key, {normalize_text("author")} AS author_key,
       count(DISTINCT isbn) AS editions, min(isbn) AS first_isbn, count(issued_id) AS loans
FROM books LEFT JOIN issued_status ON isbn = issued_book_isbn
WHERE title_key <> ''
GROUP BY ALL HAVING editions > 1
"""

SIMILAR_TITLES_SQL = f"""
WITH titles AS (
    SELECT title, list_distinct(string_split(title, ' ')) AS words
    FROM (SELECT DISTINCT {normalize_text("book_title")} AS title FROM books) WHERE title <> ''
), words AS (SELECT title, len(words) AS size, unnest(words) AS word FROM titles)
SELECT a.title AS title_a, b.title AS title_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.title < b.title
GROUP BY a.title, b.title, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

DUPLICATE_MEMBERS_SQL = SIMILAR_MEMBERS
