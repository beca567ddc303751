"""DuckDB reference queries used to test the CSV import and export jobs."""

from lendwright.functions.sql import (
    parse_amount,
    csv_rows,
    day,
    within_length_limits,
    known,
)
from lendwright.maintenance.sql import BOOK_IS_VALID, OFFLINE_LOAN_IS_VALID

# Columns of each table's input files.
FILE_COLUMNS = {
    "branch": "branch_id, manager_id, branch_address, contact_no",
    "employees": "emp_id, emp_name, position, salary, branch_id",
    "members": "member_id, member_name, member_address, reg_date",
    "books": "isbn, book_title, category, rental_price, status, author, publisher",
    "issued_status": (
        "issued_id, issued_member_id, issued_book_name, issued_date, issued_book_isbn, "
        "issued_emp_id"
    ),
    "return_status": "return_id, issued_id, return_book_name, return_date, return_book_isbn",
}
FILE_ROWS = {table: csv_rows(table, columns) for table, columns in FILE_COLUMNS.items()}


def _validation_cte(
    table: str, is_valid: str, parents: dict[str, str], has_key: bool = True
) -> str:
    """Build a `<table>_lines` CTE with the validation outcome of each of the table's lines."""
    first_column = FILE_COLUMNS[table].split(",")[0]
    foreign_key_checks = [
        known(column, "row_key", f"(FROM {parent}_lines WHERE outcome = 'loaded')")
        for column, parent in parents.items()
    ]
    return f"""{table}_lines AS (
        SELECT line_id, table_name, row_key, coalesce(fault, if(
            {has_key} AND line_id > min(line_id) FILTER (fault IS NULL) OVER (PARTITION BY row_key),
            'duplicate_key', 'loaded')) AS outcome
        FROM (
            SELECT *, {first_column} AS row_key, CASE
                WHEN NOT well_formed THEN 'malformed'
                WHEN NOT ({is_valid}) THEN 'bad_value'
                WHEN {has_key} AND row_key IS NULL THEN 'null_key'
                WHEN NOT ({" AND ".join(foreign_key_checks) or "true"}) THEN 'missing_parent'
            END AS fault
            FROM {FILE_ROWS[table]}
        )
    )"""


_VALIDATION_CTES = [
    _validation_cte(
        "branch",
        within_length_limits(
            branch_id=10, manager_id=10, branch_address=30, contact_no=15
        ),
        {},
    ),
    _validation_cte(
        "employees",
        within_length_limits(emp_id=10, emp_name=30, position=30, branch_id=10)
        + f" AND (salary IS NULL OR {parse_amount('salary')} IS NOT NULL)",
        {"branch_id": "branch"},
    ),
    _validation_cte(
        "members",
        within_length_limits(member_id=10, member_name=30, member_address=30)
        + f" AND (reg_date IS NULL OR {day('reg_date')} IS NOT NULL)",
        {},
    ),
    _validation_cte("books", BOOK_IS_VALID, {}),
    _validation_cte(
        "issued_status",
        f"{OFFLINE_LOAN_IS_VALID} AND {within_length_limits(issued_book_name=80)}",
        {
            "issued_member_id": "members",
            "issued_book_isbn": "books",
            "issued_emp_id": "employees",
        },
    ),
    _validation_cte(
        "return_status",
        within_length_limits(
            return_id=10, issued_id=10, return_book_name=50, return_book_isbn=50
        )
        + f" AND (return_date IS NULL OR {day('return_date')} IS NOT NULL)",
        {"return_book_isbn": "books"},
        has_key=False,
    ),
]

IMPORT_LIBRARY_CSV_SQL = f"""
WITH {", ".join(_VALIDATION_CTES)}
{" UNION ALL ".join(f"SELECT * FROM {table}_lines" for table in FILE_COLUMNS)}
"""

_TYPED_BOOK = f"""
isbn, book_title, category, {parse_amount("rental_price")} AS rental_price, status, author, publisher
"""

IMPORT_BOOKS_CSV_SQL = f"""
SELECT line_id, {_TYPED_BOOK}
FROM {FILE_ROWS["books"]}
WHERE well_formed AND (rental_price IS NULL OR {parse_amount("rental_price")} IS NOT NULL)
"""

IMPORT_RETURNS_CSV_SQL = f"""
SELECT return_id, issued_id, return_book_name, {day("return_date")} AS return_date,
       return_book_isbn, NULL::VARCHAR AS book_quality
FROM {FILE_ROWS["return_status"]}
WHERE well_formed AND (return_date IS NULL OR {day("return_date")} IS NOT NULL)
"""

ADOPT_IMPORTED_BOOKS_SQL = f"""
SELECT * FROM books
UNION ALL
SELECT {_TYPED_BOOK}
FROM {FILE_ROWS["books"]} ANTI JOIN books USING (isbn)
WHERE isbn IS NOT NULL AND {BOOK_IS_VALID}
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY line_id) = 1
"""

EXPORT_LIBRARY_CSV_SQL = "UNION ALL".join(f"""
    SELECT '{folder}' AS table_name, concat_ws(',', *COLUMNS(*)) AS line
    FROM (
        SELECT coalesce('"' || replace(COLUMNS(*)::VARCHAR, '"', '""') || '"', 'NULL')
        FROM (SELECT {columns} FROM {folder.removesuffix("_full")})
    )
    """ for folder, columns in (FILE_COLUMNS | {"return_status_full": "*"}).items())
