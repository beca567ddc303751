"""DuckDB SQL helpers for text, dates, money and CSV, shared by the other packages' `sql` modules.

Those modules define a simple reference query for each job with its default parameters. They share
no logic with the Spark code, so the tests use them as an independent check.
"""

# Each loan with its earliest return date and a flag for whether it has any return record.
LOANS_WITH_RETURN = """(
    SELECT issued_status.*, first_return, coalesce(return_rows, 0) > 0 AS returned
    FROM issued_status
    LEFT JOIN (
        SELECT issued_id, min(return_date) AS first_return, count(*) AS return_rows
        FROM return_status GROUP BY issued_id
    ) USING (issued_id)
)"""

AS_OF_DATE = "DATE '2025-08-31'"
MONTH_ENDS = """(
    SELECT last_day(DATE '2022-09-01' + to_months(range::INTEGER)) AS month_end FROM range(36)
)"""

_CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'


def over(statement: str, **tables: str) -> str:
    """Wrap `statement` in a subquery, overriding each table in `tables` with a CTE."""
    ctes = ", ".join(
        f"{name} AS MATERIALIZED ({query})" for name, query in tables.items()
    )
    return f"(WITH {ctes} SELECT * FROM ({statement}))"


def within_length_limits(**limits: int) -> str:
    """Build a predicate checking that each column is null or within its length limit."""
    checks = (
        f"coalesce(length(rtrim({col}, ' ')), 0) <= {limit}"
        for col, limit in limits.items()
    )
    return f"({' AND '.join(checks)})"


def known(column: str, parent_key: str, parent: str) -> str:
    """Build a predicate checking that a foreign key is null or exists in the parent table."""
    return f"({column} IS NULL OR {column} IN (SELECT parent.{parent_key} FROM {parent} parent))"


def normalize_text(column: str) -> str:
    return f"trim(regexp_replace(lower({column}), ' +', ' ', 'g'), ' ')"


def parse_amount(column: str) -> str:
    """Build an expression that parses a string as an amount, or null if invalid."""
    is_number = rf"regexp_full_match({column}, '-?[0-9]+(\.[0-9]+)?')"
    value = (
        f"try_cast(round(try_cast({column} AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2))"
    )
    return f"(CASE WHEN {is_number} THEN {value} END)"


def day(column: str) -> str:
    """Build an expression that parses a YYYY-MM-DD string as a date, or null if invalid."""
    is_iso_date = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"(CASE WHEN {is_iso_date} AND {column} >= '0001' THEN try_cast({column} AS DATE) END)"


def mean(total: str, count: str, scale: int) -> str:
    """Build an expression for an exact mean, rounded to one or two decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    units = f"(abs({total} * 100)::HUGEINT * {2 * 10**scale} + 100 * {count}) // (200 * {count})"
    return f"(sign({total}) * ({units})::BIGINT * {10**-scale})::DECIMAL(10, {scale})"


def fines(age_days: str) -> str:
    """Build an aggregate expression that sums fines, given each loan's age in days."""
    return f"coalesce(sum(greatest({age_days} - 30, 0)) * 0.50, 0)::DECIMAL(20, 2)"


def csv_rows(table: str, columns: str) -> str:
    """Build a subquery that parses a table's non-header CSV lines into string columns.

    `columns` lists the column names, separated by a comma and a space.
    """
    names = columns.split(", ")
    fields = ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(names, start=1)
    )
    return rf"""(
        SELECT line_id, table_name, file_name, well_formed, {fields}
        FROM (
            SELECT *, ',' || regexp_replace(line, '\r$', '') AS record,
                   regexp_full_match(record, '(?:,(?:{_CSV_FIELD})){{{len(names)}}}')
                       AS well_formed,
                   [nullif(nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), ''), 'NULL')
                    FOR raw IN regexp_extract_all(record, ',({_CSV_FIELD})', 1)
                    IF well_formed] AS fields
            FROM import_lines WHERE table_name = '{table}' AND line_no > 1
        )
    )"""


# DuckDB's edit distance is byte-based, so check for a single edit at each code point instead.
SIMILAR_MEMBERS = f"""
WITH people AS (
    SELECT member_id, {normalize_text("member_name")} AS name, {normalize_text("member_address")} AS address
    FROM members WHERE name <> '' AND address <> ''
)
SELECT a.member_id AS member_a, b.member_id AS member_b,
       (a.name <> b.name)::INTEGER AS name_distance
FROM people a JOIN people b ON a.address = b.address AND a.member_id < b.member_id
WHERE list_bool_or([
    left(a.name, n) = left(b.name, n) AND (
        a.name[n + 2:] IN (b.name[n + 1:], b.name[n + 2:]) OR a.name[n + 1:] = b.name[n + 2:])
    FOR n IN generate_series(0, length(a.name))
])
"""
