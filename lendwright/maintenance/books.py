"""Maintenance operations on the books table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.operators.constraints import (
    conform_to_schema,
    flag_violations,
    loaded_rows,
    rejected_rows,
    require_known_columns,
    validate_inserts,
)
from lendwright.operators.joins import flag_known_keys, prefilter_for_join
from lendwright.operators.loans import open_loans, with_first_return, with_parent_keys
from lendwright.operators.mutations import update_by_keys, update_where
from lendwright.operators.ordered import first_per_group
from lendwright.policy import AVAILABLE, OUT
from lendwright.schema import BOOK_INTAKE, BOOKS
from lendwright.session import write_scratch_table
from lendwright.sources.library import (
    Library,
    commit_and_report,
    read_table,
    open_working_copy,
)
from lendwright.sources.warehouse import Changes

REJECTED_BOOKS = "refused_books"


def add_books(library: Library, intake: DataFrame) -> Changes:
    """Append the first valid intake row for each new ISBN, and quarantine all other rows."""
    require_known_columns(intake, BOOKS, "intake_id")
    validated = validate_inserts(
        intake, BOOKS, "intake_id", library.keys, library.keys(BOOKS.name)
    )
    return Changes(
        append={BOOKS.name: loaded_rows(validated, BOOKS, "intake_id")},
        replace={REJECTED_BOOKS: rejected_rows(validated)},
    )


def upsert_books(library: Library, intake: DataFrame) -> Changes:
    """Upsert the latest valid intake row per ISBN into the catalogue, and quarantine invalid rows.

    Suppliers do not track availability, so existing books keep their status.
    """
    require_known_columns(intake, BOOKS, "intake_id")
    validated = flag_violations(intake, BOOKS, library.keys)
    valid = conform_to_schema(
        validated.filter(F.col("outcome").isNull()), BOOKS, "intake_id"
    )
    latest = first_per_group(valid, ["isbn"], [F.desc("intake_id")])

    attributes = F.struct(*(name for name in BOOKS.columns if name != "isbn"))
    existing = F.col("stored")
    incoming = F.col("offered")
    updated = incoming.withField("status", existing["status"])
    action = (
        F.when(existing.isNull(), "inserted")
        .when(incoming.isNotNull() & ~updated.eqNullSafe(existing), "updated")
        .otherwise("unchanged")
    )
    book = F.when(existing.isNull(), incoming).otherwise(F.coalesce(updated, existing))
    merged = (
        library.books.select("isbn", attributes.alias("stored"))
        .join(latest.select("isbn", attributes.alias("offered")), "isbn", "full")
        .select("isbn", book.alias("book"), action.alias("merge_action"))
        .select("isbn", "book.*", "merge_action")
    )
    rejected = validated.filter(F.col("outcome").isNotNull())
    return Changes(replace={BOOKS.name: merged, REJECTED_BOOKS: rejected})


def release_returned_books(library: Library) -> Changes:
    """Flag a book as available if its latest loan was returned; `changed` marks updated rows.

    Loans with a null date are treated as oldest, and same-day ties are broken by highest id.
    """
    latest_loans = first_per_group(
        with_parent_keys(library.loans).dropna(subset="isbn"),
        ["isbn"],
        [F.desc_nulls_last("issued_date"), F.desc("issued_id")],
    )
    latest_loans = write_scratch_table(latest_loans.select("isbn", "issued_id"))
    returns = prefilter_for_join(library.returns, latest_loans, "issued_id")
    returned_isbns = (
        with_first_return(latest_loans, returns).filter("returned").select("isbn")
    )
    is_returned = F.col("is_back")
    status = F.col("status")
    books = flag_known_keys(
        library.books, "isbn", returned_isbns, "is_back"
    ).withColumns(
        {
            "status": F.when(is_returned, AVAILABLE).otherwise(status),
            "changed": is_returned & ~status.eqNullSafe(AVAILABLE),
        }
    )
    return Changes(replace={BOOKS.name: books.drop("is_back")})


def flag_lent_books(library: Library) -> Changes:
    """Flag every book with an open loan as out, so that the desk does not issue it again."""
    lent_isbns = open_loans(library.loans, library.returns).select("issued_book_isbn")
    return Changes(
        replace={
            BOOKS.name: update_by_keys(library, BOOKS, lent_isbns, {"status": OUT})
        }
    )


def normalize_book_status(library: Library) -> Changes:
    """Normalize statuses such as 'YES' or 'no ' to the exact values that the desk recognizes."""
    normalized = F.lower(F.trim("status"))
    books = update_where(
        library, BOOKS, normalized.isin(AVAILABLE, OUT), {"status": normalized}
    )
    return Changes(replace={BOOKS.name: books})


def run_add_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new books from the supplier feed, and return the catalogue."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    changes = add_books(Library.of(warehouse), read_table(spark, data_dir, BOOK_INTAKE))
    return commit_and_report(warehouse, changes, BOOKS)


def run_upsert_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert books from the supplier feed, and return the catalogue."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    changes = upsert_books(
        Library.of(warehouse), read_table(spark, data_dir, BOOK_INTAKE)
    )
    return commit_and_report(warehouse, changes, BOOKS)


def run_release_returned_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the books whose latest loan was returned as available, and return the catalogue."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    return commit_and_report(
        warehouse, release_returned_books(Library.of(warehouse)), BOOKS
    )


def run_flag_lent_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the books with an open loan as out, and return the catalogue."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    warehouse.commit(flag_lent_books(Library.of(warehouse)))
    return warehouse.read(BOOKS.name)


def run_normalize_book_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize case and whitespace in book statuses, and return the catalogue."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    warehouse.commit(normalize_book_status(Library.of(warehouse)))
    return warehouse.read(BOOKS.name)
