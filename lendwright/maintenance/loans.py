"""Maintenance operations on the loans table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import months_before, reporting_date, today
from lendwright.operators.constraints import (
    loaded_rows,
    rejected_rows,
    require_known_columns,
    validate_inserts,
)
from lendwright.operators.joins import is_broadcastable, join_skewed
from lendwright.operators.loans import with_first_return
from lendwright.operators.mutations import delete_by_keys, delete_where
from lendwright.policy import ACTIVE_MONTHS, CLOSING_DATE
from lendwright.schema import DELETE_REQUESTS, LOAN_INTAKE, LOANS
from lendwright.session import materialize, write_scratch_table
from lendwright.sources.library import (
    Library,
    commit_and_report,
    read_raw_feed,
    read_table,
    open_working_copy,
)
from lendwright.sources.warehouse import Changes

REJECTED_LOANS = "refused_loans"
ARCHIVED_LOANS = "archived_loans"


def validate_offline_loans(library: Library, intake: DataFrame) -> DataFrame:
    """Validate loans entered from paper slips, adding each row's insert `outcome`."""
    require_known_columns(intake, LOANS, "intake_id")
    return validate_inserts(
        intake, LOANS, "intake_id", library.keys, library.keys(LOANS.name)
    )


def append_offline_loans(library: Library, intake: DataFrame) -> Changes:
    """Append the first valid intake row for each new loan id, and quarantine all other rows.

    The loans have already been issued, so book availability is neither checked nor updated.
    """
    validated = validate_offline_loans(library, intake)
    return Changes(
        append={LOANS.name: loaded_rows(validated, LOANS, "intake_id")},
        replace={REJECTED_LOANS: rejected_rows(validated)},
    )


def delete_loans(library: Library, requests: DataFrame) -> Changes:
    """Delete the loans listed in `requests`, without cascading to returns or books."""
    keys = requests.filter(F.col("table_name") == LOANS.name).select("key_value")
    return Changes(replace={LOANS.name: delete_by_keys(library, LOANS, keys)})


def delete_loan(library: Library, issued_id: str) -> Changes:
    """Delete one loan if it exists, without cascading to returns or books."""
    remaining = delete_where(library, LOANS, F.col("issued_id") == issued_id)
    return Changes(replace={LOANS.name: remaining})


def delete_postdated_loans(library: Library, as_of: date | None = None) -> Changes:
    """Delete loans dated after `as_of`, which are data entry errors. Undated loans are kept."""
    is_postdated = F.col("issued_date") > reporting_date(as_of)
    return Changes(replace={LOANS.name: delete_where(library, LOANS, is_postdated)})


def archive_closed_loans(
    library: Library, as_of: date | None = None, months: int = ACTIVE_MONTHS
) -> Changes:
    """Archive returned loans issued over `months` months before `as_of`. Undated loans are kept."""
    cutoff_date = months_before(as_of or today(library.loans.sparkSession), months)
    is_old = F.col("issued_date").isNotNull() & (F.col("issued_date") < cutoff_date)
    old_loans = materialize(
        with_first_return(library.loans.filter(is_old), library.returns).drop(
            "return_date"
        )
    )
    old_open_loans = old_loans.filter(~F.col("returned")).select(LOANS.columns)
    return Changes(
        replace={LOANS.name: library.loans.filter(~is_old).unionByName(old_open_loans)},
        append={ARCHIVED_LOANS: old_loans.filter("returned").select(LOANS.columns)},
    )


def backfill_loan_titles(library: Library) -> Changes:
    """Backfill null loan titles from the catalogue; `backfilled` marks updated rows.

    Most loans already have a title and bypass the join, so they are never shuffled.
    """
    has_title = F.col("issued_book_name").isNotNull()
    titles = library.books.select("isbn", "book_title").toDF(
        "issued_book_isbn", "issued_book_name"
    )
    untitled_loans = library.loans.filter(~has_title).drop("issued_book_name")
    if not is_broadcastable(untitled_loans) and not is_broadcastable(titles):
        # Materialize first so that the join's hot key detection does not rescan all loans.
        untitled_loans = write_scratch_table(untitled_loans)
    enriched = join_skewed(untitled_loans, titles, "issued_book_isbn", "left")
    enriched = enriched.withColumn("backfilled", has_title)
    unchanged = library.loans.filter(has_title).withColumn("backfilled", F.lit(False))
    return Changes(replace={LOANS.name: unchanged.unionByName(enriched)})


def run_append_offline_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert late-arriving loans entered from paper slips, and return the loans table."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    intake = read_raw_feed(spark, data_dir, LOAN_INTAKE)
    return commit_and_report(
        warehouse, append_offline_loans(Library.of(warehouse), intake), LOANS
    )


def run_delete_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    issued_id: str | None = None,
) -> DataFrame:
    """Apply staff delete requests, or delete only `issued_id`, and return the remaining loans."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    library = Library.of(warehouse)
    if issued_id is None:
        warehouse.commit(
            delete_loans(library, read_table(spark, data_dir, DELETE_REQUESTS))
        )
    else:
        warehouse.commit(delete_loan(library, issued_id))
    return warehouse.read(LOANS.name)


def run_delete_postdated_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Delete future-dated loans, and return the remaining loans."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    warehouse.commit(delete_postdated_loans(Library.of(warehouse), as_of))
    return warehouse.read(LOANS.name)


def run_archive_closed_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
) -> DataFrame:
    """Archive old, returned loans, and return the remaining loans."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    warehouse.commit(archive_closed_loans(Library.of(warehouse), as_of))
    return warehouse.read(LOANS.name)


def run_backfill_loan_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill null loan titles from the catalogue, and return the loans table."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    return commit_and_report(
        warehouse, backfill_loan_titles(Library.of(warehouse)), LOANS
    )
