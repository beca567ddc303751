"""Loan ledger: a denormalized table with one row per loan, partitioned by issue month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.dates import age_in_days, month_start
from lendwright.operators.joins import prefilter_for_join
from lendwright.operators.loans import join_parent, with_first_return
from lendwright.policy import CLOSING_DATE, GRACE_DAYS
from lendwright.session import write_scratch_table
from lendwright.sources.files import Folder
from lendwright.sources.library import Library
from lendwright.sources.warehouse import Warehouse

LOAN_LEDGER = "loan_ledger"


def loan_ledger(
    library: Library, as_of: date | None = None, month: date | None = None
) -> DataFrame:
    """Enrich each loan with its member, book, branch and first return.

    If `month` is set, only loans issued in that month are included. `loan_state` is returned,
    overdue or open. `days_out` counts the days from issue to return, or to `as_of` if unreturned.
    """
    loans, returns = library.loans, library.returns
    if month is not None:
        in_month = F.col("issued_date").between(
            month.replace(day=1), F.last_day(F.lit(month))
        )
        loans = write_scratch_table(loans.filter(in_month))
        returns = prefilter_for_join(returns, loans, "issued_id")
    age = age_in_days("issued_date", as_of)
    is_returned = F.col("returned")
    state = (
        F.when(is_returned, "returned")
        .when(age > GRACE_DAYS, "overdue")
        .otherwise("open")
    )
    days_out = F.when(is_returned, F.datediff("return_date", "issued_date")).otherwise(
        age
    )
    books = library.books.select("isbn", "book_title", "category", "rental_price")
    return (
        with_first_return(loans, returns)
        .transform(
            join_parent, library.employees.select("emp_id", "branch_id"), loans, "left"
        )
        .transform(
            join_parent,
            library.members.select("member_id", "member_name"),
            loans,
            "left",
        )
        .transform(join_parent, books, loans, "left")
        .select(
            "issued_id",
            "issued_date",
            month_start("issued_date").alias("issue_month"),
            F.col("member_id").alias("issued_member_id"),
            "member_name",
            F.col("isbn").alias("issued_book_isbn"),
            "book_title",
            "category",
            "rental_price",
            "branch_id",
            "return_date",
            state.alias("loan_state"),
            days_out.alias("days_out"),
        )
    )


def publish_ledger(
    library: Library,
    warehouse: Warehouse,
    as_of: date | None = None,
    month: date | None = None,
) -> None:
    """Write the full ledger, or overwrite only the partition for `month` if one is given."""
    ledger = loan_ledger(library, as_of, month)
    target = Folder(warehouse.spark, warehouse.new_folder(LOAN_LEDGER))
    # Rebalance so that small partitions get one file and large ones are split across tasks.
    ledger.hint("rebalance", "issue_month").write.partitionBy("issue_month").parquet(
        target.path
    )
    partition_paths = [
        f"{target.path}/{name}" for name in target.names() if "=" in name
    ]
    if month is not None:
        month_suffix = f"/issue_month={month.replace(day=1)}"
        partition_paths += [
            path
            for path in warehouse.folders(LOAN_LEDGER)
            if not path.endswith(month_suffix)
        ]
    warehouse.link({LOAN_LEDGER: (ledger.schema, partition_paths)})


def run_loan_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = CLOSING_DATE,
    month: date | None = None,
) -> DataFrame:
    """Publish the loan ledger, or a single monthly partition, and return the full table."""
    warehouse = Warehouse(spark, out_dir)
    publish_ledger(Library.open(spark, data_dir), warehouse, as_of, month)
    return warehouse.read(LOAN_LEDGER)
