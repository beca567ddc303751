"""Loan views shared by many jobs.

Returns have no primary key, so they are aggregated to one row per loan before being joined to the
loans. The join is then one-to-one and reuses the aggregation's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.operators.joins import (
    find_hot_keys,
    is_hot_key,
    is_broadcastable,
    join_skewed,
)
from lendwright.sources.library import Library

_PARENT_KEYS = {
    "issued_member_id": "member_id",
    "issued_book_isbn": "isbn",
    "issued_emp_id": "emp_id",
}


def with_parent_keys(loans: DataFrame) -> DataFrame:
    """Rename the foreign keys to `member_id`, `isbn` and `emp_id` to match their parent tables."""
    return loans.withColumnsRenamed(_PARENT_KEYS)


def count_loans(loans: DataFrame, key: str, output_col: str = "loans") -> DataFrame:
    """Count the loans per `member_id`, `isbn` or `emp_id` into `output_col`."""
    return with_parent_keys(loans).groupBy(key).agg(F.count("*").alias(output_col))


def join_on_loan(rows: DataFrame, others: DataFrame, how: str = "inner") -> DataFrame:
    """Join two DataFrames that each have about one row per loan on `issued_id`.

    Loan IDs compress so well that Spark would mistake millions of them for a small table and
    broadcast it. A sort-merge join is faster well below that size, and can spill to disk.
    """
    return rows.join(others.hint("merge"), "issued_id", how)


def open_loans(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Select the loans that have no matching return record.

    Duplicate returns are rare, so in a large table only hot IDs are deduplicated: otherwise each
    task would hold all its IDs in a hash table as well as sorting them. A left join is used because
    Spark repeats an anti join, over all returns, for each part of a table that has had appends.
    """
    returned_ids = returns.select("issued_id").dropna()
    if is_broadcastable(returned_ids):
        returned_ids = returned_ids.distinct()
    elif (is_hot := is_hot_key(returned_ids, ["issued_id"])) is not None:
        returned_ids = returned_ids.filter(~is_hot).union(
            returned_ids.filter(is_hot).distinct()
        )
    flagged = join_on_loan(
        loans, returned_ids.withColumn("_closed", F.lit(True)), "left"
    )
    return flagged.filter(F.isnull("_closed")).drop("_closed")


def with_return_summary(
    loans: DataFrame, returns: DataFrame, /, **aggregations: Column
) -> DataFrame:
    """Add aggregates of each loan's return records, or nulls if it has none."""
    summary = returns.groupBy("issued_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return join_on_loan(loans, summary, "left")


def with_first_return(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Add each loan's earliest `return_date` and a `returned` flag, true if it has any return."""
    summarized = with_return_summary(
        loans, returns, returned=F.lit(True), return_date=F.min("return_date")
    )
    return summarized.withColumn("returned", F.col("returned").isNotNull())


def join_parent(
    loans: DataFrame, parent: DataFrame, stored: DataFrame, how: str = "inner"
) -> DataFrame:
    """Rename the loans' foreign keys and join to books, members or employees on its first column.

    `stored` is the source table of `loans`, where hot keys are cheaper to detect. A single pass
    over it detects them for all three foreign keys.
    """
    renamed_loans = with_parent_keys(loans)
    source = with_parent_keys(stored)
    if not is_broadcastable(source) and not is_broadcastable(parent):
        find_hot_keys(
            source, [[key] for key in _PARENT_KEYS.values() if key in source.columns]
        )
    return join_skewed(
        renamed_loans,
        parent,
        parent.columns[0],
        how,
        like=source,
        spread_by="issued_id",
    )


def with_category(loans: DataFrame, library: Library) -> DataFrame:
    """Add the book's `category` to the library's `loans`, dropping loans of unknown books."""
    return join_parent(loans, library.books.select("isbn", "category"), library.loans)


def with_price(loans: DataFrame, library: Library, how: str = "inner") -> DataFrame:
    """Add the book's current `rental_price` to `loans`, a subset of the library's loans."""
    return join_parent(
        loans, library.books.select("isbn", "rental_price"), library.loans, how
    )
