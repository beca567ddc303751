"""Deduplication of the returns table, which has no primary key, to one row per loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.operators.joins import (
    aggregate_by_near_unique_key,
    join_skewed,
    apply_bloom_filter,
    union_all,
)
from lendwright.operators.loans import join_on_loan
from lendwright.schema import RETURNS
from lendwright.session import materialize, write_with_metrics
from lendwright.sources.library import Library
from lendwright.sources.warehouse import Changes, Warehouse

CONSOLIDATED_RETURNS = "consolidated_returns"
REJECTED_RETURNS = "refused_returns"

# Keep the first return row per loan in this sort order. Nulls sort last in every column.
DEDUP_ORDER = (
    "return_date",
    "return_id",
    "return_book_name",
    "return_book_isbn",
    "book_quality",
)


def consolidate_returns(library: Library) -> Changes:
    """Keep each loan's earliest return row, and backfill missing book details from the loan.

    The remaining rows are quarantined with a `reason` of unknown_loan or surplus_return.
    Identical rejected rows are collapsed into one, with their count in `copies`.
    """
    sort_key = F.struct(
        *(
            field
            for name in DEDUP_ORDER
            for field in (F.isnull(name).alias(f"no_{name}"), name)
        )
    )
    agg_exprs = F.min(sort_key).alias("kept"), F.count("*").alias("return_rows")
    first_returns = aggregate_by_near_unique_key(
        library.returns, "issued_id", *agg_exprs
    )
    loans = library.loans.select(
        "issued_id",
        "issued_book_name",
        "issued_book_isbn",
        F.lit(True).alias("has_loan"),
    )
    joined = materialize(join_on_loan(first_returns, loans, "left"))
    matched = joined.filter("has_loan")
    loan_title = F.substring(
        "issued_book_name", 1, RETURNS.field("return_book_name").max_length
    )
    consolidated = matched.select("*", "kept.*").withColumns(
        {
            "return_book_name": F.coalesce("return_book_name", loan_title),
            "return_book_isbn": F.coalesce("return_book_isbn", "issued_book_isbn"),
        }
    )

    # Few loan ids have orphaned or duplicate returns, so prefilter to those ids before the join.
    flagged_ids, flagged_count = write_with_metrics(
        joined.filter(F.isnull("has_loan") | (F.col("return_rows") > 1)).select(
            "issued_id", F.when(F.col("has_loan"), F.col("kept")).alias("kept")
        ),
        F.count("*"),
    )
    # A null id matches no loan, so it is flagged and its rows also pass the Bloom filter.
    candidates = apply_bloom_filter(
        library.returns, flagged_ids, "issued_id", flagged_count
    )
    row_counts = materialize(candidates.groupBy(*RETURNS.columns).count())
    flagged_returns = [
        join_skewed(row_counts, flagged_ids, "issued_id", like=library.returns),
        row_counts.filter(F.isnull("issued_id")),
    ]
    reason = F.when(F.col("kept").isNull(), "unknown_loan").otherwise("surplus_return")
    copies = F.col("count") - sort_key.eqNullSafe(F.col("kept")).cast("int")
    rejected = (
        union_all(flagged_returns)
        .select(*RETURNS.columns, reason.alias("reason"), copies.alias("copies"))
        .filter(F.col("copies") > 0)
    )
    return Changes(
        replace={
            CONSOLIDATED_RETURNS: consolidated.select(*RETURNS.columns, "return_rows"),
            REJECTED_RETURNS: rejected,
        }
    )


def run_consolidate_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save one return row per returned loan, with book details backfilled."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.commit(consolidate_returns(Library.open(spark, data_dir)))
    return warehouse.read(CONSOLIDATED_RETURNS)
