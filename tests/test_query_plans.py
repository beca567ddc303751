"""Tests that query plans scale to large tables: scan pruning, no cross joins and skew handling."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from lendwright import Library
from lendwright.analytics import branches, fines, ledger, stock
from lendwright.analytics.members import cohort_retention, member_accounts
from lendwright.circulation import decisions
from lendwright.listings.related import run_loans_without_return_date
from lendwright.maintenance.returns import REJECTED_RETURNS, consolidate_returns
from lendwright.operators.joins import (
    aggregate_by_near_unique_key,
    find_hot_keys,
    join_skewed,
    apply_bloom_filter,
)
from lendwright.operators.loans import open_loans
from lendwright.operators.ordered import top_per_group
from lendwright.plans import repair
from lendwright.quality import audits
from lendwright.reports import catalogue, loans, members, staff
from lendwright.schema import DESK_REQUESTS
from lendwright.sources.library import read_table
from tests.event_log import logged_tasks, count_rows_read
from tests.support import assert_rows, collect_row_counts

AS_OF_DATE = date(2025, 8, 31)


def get_query_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def library(spark, small_dir, configure):
    """Open the small dataset with automatic broadcast joins disabled to simulate large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return Library.open(spark, small_dir)


@pytest.mark.parametrize(
    "report",
    [
        audits.audit_returns,
        audits.overlapping_loans,
        branches.branch_monthly_rollup,
        catalogue.category_income,
        cohort_retention,
        fines.overdue_notices,
        ledger.loan_ledger,
        loans.overdue_loans,
        member_accounts,
        members.member_fines,
        staff.branch_performance,
        stock.top_books_per_category,
    ],
)
def test_reports_avoid_python_udfs_broadcasts_cross_joins_and_single_partitions(
    library, report
):
    assert not re.findall(
        "Python|Broadcast|Cartesian|SinglePartition", get_query_plan(report(library))
    )


@pytest.mark.parametrize(
    ("report", "argument", "pushed"),
    [
        (loans.overdue_loans, AS_OF_DATE, "LessThan(issued_date,2025-08-01)"),
        (
            members.active_members,
            AS_OF_DATE,
            "GreaterThanOrEqual(issued_date,2024-02-29)",
        ),
        (
            members.new_active_members,
            AS_OF_DATE,
            "GreaterThanOrEqual(reg_date,2022-03-30)",
        ),
        (loans.loans_by_employee, "E104", "EqualTo(issued_emp_id,E104)"),
        (catalogue.lookup_book, "K1", "EqualTo(isbn,K1)"),
    ],
)
def test_filters_are_pushed_down_to_scan(library, report, argument, pushed):
    assert pushed in get_query_plan(report(library, argument))


def test_category_income_prunes_loan_scan_to_one_column(library):
    plan = get_query_plan(catalogue.category_income(library))
    assert "ReadSchema: struct<issued_book_isbn:string>" in plan


def test_monthly_ledger_filters_returns_before_aggregation(spark, small_dir):
    plan = get_query_plan(
        ledger.loan_ledger(Library.open(spark, small_dir), AS_OF_DATE, AS_OF_DATE),
        "simple",
    )
    assert re.search(
        r"partial_min\(return_date.*\n.*BroadcastHashJoin .* LeftSemi", plan
    )


def test_loans_without_return_date_are_not_sorted(spark, small_dir):
    assert "rangepartitioning" not in get_query_plan(
        run_loans_without_return_date(spark, small_dir)
    )


def test_rankings_do_not_sort_whole_groups(library):
    assert "TakeOrderedAndProject" in get_query_plan(staff.top_employees(library))
    top_df = top_per_group(library.loans, ["issued_member_id"], ["issued_id"], 3)
    assert re.search(r"WindowGroupLimit .* Partial", get_query_plan(top_df, "simple"))


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_join_spreads_hot_key_across_partitions(spark, configure, hot_key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    skewed_df = spark.range(90_000, numPartitions=1).withColumn("key", key)
    lookup_df = spark.range(50_000).select(
        F.col("id").cast("int").alias("key"), -F.col("id")
    )
    joined_df = join_skewed(skewed_df, lookup_df, "key", "left")
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(collect_row_counts(joined_df.select(F.spark_partition_id())).values())
        < 90_000 / 5
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_join_spreads_identical_rows_across_partitions(spark, configure, hot_key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    skewed_df = spark.range(90_000, numPartitions=30).select(key.alias("key"))
    joined_df = join_skewed(skewed_df, spark.range(50_000).toDF("key"), "key", "left")
    partition_sizes = collect_row_counts(joined_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == 90_000
    assert max(partition_sizes.values()) < 90_000 / 5


def test_salt_counts_scale_with_frequency_and_are_cached_per_key(spark):
    id_col = F.col("id")
    skewed_key = (
        F.when(id_col % 2 == 0, -1).when(id_col % 10 == 1, -2).otherwise(id_col)
    )
    df = spark.range(200_000).select(id_col.alias("even"), skewed_key.alias("uneven"))
    uniform_salts, skewed_salts = find_hot_keys(df, [["even"], ["uneven"]])
    assert uniform_salts == {}
    assert sorted(skewed_salts.values()) == pytest.approx([13, 64], rel=0.25)

    spark.sparkContext.setJobGroup("measured before", "")
    assert find_hot_keys(df, [["uneven"]]) == [skewed_salts]
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("measured before")


def test_repair_limits_scans_of_loans_and_returns(
    spark, data_dir_of, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_rows = 5000
    max_loan_scans = 7
    max_return_scans = 6
    data_dir = data_dir_of(
        books=[("K1", "Emma")],
        issued_status=[
            (f"L{n}", None, "Emma" if n else None, None, "K1") for n in range(num_rows)
        ],
        return_status=[(f"R{n}", f"L{n}" if n else None) for n in range(num_rows)],
        loan_intake=[(1, "L1", None, None, "K1")],
    )
    with logged_tasks(spark, tmp_path) as tasks:
        repair.run_repair_library(spark, data_dir)
    assert count_rows_read(tasks) // num_rows <= max_loan_scans + max_return_scans


def test_repair_handles_null_and_duplicate_keys_without_broadcasts(
    spark, data_dir_of, configure, out_dir, saved
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    untitled_loan = ("L1", None, None, None, "K1")
    data_dir = data_dir_of(
        books=[("K1", "Emma")],
        issued_status=[
            untitled_loan,
            untitled_loan,
            ("L2", "C1"),
            ("L2", "C2"),
            (None,),
            ("",),
        ],
        return_status=[("R1", None), ("R2", "")] * 1500 + [("R3", None)],
    )
    expected = [
        ("issued_status", "L1", 2, 2, ["issued_book_name"]),
        ("issued_status", "L2", 2, 2, ["issued_member_id"]),
        ("return_status", None, 1501, 0, []),
        ("return_status", "", 1500, 1, []),
    ]
    assert_rows(repair.run_repair_library(spark, data_dir, out_dir), expected)
    expected_removed = [("R1", 1500), ("R2", 1499), ("R3", 1)]
    assert_rows(saved(repair.REMOVED_RETURNS), expected_removed, "return_id", "copies")
    assert repair.run_repair_library(spark, data_dir_of()).isEmpty()


def test_repair_log_shuffles_raw_rows_instead_of_larger_partial_aggregates(library):
    diff_df = repair._diff_by_key("books", library.books, library.books)
    assert (
        "partial_min" not in get_query_plan(diff_df, "simple").partition("Exchange")[2]
    )
    assert diff_df.isEmpty()


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_value_of_near_unique_key_is_aggregated_before_shuffle(
    spark, configure, hot_key
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    skewed_df = spark.range(9000).withColumn("key", key)
    sums_df = aggregate_by_near_unique_key(skewed_df, "key", F.sum("id"))
    assert re.search(r"Exchange .*\n.*partial_sum", get_query_plan(sums_df, "simple"))
    assert collect_row_counts(sums_df) == collect_row_counts(
        skewed_df.groupBy("key").sum("id")
    )


@pytest.mark.parametrize("named", [0, 3000])
def test_bloom_filter_keeps_all_matches_with_few_false_positives(
    spark, configure, named
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys_df = spark.range(named).select(F.col("id").cast("int"))
    filtered_df = apply_bloom_filter(spark.range(100_000), keys_df, "id")
    assert filtered_df.filter(F.col("id") < named).count() == named
    assert filtered_df.count() < named + 5000


def test_surplus_and_orphaned_returns_are_rejected_without_broadcasts(
    library_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    returns = [("R1", "L1")] * 2000 + [
        ("R2", "L1"),
        ("R3", "L2"),
        ("R4", "L9"),
        ("R5", None),
    ]
    library = library_of(issued_status=[("L1",), ("L2",)], return_status=returns)
    expected = [
        ("R1", "surplus_return", 1999),
        ("R2", "surplus_return", 1),
        ("R4", "unknown_loan", 1),
        ("R5", "unknown_loan", 1),
    ]
    rejected_df = consolidate_returns(library).replace[REJECTED_RETURNS]
    assert_rows(rejected_df, expected, "return_id", "reason", "copies")


def test_open_loans_over_union_uses_one_sort_merge_join_and_no_hash_aggregate(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    loans_df = spark.range(900).union(spark.range(900, 1000)).toDF("issued_id")
    returns_df = spark.range(2, 999).union(spark.range(2, 9)).toDF("issued_id")
    plan = get_query_plan(open_loans(loans_df, returns_df), "simple")
    assert (plan.count("SortMergeJoin"), plan.count("HashAggregate")) == (1, 0)
    duplicates_df = spark.range(9000).select(F.when(F.col("id") % 2 == 0, 1))
    assert_rows(open_loans(loans_df, returns_df), [(0,), (1,), (999,)])
    assert_rows(open_loans(loans_df, returns_df.union(duplicates_df)), [(0,), (999,)])


def test_large_batch_prefilters_loans_without_shuffling_them(spark, small_dir, library):
    requests_df = read_table(spark, small_dir, DESK_REQUESTS)
    prefiltered_df = decisions._prefilter_stored_loans(library, requests_df)
    assert "hashpartitioning(issued_id" not in get_query_plan(prefiltered_df, "simple")
    matched_df = library.loans.join(requests_df, "issued_id", "left_semi")
    assert collect_row_counts(matched_df, "issued_id") <= collect_row_counts(
        prefiltered_df, "issued_id"
    )
