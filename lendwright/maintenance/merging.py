"""Member deduplication, so that fines and reports count each person once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.operators.graphs import connected_components
from lendwright.operators.joins import join_skewed
from lendwright.operators.loans import count_loans
from lendwright.operators.pairs import pairs_within_one_edit
from lendwright.quality.duplicates import normalize_members
from lendwright.schema import LOANS, MEMBERS
from lendwright.session import write_scratch_table
from lendwright.sources.library import Library, open_working_copy
from lendwright.sources.warehouse import Changes, Warehouse

MEMBER_MERGES = "member_merges"
REMOVED_MEMBERS = "removed_members"


def plan_merges(library: Library) -> DataFrame:
    """Return each member's `kept_id`, `memberships` count, and pre- and post-merge loan counts.

    Members match if they share a normalized address and their names are within edit distance 1.
    Each connected component of matches is one person. The earliest registration survives, with
    null dates sorted last and ties broken by the lowest member id.
    """
    components = connected_components(_find_duplicate_pairs(library)).toDF(
        "member_id", "person"
    )
    members = write_scratch_table(
        library.members.select("member_id", "reg_date")
        .join(components, "member_id", "left")
        .join(
            count_loans(library.loans, "member_id", "loans_before"), "member_id", "left"
        )
        .withColumn("person", F.coalesce("person", "member_id"))
        .fillna({"loans_before": 0})
    )
    earliest = F.min(F.struct(F.isnull("reg_date"), "reg_date", "member_id"))
    survivors = members.groupBy("person").agg(
        earliest["member_id"].alias("kept_id"),
        F.count("*").alias("memberships"),
        F.sum("loans_before").alias("loans"),
    )
    loans_after = F.when(
        F.col("member_id") == F.col("kept_id"), F.col("loans")
    ).otherwise(0)
    return join_skewed(members, survivors, "person").select(
        "member_id",
        "kept_id",
        "memberships",
        "loans_before",
        loans_after.alias("loans_after"),
    )


def merge_duplicate_members(warehouse: Warehouse) -> Changes:
    """Reassign duplicate members' loans to the surviving member, and archive the duplicates."""
    library = Library.of(warehouse)
    plan = warehouse.stage(MEMBER_MERGES, plan_merges(library))
    id_mapping = plan.filter(F.col("member_id") != F.col("kept_id")).select(
        "member_id", "kept_id"
    )
    borrower_mapping = id_mapping.withColumnRenamed("member_id", "issued_member_id")
    loans = join_skewed(
        library.loans, borrower_mapping, "issued_member_id", "left"
    ).withColumn("issued_member_id", F.coalesce("kept_id", "issued_member_id"))
    return Changes(
        replace={
            MEMBER_MERGES: plan,
            MEMBERS.name: library.members.join(id_mapping, "member_id", "left_anti"),
            LOANS.name: loans.select(LOANS.columns),
        },
        append={REMOVED_MEMBERS: library.members.join(id_mapping, "member_id")},
    )


def _find_duplicate_pairs(library: Library) -> DataFrame:
    """Return enough pairs to connect all matches. Exact matches pair only with their lowest id."""
    members = normalize_members(library)
    match_keys = ["address", "name"]
    deduped = write_scratch_table(
        members.groupBy(*match_keys).agg(F.min("member").alias("first"))
    )
    shared_addresses = deduped.groupBy("address").count().filter(F.col("count") > 1)
    candidates = join_skewed(deduped, shared_addresses, "address")
    fuzzy_pairs = pairs_within_one_edit(candidates, "address", "first", "name").drop(
        "distance"
    )
    return fuzzy_pairs.union(
        join_skewed(members, deduped, match_keys).select("member", "first")
    )


def run_merge_duplicate_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each person's memberships into the oldest one and return the merge results."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    warehouse.commit(merge_duplicate_members(warehouse))
    return warehouse.read(MEMBER_MERGES)
