"""Graph analytics: management hierarchy, member households and co-borrowed books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.text import tidy
from lendwright.operators.graphs import ancestors, bipartite_rank, connected_components
from lendwright.operators.joins import join_skewed
from lendwright.operators.loans import with_parent_keys
from lendwright.operators.pairs import overlapping_sets
from lendwright.reports.staff import employee_managers
from lendwright.schema import ADDRESS_CHANGES, MEMBERS
from lendwright.session import write_scratch_table
from lendwright.sources.library import Library, read_table


def management_chain(library: Library) -> DataFrame:
    """Return each employee's direct and indirect managers, with the distance in `levels_up`.

    Only managers can be ancestors, so the transitive closure is computed over managers only.
    Self-references are excluded, and each employee in a cycle is an ancestor of every other
    employee in it exactly once.
    """
    reports_to = write_scratch_table(
        employee_managers(library)
        .filter(F.col("emp_id") != F.col("manager_id"))
        .select("emp_id", "manager_id")
    )
    managers = reports_to.select(F.col("manager_id").alias("emp_id")).distinct()
    manager_ancestors = ancestors(reports_to.join(managers, "emp_id"))
    self_pairs = managers.select("emp_id", "emp_id", F.lit(0))
    names = library.employees.select("emp_id", "emp_name").toDF(
        "superior_id", "superior_name"
    )
    superiors = manager_ancestors.union(self_pairs).toDF(
        "manager_id", "superior_id", "steps"
    )
    return (
        join_skewed(
            reports_to, join_skewed(superiors, names, "superior_id"), "manager_id"
        )
        .filter(F.col("emp_id") != F.col("superior_id"))
        .select(
            "emp_id",
            "superior_id",
            "superior_name",
            (F.col("steps") + 1).alias("levels_up"),
        )
    )


def member_households(library: Library, address_changes: DataFrame) -> DataFrame:
    """Assign members to households using connected components over shared stored or new addresses.

    Each member is linked only to the lowest member id at an address, which avoids generating all
    pairs for addresses with many residents.
    """
    members = library.keys(MEMBERS.name)
    new_addresses = join_skewed(
        address_changes.select("member_id", "new_address"), members, "member_id"
    )
    addresses = write_scratch_table(
        library.members.select("member_id", "member_address")
        .union(new_addresses)
        .select("member_id", tidy("member_address").alias("address"))
        .filter(F.col("address") != "")
    )
    representatives = (
        addresses.groupBy("address")
        .agg(F.min("member_id").alias("head"), F.count("*").alias("residents"))
        .filter(F.col("residents") > 1)
    )
    edges = join_skewed(addresses, representatives, "address").select(
        "member_id", "head"
    )
    non_root_members = connected_components(edges).toDF("member_id", "household_id")
    sizes = non_root_members.groupBy("household_id").agg(
        (F.count("*") + 1).alias("household_size")
    )
    assignments = members.join(non_root_members, "member_id", "left").withColumn(
        "household_id", F.coalesce("household_id", "member_id")
    )
    return (
        join_skewed(assignments, sizes, "household_id", "left", like=non_root_members)
        .select("member_id", "household_id", "household_size")
        .fillna({"household_size": 1})
    )


def co_borrowed_books(library: Library, min_readers: int = 3) -> DataFrame:
    """Return all book pairs sharing at least `min_readers` readers, with Jaccard similarity."""
    pairs = overlapping_sets(
        _distinct_book_readers(library), "isbn", "member_id", min_readers
    )
    return pairs.withColumnRenamed("shared", "shared_readers")


def book_rank(
    library: Library, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each borrowed book's centrality in the book-reader graph. Scores average 1."""
    return bipartite_rank(_distinct_book_readers(library), damping, tolerance).toDF(
        "isbn", "readers", "score"
    )


def _distinct_book_readers(library: Library) -> DataFrame:
    """Return distinct (isbn, member_id) pairs, so that repeat loans count only once."""
    return (
        with_parent_keys(library.loans).select("isbn", "member_id").dropna().distinct()
    )


def run_management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee's direct and indirect managers, to any depth."""
    return management_chain(Library.open(spark, data_dir))


def run_member_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into households by shared addresses."""
    address_changes = read_table(spark, data_dir, ADDRESS_CHANGES)
    return member_households(Library.open(spark, data_dir), address_changes)


def run_co_borrowed_books(
    spark: SparkSession, data_dir: str, min_readers: int = 3
) -> DataFrame:
    """Find books borrowed by the same members, for 'also borrowed' recommendations."""
    return co_borrowed_books(Library.open(spark, data_dir), min_readers)


def run_book_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank books by centrality in the book-reader graph."""
    return book_rank(Library.open(spark, data_dir))
