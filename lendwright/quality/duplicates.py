"""Detect likely duplicates: multiple editions, misspelt titles and repeat member registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.text import tidy
from lendwright.operators.joins import join_skewed
from lendwright.operators.loans import count_loans
from lendwright.operators.pairs import similar_sets, pairs_within_one_edit
from lendwright.sources.library import Library


def edition_groups(library: Library) -> DataFrame:
    """Find works with multiple ISBNs by normalized title and author, and sum their loan counts."""
    return (
        library.books.select(
            "isbn",
            tidy("book_title").alias("title_key"),
            tidy("author").alias("author_key"),
        )
        .filter(F.col("title_key") != "")
        .join(count_loans(library.loans, "isbn"), "isbn", "left")
        .groupBy("title_key", "author_key")
        .agg(
            F.count("*").alias("editions"),
            F.min("isbn").alias("first_isbn"),
            F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
        )
        .filter(F.col("editions") > 1)
    )


def find_similar_titles(library: Library, threshold: float = 0.8) -> DataFrame:
    """Find all distinct normalized title pairs with word-set Jaccard similarity >= `threshold`."""
    titles = library.books.select(tidy("book_title").alias("title")).filter(
        F.col("title") != ""
    )
    tokenized_df = titles.distinct().withColumn(
        "words", F.array_distinct(F.split("title", " "))
    )
    return similar_sets(tokenized_df, "title", "words", threshold)


def normalize_members(library: Library) -> DataFrame:
    """Return each `member` with normalized `name` and `address`, unless either is null or empty."""
    return library.members.select(
        F.col("member_id").alias("member"),
        tidy("member_name").alias("name"),
        tidy("member_address").alias("address"),
    ).filter((F.col("name") != "") & (F.col("address") != ""))


def find_duplicate_members(library: Library) -> DataFrame:
    """Find member pairs with the same address and name edit distance <= 1 after normalization."""
    members = normalize_members(library)
    shared_addresses = members.groupBy("address").count().filter(F.col("count") > 1)
    candidates = join_skewed(members, shared_addresses, "address")
    pairs = pairs_within_one_edit(candidates, "address", "member", "name")
    return pairs.withColumnRenamed("distance", "name_distance")


def run_edition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the works listed in the catalogue under multiple ISBNs."""
    return edition_groups(Library.open(spark, data_dir))


def run_similar_titles(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate titles, which a report grouped by title would count separately."""
    return find_similar_titles(Library.open(spark, data_dir), threshold)


def run_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find memberships that probably belong to the same person."""
    return find_duplicate_members(Library.open(spark, data_dir))
