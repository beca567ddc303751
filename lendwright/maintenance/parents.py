"""Deletion of members, books, employees and branches that preserves referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.operators.joins import join_skewed, union_all
from lendwright.operators.mutations import child_columns
from lendwright.schema import (
    BOOKS,
    BRANCH,
    DELETE_REQUESTS,
    EMPLOYEES,
    MEMBERS,
    TableSpec,
)
from lendwright.session import materialize
from lendwright.sources.library import Library, read_table, open_working_copy
from lendwright.sources.warehouse import Changes

DELETE_OUTCOMES = "delete_outcomes"
PARENT_TABLES = (MEMBERS, BOOKS, EMPLOYEES, BRANCH)


def delete_unreferenced_parents(library: Library, requests: DataFrame) -> Changes:
    """Delete the requested rows that are not referenced by any declared foreign key.

    Each request gets a `child_rows` count and an `outcome` of not_found, referenced or deleted.
    All requests are evaluated against the pre-delete snapshot, so one never unblocks another.
    """
    reference_counts = (
        union_all(_key_occurrences(library, parent) for parent in PARENT_TABLES)
        .groupBy("table_name", "key_value")
        .agg(
            F.bool_or("is_key").alias("stored"),
            F.count_if(~F.col("is_key")).alias("child_rows"),
        )
        .filter("stored")
    )
    outcome = (
        F.when(F.col("stored").isNull(), "not_found")
        .when(F.col("child_rows") > 0, "referenced")
        .otherwise("deleted")
    )
    parent_requests = requests.filter(
        F.col("table_name").isin([parent.name for parent in PARENT_TABLES])
    )
    outcomes = materialize(
        join_skewed(
            parent_requests, reference_counts, ["table_name", "key_value"], "left"
        )
        .select(*DELETE_REQUESTS.columns, outcome.alias("outcome"), "child_rows")
        .fillna({"child_rows": 0})
    )

    tables = {DELETE_OUTCOMES: outcomes}
    for parent in PARENT_TABLES:
        should_delete = (F.col("table_name") == parent.name) & (
            F.col("outcome") == "deleted"
        )
        keys = (
            outcomes.filter(should_delete)
            .select(F.col("key_value").alias(parent.key))
            .distinct()
        )
        tables[parent.name] = library.table(parent.name).join(
            keys, parent.key, "left_anti"
        )
    return Changes(replace=tables)


def _key_occurrences(library: Library, parent: TableSpec) -> DataFrame:
    """Return one row per primary key of `parent`, and one per child row referencing that table."""
    return union_all(
        library.table(table).select(
            F.lit(parent.name).alias("table_name"),
            F.col(column).alias("key_value"),
            F.lit(table == parent.name).alias("is_key"),
        )
        for table, column in [(parent.name, parent.key), *child_columns(parent)]
    )


def run_delete_unreferenced_parents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply delete requests to unreferenced parent rows and return the outcomes."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    requests = read_table(spark, data_dir, DELETE_REQUESTS)
    warehouse.commit(delete_unreferenced_parents(Library.of(warehouse), requests))
    return warehouse.read(DELETE_OUTCOMES)
