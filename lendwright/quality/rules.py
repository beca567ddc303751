"""Find primary key, foreign key and column type violations in stored tables and pending feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.operators.constraints import (
    check_column_types,
    check_foreign_key,
    check_primary_key,
)
from lendwright.operators.joins import union_all
from lendwright.schema import (
    BOOK_INTAKE,
    BOOKS,
    LOAN_INTAKE,
    LOANS,
    RETURNS,
    STORED_TABLES,
)
from lendwright.sources.library import Library, read_table


def find_primary_key_violations(
    library: Library, book_intake: DataFrame, loan_intake: DataFrame
) -> DataFrame:
    """Find the null and duplicate keys that would result from loading the feeds without validation.

    The returns table has no primary key, so `return_id` is checked as if it were one.
    """
    keys_by_table = {
        BOOKS.name: library.keys(BOOKS.name).union(book_intake.select(BOOKS.key)),
        LOANS.name: library.keys(LOANS.name).union(loan_intake.select(LOANS.key)),
        RETURNS.name: library.returns.select("return_id"),
    }
    return union_all(
        check_primary_key(keys_df, keys_df.columns[0]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, keys_df in keys_by_table.items()
    )


def find_foreign_key_violations(library: Library, loan_intake: DataFrame) -> DataFrame:
    """Find values with no stored parent row for every foreign key, declared or not."""
    children = [
        (spec.name, library.table(spec.name), spec) for spec in STORED_TABLES.values()
    ]
    children.append((LOAN_INTAKE.name, loan_intake, LOANS))
    return union_all(
        check_foreign_key(
            child_df, foreign_key.column, library.keys(foreign_key.parent)
        ).select(
            F.lit(name).alias("child_table"),
            F.lit(foreign_key.column).alias("child_column"),
            "missing_value",
            F.lit(foreign_key.declared).alias("declared"),
            "row_count",
        )
        for name, child_df, spec in children
        for foreign_key in spec.foreign_keys
    )


def find_invalid_values(book_intake: DataFrame, loan_intake: DataFrame) -> DataFrame:
    """Find raw feed values that do not fit the target column types, with the reason for each."""
    feeds = [
        (BOOK_INTAKE.name, book_intake, BOOKS),
        (LOAN_INTAKE.name, loan_intake, LOANS),
    ]
    return union_all(
        check_column_types(df, target, "intake_id").select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df, target in feeds
    )


def run_check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the tables and their pending feeds."""
    return find_primary_key_violations(
        Library.open(spark, data_dir),
        read_table(spark, data_dir, BOOK_INTAKE),
        read_table(spark, data_dir, LOAN_INTAKE),
    )


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the tables and the pending loans."""
    return find_foreign_key_violations(
        Library.open(spark, data_dir), read_table(spark, data_dir, LOAN_INTAKE)
    )


def run_check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings over the length limit and invalid amounts and dates in the pending feeds."""
    return find_invalid_values(
        read_table(spark, data_dir, BOOK_INTAKE),
        read_table(spark, data_dir, LOAN_INTAKE),
    )


def run_try_primary_key(
    spark: SparkSession,
    data_dir: str,
    table: str = RETURNS.name,
    column: str = "issued_id",
) -> DataFrame:
    """Find the values that prevent `column` from being the primary key of `table`."""
    return check_primary_key(Library.open(spark, data_dir).table(table), column)


def run_try_foreign_key(
    spark: SparkSession,
    data_dir: str,
    table: str = RETURNS.name,
    column: str = "issued_id",
    parent: str = LOANS.name,
) -> DataFrame:
    """Find the values that prevent `column` of `table` from being a foreign key to `parent`."""
    library = Library.open(spark, data_dir)
    return check_foreign_key(library.table(table), column, library.keys(parent))
