"""Create, load and drop the stored tables of a warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.operators.constraints import ConstraintError
from lendwright.operators.joins import union_all
from lendwright.operators.loans import open_loans
from lendwright.operators.mutations import child_columns
from lendwright.schema import MEMBERS, RETURNS, STORED_TABLES
from lendwright.sources.library import Library, reset_library, open_working_copy
from lendwright.sources.warehouse import Changes, Warehouse

OPEN_LOANS = "open_loans"


def rebuild_library_tables(source: Library, warehouse: Warehouse) -> None:
    """Drop the six tables if they exist, recreate them with their declared schemas, and load them.

    The rebuild is one atomic commit, so an interruption leaves the old tables intact. Progress
    markers refer to the old rows, so they are cleared too, along with the outcomes and incremental
    results saved with them.
    """
    source_tables = {name: source.table(name) for name in STORED_TABLES}
    warehouse.commit(reset_library(warehouse) | Changes(append=source_tables))


def drop_stored_table(warehouse: Warehouse, name: str) -> None:
    """Drop a stored table if it exists, unless a remaining table declares a foreign key to it."""
    children = {
        child for child, _ in child_columns(STORED_TABLES[name]) if child in warehouse
    }
    if children and name in warehouse:
        raise ConstraintError(f"drop {', '.join(sorted(children))} before {name}")
    warehouse.drop_tables(name)


def describe_tables(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Return one row per column of each table with its position, type, row count and null count."""
    profiles = [_describe(name, warehouse.read(name)) for name in names]
    return union_all(profiles or [_describe("", warehouse.spark.range(0)).limit(0)])


def _describe(name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    profile = df.agg(F.array(*column_stats).alias("columns"))
    return profile.select(F.lit(name).alias("table_name"), F.inline("columns"))


def run_rebuild_library_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recreate the six tables in a warehouse, then read them back and describe their columns."""
    warehouse = Warehouse(spark, out_dir)
    rebuild_library_tables(Library.open(spark, data_dir), warehouse)
    return describe_tables(warehouse, STORED_TABLES)


def run_copy_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = MEMBERS.name,
) -> DataFrame:
    """Create a new warehouse table with its declared schema, load it, and return its rows."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.create_tables({table: STORED_TABLES[table].schema})
    warehouse.commit(
        Changes(append={table: Library.open(spark, data_dir).table(table)})
    )
    return warehouse.read(table)


def run_drop_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = RETURNS.name,
) -> DataFrame:
    """Drop one table from a working copy, and describe the columns of the remaining tables."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    drop_stored_table(warehouse, table)
    return describe_tables(warehouse, warehouse.table_names)


def run_save_open_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Save a snapshot of the open loans as a separate table for an inventory check."""
    library = Library.open(spark, data_dir)
    loans = open_loans(library.loans, library.returns)
    return Warehouse(spark, out_dir).save(OPEN_LOANS, loans, overwrite)
