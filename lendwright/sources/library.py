"""Access to the six stored tables as DataFrames."""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from lendwright.operators.joins import union_all
from lendwright.schema import (
    BOOKS,
    BRANCH,
    EMPLOYEES,
    LOANS,
    MEMBERS,
    RETURNS,
    STORED_TABLES,
    TABLES,
    TableSpec,
)
from lendwright.sources.files import Folder
from lendwright.sources.warehouse import VERSIONS_DIR, Changes, Warehouse

# Markers for the warehouse versions at which the library was initialized and last reset.
INITIALIZED_MARKER = "founded"
RESET_MARKER = "restarted"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the file or directory `<data_dir>/<table>.parquet` with the table's declared schema."""
    return spark.read.schema(spec.schema).parquet(_table_path(data_dir, spec.name))


def read_raw_feed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a feed with its inferred schema, so that unexpected columns can be rejected."""
    return spark.read.parquet(_table_path(data_dir, spec.name))


def read_table_by_name(
    spark: SparkSession, data_dir: str, name: str, **metadata_columns: Column
) -> DataFrame:
    """Read any table from a warehouse or a directory of Parquet tables; see `Warehouse.read`."""
    if Folder(spark, data_dir).holds(VERSIONS_DIR):
        return Warehouse(spark, data_dir).read(name, **metadata_columns)
    reader = spark.read.schema(TABLES[name].schema) if name in TABLES else spark.read
    return reader.parquet(_table_path(data_dir, name)).withColumns(metadata_columns)


class Library:
    """A consistent snapshot of the stored tables. Each table is opened lazily on first use."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Library:
        """Open the library from a directory of Parquet tables or a warehouse root."""
        if Folder(spark, data_dir).holds(VERSIONS_DIR):
            return cls.of(Warehouse(spark, data_dir))
        return cls(lambda name: read_table(spark, data_dir, STORED_TABLES[name]))

    @classmethod
    def of(cls, warehouse: Warehouse) -> Library:
        """Return the library at the warehouse's current version, unaffected by later commits."""
        snapshot = copy.copy(warehouse)
        return cls(lambda name: snapshot.read(name).select(STORED_TABLES[name].columns))

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Library:
        """Return a copy of this library with the given tables replaced."""
        return Library(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    def keys(self, name: str) -> DataFrame:
        """Select a table's primary key column."""
        return self.table(name).select(STORED_TABLES[name].key)

    def create_views(self) -> None:
        """Register each of the six tables as a temporary view with the same name."""
        for name in STORED_TABLES:
            self.table(name).createOrReplaceTempView(name)

    @property
    def branch(self) -> DataFrame:
        return self.table(BRANCH.name)

    @property
    def employees(self) -> DataFrame:
        return self.table(EMPLOYEES.name)

    @property
    def members(self) -> DataFrame:
        return self.table(MEMBERS.name)

    @property
    def books(self) -> DataFrame:
        return self.table(BOOKS.name)

    @property
    def loans(self) -> DataFrame:
        return self.table(LOANS.name)

    @property
    def returns(self) -> DataFrame:
        return self.table(RETURNS.name)


def open_working_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Warehouse:
    """Open the warehouse at `out_dir` as a writable copy of the library.

    On first use, missing stored tables are initialized from `data_dir`. They are linked, not
    copied, so the files in `data_dir` must remain in place; no job writes to them. Tables dropped
    later are not linked again.
    """
    warehouse = Warehouse(spark, out_dir)
    if INITIALIZED_MARKER in warehouse.marks:
        return warehouse
    missing_tables = [name for name in STORED_TABLES if name not in warehouse]
    source_dir = Folder(spark, data_dir)
    if source_dir.holds(VERSIONS_DIR):
        source_warehouse = Warehouse(spark, data_dir)
        table_paths = {
            name: source_warehouse.folders(name)
            for name in missing_tables
            if name in source_warehouse
        }
    else:
        table_paths = {
            name: [_table_path(source_dir.path, name)] for name in missing_tables
        }
    tables = {
        name: (STORED_TABLES[name].schema, table_paths[name]) for name in table_paths
    }
    warehouse.link(tables, **{INITIALIZED_MARKER: warehouse.version + 1})
    return warehouse


def reset_library(warehouse: Warehouse) -> Changes:
    """Build the changes that recreate the six tables empty and clear the related job state."""
    return Changes(
        drop=tuple(STORED_TABLES),
        create={name: spec.schema for name, spec in STORED_TABLES.items()},
        marks=dict.fromkeys([INITIALIZED_MARKER, RESET_MARKER], warehouse.version + 1),
        restart=True,
    )


def commit_and_report(
    warehouse: Warehouse, changes: Changes, spec: TableSpec
) -> DataFrame:
    """Commit `changes` and return a stored table, including extra columns on the written rows.

    The extra columns are not part of the table's schema, so later jobs do not see them.
    """
    existing_dfs = [warehouse.read(spec.name)] if spec.name in changes.append else []
    schema = {**changes.replace, **changes.append}[spec.name].schema
    warehouse.commit(changes)
    written_df = warehouse.spark.read.schema(schema).parquet(
        warehouse.folders(spec.name)[-1]
    )
    return union_all([*existing_dfs, written_df])


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
