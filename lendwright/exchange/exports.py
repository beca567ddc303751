"""Export the six tables as CSV files for backup or data exchange."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.operators.joins import union_all
from lendwright.schema import RETURNS, STORED_TABLES
from lendwright.session import run_in_parallel, make_scratch_path
from lendwright.sources.csv_files import (
    FULL_RETURNS,
    get_import_columns,
    read_csv,
    read_records,
    write_csv,
)
from lendwright.sources.files import Folder
from lendwright.sources.library import Library

CSV_EXPORT = "csv_export"
OTHER_EXPORTS = "_other_exports"

# Maps each export folder to its source table and columns.
EXPORT_TABLES = {
    name: (name, get_import_columns(spec)) for name, spec in STORED_TABLES.items()
} | {FULL_RETURNS: (RETURNS.name, RETURNS.columns)}


def export_library(spark: SparkSession, library: Library, out_dir: str) -> str:
    """Write one folder of CSV files per table under `<out_dir>/csv_export`, and return that path.

    The export is staged and moved into place only after all files are written. The previous export
    and any incomplete exports remain under `_other_exports` until they are expired.
    """
    root = Folder(spark, out_dir)
    staging_dir = f"{OTHER_EXPORTS}/{uuid.uuid4().hex}"

    def export_table(folder: str) -> None:
        table, columns = EXPORT_TABLES[folder]
        write_csv(
            library.table(table).select(columns), f"{root.path}/{staging_dir}/{folder}"
        )

    run_in_parallel(spark, export_table, EXPORT_TABLES)
    if root.holds(CSV_EXPORT):
        root.move(CSV_EXPORT, f"{staging_dir}-replaced")
    root.move(staging_dir, CSV_EXPORT)
    return f"{root.path}/{CSV_EXPORT}"


def read_exported_library(spark: SparkSession, out_dir: str) -> Library:
    """Read the library exported under `out_dir`. Empty strings and the NULL token become null."""

    def read_exported_table(name: str) -> DataFrame:
        spec = STORED_TABLES[name]
        folder = FULL_RETURNS if name == RETURNS.name else name
        return read_csv(spark, f"{out_dir}/{CSV_EXPORT}/{folder}", spec, spec.columns)

    return Library(read_exported_table)


def run_export_library_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the six tables as CSV files, and return the exported records."""
    library = Library.open(spark, data_dir)
    path = export_library(spark, library, out_dir or make_scratch_path(spark, "export"))

    def read_exported_records(folder: str) -> DataFrame:
        records = read_records(spark, f"{path}/{folder}", EXPORT_TABLES[folder][1])
        return records.select(F.lit(folder).alias("table_name"), "line")

    return union_all(run_in_parallel(spark, read_exported_records, EXPORT_TABLES))
