"""Load CSV lines into typed tables, tracking the outcome of every line.

The input is a feed of numbered lines, such as the output of `csv_files.read_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.records import parse_record
from lendwright.operators.constraints import (
    LOADED,
    loaded_rows,
    rejected_rows,
    validate_inserts,
    value_violation,
)
from lendwright.operators.joins import union_all
from lendwright.operators.mutations import rows_to_insert
from lendwright.schema import BOOKS, IMPORT_LINES, RETURNS, STORED_TABLES, TableSpec
from lendwright.session import run_in_parallel, materialize
from lendwright.sources.csv_files import get_import_columns, read_lines, spool_lines
from lendwright.sources.library import (
    Library,
    reset_library,
    read_table,
    open_working_copy,
)
from lendwright.sources.warehouse import Changes, Warehouse

IMPORT_OUTCOMES = "import_outcomes"
REJECTED_LINES = "refused_lines"


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the table's non-header lines into string columns and add a `well_formed` flag."""
    columns = get_import_columns(spec)
    data_lines = lines.filter(
        (F.col("table_name") == spec.name) & (F.col("line_no") > 1)
    )
    # Exploding keeps Spark from inlining the parse into every field and filter that uses it.
    record = F.explode(F.array(parse_record(F.col("line"), len(columns))))
    fields = (F.get("record", index).alias(name) for index, name in enumerate(columns))
    return data_lines.withColumn("record", record).select(
        *IMPORT_LINES.columns, *fields, F.isnotnull("record").alias("well_formed")
    )


def import_table(lines: DataFrame, spec: TableSpec) -> Changes:
    """Parse one table's lines into typed rows, without checking length or key constraints.

    Lines that are malformed or have an invalid amount or date ('bad_value') are quarantined.
    """
    non_string_fields = [field for field in spec.fields if field.max_length is None]
    outcome = F.when(~F.col("well_formed"), "malformed")
    for field in non_string_fields:
        outcome = outcome.when(
            value_violation(field, F.col(field.name)).isNotNull(), "bad_value"
        )
    parsed = materialize(
        parse_lines(lines, spec).withColumn("outcome", outcome.otherwise(LOADED))
    )
    rejected = rejected_rows(parsed).select(*IMPORT_LINES.columns, "outcome")
    return Changes(
        replace={
            staging_table_name(spec): loaded_rows(parsed, spec, "line_id"),
            f"{REJECTED_LINES}_{spec.name}": rejected,
        }
    )


def staging_table_name(spec: TableSpec) -> str:
    """Return the name of the staging table for imported rows not yet added to the library."""
    return f"imported_{spec.name}"


def import_library(lines: DataFrame) -> Changes:
    """Run a full load of all six tables, enforcing types, lengths, primary keys and foreign keys.

    Parent tables are loaded first, so rows that reference a rejected row are also rejected.
    Each line's outcome is either 'malformed' or assigned by `constraints.validate_inserts`.
    """
    validated: dict[str, DataFrame] = {}

    def get_loaded_keys(name: str) -> DataFrame:
        return (
            validated[name]
            .filter(F.col("outcome") == LOADED)
            .select(STORED_TABLES[name].key)
        )

    def validate_table(spec: TableSpec) -> DataFrame:
        # A malformed line has only null fields, so it cannot make another line a duplicate.
        df = validate_inserts(
            parse_lines(lines, spec), spec, "line_id", get_loaded_keys
        )
        outcome = F.when(F.col("well_formed"), F.col("outcome")).otherwise("malformed")
        return df.withColumns({"outcome": outcome, "row_key": F.col(spec.columns[0])})

    while pending := [
        spec for name, spec in STORED_TABLES.items() if name not in validated
    ]:
        ready = [
            spec
            for spec in pending
            if all(key.parent in validated for key in spec.declared_keys)
        ]
        results = run_in_parallel(lines.sparkSession, validate_table, ready)
        validated.update(zip((spec.name for spec in ready), results))

    outcomes = union_all(
        df.select(*IMPORT_LINES.columns, "row_key", "outcome")
        for df in validated.values()
    )
    return Changes(
        replace={
            **{
                name: loaded_rows(validated[name], spec)
                for name, spec in STORED_TABLES.items()
            },
            IMPORT_OUTCOMES: outcomes.select(
                "line_id", "table_name", "row_key", "outcome"
            ),
            REJECTED_LINES: rejected_rows(outcomes).drop("row_key"),
        }
    )


def adopt_imported_books(library: Library, lines: DataFrame) -> Changes:
    """Insert valid books from another library's files that are not already in the catalogue."""
    parsed = parse_lines(lines, BOOKS).filter("well_formed")
    validated = validate_inserts(
        parsed, BOOKS, "line_id", library.keys, library.keys(BOOKS.name)
    )
    new_books = rows_to_insert(library, BOOKS, loaded_rows(validated, BOOKS))
    return Changes(append={BOOKS.name: new_books})


def run_import_library_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Load all library tables from CSV lines into a warehouse, and return each line's outcome.

    With `from_files`, read the `<table>*` files or folders in `data_dir` instead of a line feed.
    """
    if from_files:
        lines = read_lines(spark, data_dir)
    else:
        lines = read_table(spark, data_dir, IMPORT_LINES)
    warehouse = Warehouse(spark, out_dir)
    warehouse.commit(reset_library(warehouse) | import_library(lines))
    return warehouse.read(IMPORT_OUTCOMES)


def run_import_books_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import catalogue CSV lines as typed rows."""
    return _stage_and_import(spark, data_dir, out_dir, BOOKS).select(
        "line_id", *BOOKS.columns
    )


def run_import_returns_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import five-column CSV lines into the six-column returns schema."""
    return _stage_and_import(spark, data_dir, out_dir, RETURNS).select(RETURNS.columns)


def run_adopt_imported_books(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add another library's books to the catalogue, and return the updated catalogue."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    lines = read_table(spark, data_dir, IMPORT_LINES)
    warehouse.commit(adopt_imported_books(Library.of(warehouse), lines))
    return warehouse.read(BOOKS.name)


def _stage_and_import(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: TableSpec
) -> DataFrame:
    warehouse = Warehouse(spark, out_dir)
    raw_lines = read_table(spark, data_dir, IMPORT_LINES).filter(
        F.col("table_name") == spec.name
    )
    staged_lines = spool_lines(raw_lines, warehouse.new_folder(f"received_{spec.name}"))
    warehouse.commit(import_table(staged_lines, spec))
    return warehouse.read(staging_table_name(spec))
