"""Streaming ingestion of unvalidated data: CSV lines, offline loans, returns and address changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendwright.exchange.imports import parse_lines
from lendwright.functions.records import is_valid_record
from lendwright.maintenance.loans import validate_offline_loans
from lendwright.maintenance.members import (
    latest_address_changes,
    refused_address_changes,
)
from lendwright.operators.constraints import loaded_rows, rejected_rows
from lendwright.schema import (
    ADDRESS_CHANGES,
    IMPORT_LINES,
    LOAN_INTAKE,
    LOANS,
    RETURNS,
    STORED_TABLES,
)
from lendwright.sources.csv_files import get_import_columns
from lendwright.sources.library import Library, open_working_copy
from lendwright.sources.warehouse import Changes, Warehouse
from lendwright.streaming.sinks import KeyedTable, commit_each_batch
from lendwright.streaming.sources import DEFAULT_DELIVERIES, backfill

MALFORMED_LINES = "malformed_lines"
QUARANTINED_LOANS = "quarantined_loans"
QUARANTINED_ADDRESSES = "quarantined_address_changes"
INTAKE_OUTCOMES = "loan_intake_outcomes"
DISTINCT_RETURNS = "distinct_returns"
FILE_RECEIPTS = KeyedTable("file_receipts", ("table_name", "file_name"))
CURRENT_ADDRESSES = KeyedTable(
    "current_addresses", ("member_id",), ("changed_at", "change_id")
)


def keep_csv_staging(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Parse well-formed lines, append them to `staged_<table>`, and quarantine malformed lines.

    Each file has one receipt row with its line counts, accumulated across batches.
    """
    table_name = F.col("table_name")
    is_data_line = F.col("line_no") > 1
    is_well_formed = F.coalesce(
        *(
            F.when(
                table_name == name,
                is_valid_record(F.col("line"), len(get_import_columns(spec))),
            )
            for name, spec in STORED_TABLES.items()
        )
    )
    is_accepted = is_data_line & F.col("fits_table")
    is_malformed = is_data_line & ~F.col("fits_table")
    count_conditions = {
        "data_lines": is_data_line,
        "accepted_lines": is_accepted,
        "malformed_lines": is_malformed,
    }

    def build_changes(batch: DataFrame) -> Changes:
        receipts = batch.groupBy(*FILE_RECEIPTS.key).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        if FILE_RECEIPTS.name in warehouse:
            existing_receipts = FILE_RECEIPTS.read(
                warehouse, among=batch.select(*FILE_RECEIPTS.key)
            )
            receipts = (
                receipts.unionByName(existing_receipts)
                .groupBy(*FILE_RECEIPTS.key)
                .agg(*(F.sum(name).alias(name) for name in count_conditions))
            )
        appends = {
            MALFORMED_LINES: batch.filter(is_malformed).select(IMPORT_LINES.columns)
        }
        for (name,) in batch.select("table_name").distinct().collect():
            spec = STORED_TABLES[name]
            parsed = parse_lines(batch.filter(is_accepted), spec)
            appends[f"staged_{name}"] = parsed.select(
                "line_id", *get_import_columns(spec)
            )
        return Changes(append=appends) | FILE_RECEIPTS.upsert(warehouse, receipts)

    validated_lines = lines.filter(table_name.isin(list(STORED_TABLES))).withColumn(
        "fits_table", is_well_formed
    )
    return commit_each_batch(validated_lines, warehouse, "csv_staging", build_changes)


def keep_loan_intake(warehouse: Warehouse, intake: DataFrame) -> DataStreamWriter:
    """Append valid offline loans (paper slips) to the loans table and quarantine invalid ones.

    Batches must arrive in `intake_id` order. Each is validated against the loans table as updated
    by earlier batches, so duplicates are detected however late they arrive.
    """

    def build_changes(batch: DataFrame) -> Changes:
        validated_loans = validate_offline_loans(Library.of(warehouse), batch)
        return Changes(
            append={
                LOANS.name: loaded_rows(validated_loans, LOANS),
                QUARANTINED_LOANS: rejected_rows(validated_loans),
                INTAKE_OUTCOMES: validated_loans.select(
                    "intake_id", "issued_id", "outcome"
                ),
            }
        )

    return commit_each_batch(intake, warehouse, "loan_intake", build_changes)


def keep_distinct_returns(warehouse: Warehouse, returns: DataFrame) -> DataStreamWriter:
    """Deduplicate returns, appending each distinct row once however late its duplicates arrive.

    `dropDuplicates` would shuffle all copies of a row to one task, whereas an aggregation combines
    them map-side. A row is new if the first and last batches containing it are the same.
    """
    new_returns = (
        returns.withColumn("batch_time", F.current_timestamp())
        .groupBy(*RETURNS.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return commit_each_batch(
        new_returns,
        warehouse,
        DISTINCT_RETURNS,
        lambda batch: Changes(append={DISTINCT_RETURNS: batch}),
    )


def keep_current_addresses(
    warehouse: Warehouse, changes: DataFrame, library: Library
) -> DataStreamWriter:
    """Upsert each member's latest valid address change and quarantine invalid ones.

    Stored rows are ranked by event time, so a late-arriving change cannot overwrite a newer one.
    """

    def build_changes(batch: DataFrame) -> Changes:
        latest = latest_address_changes(batch).join(
            library.members, "member_id", "left_semi"
        )
        addresses = latest.select(
            "member_id",
            F.col("new_address").alias("member_address"),
            "changed_at",
            "change_id",
        )
        quarantined = {QUARANTINED_ADDRESSES: refused_address_changes(library, batch)}
        return CURRENT_ADDRESSES.upsert(warehouse, addresses) | Changes(
            append=quarantined
        )

    return commit_each_batch(changes, warehouse, CURRENT_ADDRESSES.name, build_changes)


def run_stream_csv_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream CSV lines into staging tables and return the line counts per file."""
    warehouse = Warehouse(spark, out_dir)
    backfilled = backfill(
        warehouse, data_dir, [IMPORT_LINES], keep_csv_staging, deliveries
    )
    return FILE_RECEIPTS.read(backfilled)


def run_stream_loan_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream offline loans into the loans table and return each record's validation outcome."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    backfilled = backfill(
        warehouse, data_dir, [LOAN_INTAKE], keep_loan_intake, deliveries
    )
    return backfilled.read(INTAKE_OUTCOMES)


def run_stream_distinct_returns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream book returns into a deduplicated table and return its rows."""
    warehouse = Warehouse(spark, out_dir)
    backfilled = backfill(
        warehouse, data_dir, [RETURNS], keep_distinct_returns, deliveries
    )
    return backfilled.read(DISTINCT_RETURNS)


def run_stream_address_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream address changes and return the latest valid change for each member."""
    warehouse = Warehouse(spark, out_dir)
    library = Library.open(spark, data_dir)
    backfilled = backfill(
        warehouse,
        data_dir,
        [ADDRESS_CHANGES],
        keep_current_addresses,
        deliveries,
        library=library,
    )
    return CURRENT_ADDRESSES.read(backfilled)
