"""Incremental table reads that track which source files a job has already processed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.sources.library import read_table_by_name
from lendwright.sources.warehouse import Changes, Warehouse

SOURCE_FILE_COLUMN = "source_file"


@dataclass(frozen=True)
class Increment:
    """A table's unprocessed rows. Committing `receipt` marks all its current files as processed.

    `was_rewritten` means that a processed file was modified or deleted. New rows cannot be
    identified in that case, so `rows` holds the full table, as it does on the `first` run.
    """

    rows: DataFrame
    first: bool
    was_rewritten: bool
    has_news: bool
    receipt: Changes


def read_increment(
    warehouse: Warehouse, data_dir: str, table: str, job: str
) -> Increment:
    """Read the rows of `table` in `data_dir` that are new to `job`, skipping processed files.

    Files are identified by path, size and modification time. The file list is collected to the
    driver, which takes no more memory than Spark needs to plan a scan of those files.
    """
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    path, size, modified_at = (F.col("_metadata")[name] for name in metadata_fields)
    file_id = F.concat_ws(" ", path, size, F.unix_millis(modified_at))
    df = read_table_by_name(
        warehouse.spark, data_dir, table, **{SOURCE_FILE_COLUMN: file_id}
    )
    tracking_table = f"{job}_{table}_files"
    files_df = df.select(SOURCE_FILE_COLUMN).distinct()
    changes = Changes(
        replace={tracking_table: files_df},
        marks={tracking_table: warehouse.version + 1},
    )
    if tracking_table not in warehouse:
        return Increment(df.drop(SOURCE_FILE_COLUMN), True, False, True, changes)
    current_files = {row[SOURCE_FILE_COLUMN] for row in files_df.collect()}
    processed_files = {
        row[SOURCE_FILE_COLUMN] for row in warehouse.read(tracking_table).collect()
    }
    if processed_files <= current_files:
        df = df.filter(F.col(SOURCE_FILE_COLUMN).isin(current_files - processed_files))
    return Increment(
        df.drop(SOURCE_FILE_COLUMN),
        False,
        not processed_files <= current_files,
        processed_files != current_files,
        changes,
    )
