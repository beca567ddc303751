"""Readers and writers for the CSV exchange format."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwright.functions.records import (
    LINE_END,
    READER_OPTIONS,
    format_record,
    format_header,
)
from lendwright.operators.constraints import conform_to_schema
from lendwright.operators.joins import join_skewed, union_all
from lendwright.schema import IMPORT_LINES, STORED_TABLES, TableSpec
from lendwright.session import materialize
from lendwright.sources.files import Folder

# Files from other libraries predate this column of the returns table.
IMPORT_EXCLUDED_COLUMNS = ("book_quality",)

# Exports therefore write a second copy of the returns, with all columns, to this directory.
FULL_RETURNS = "return_status_full"


def get_import_columns(spec: TableSpec) -> list[str]:
    """Return the columns expected in another library's file for this table, in order."""
    return [name for name in spec.columns if name not in IMPORT_EXCLUDED_COLUMNS]


def read_csv(
    spark: SparkSession, path: str, spec: TableSpec, columns: list[str] | None = None
) -> DataFrame:
    """Read trusted CSV files with the table's schema, failing on a bad header or malformed line.

    The files contain `columns` (default: the import columns); the table's other columns are null.
    """
    schema = StructType(
        [spec.schema[name] for name in columns or get_import_columns(spec)]
    )
    reader = spark.read.schema(schema).options(**READER_OPTIONS)
    return conform_to_schema(
        reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST"), spec
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, one file per partition, each with a header and CRLF endings.

    Spark's CSV writer cannot quote every value while leaving NULL unquoted, so records are written
    as text, with the header prepended to the first record of each partition.
    """
    records = df.select(format_record(df.columns).alias("record"))
    # Spark writes a file for the first partition even if empty; a placeholder gives it a header.
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).alias("record")
    )
    partition_start = F.shiftleft(F.spark_partition_id().cast("long"), 33)
    header = F.when(
        F.monotonically_increasing_id() == partition_start, format_header(df.columns)
    )
    lines = placeholder.union(records).select(F.concat_ws(LINE_END, header, "record"))
    lines.write.option("maxRecordsPerFile", 0).text(path, lineSep=LINE_END)


def read_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read each data record written by `write_csv` as raw text in a `line` column.

    Usually each non-header line is one record. Only files with a quoted line break, or a record
    identical to the header, are sorted to reconstruct their records.
    """
    lines = spark.read.text(path, lineSep=LINE_END).select(
        F.col("value").alias("line"),
        "_metadata.file_name",
        "_metadata.file_block_start",
    )
    is_header = F.col("line") == format_header(columns)
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    ambiguous_counts = (
        lines.filter(is_header | (quote_count % 2 == 1)).groupBy("file_name").count()
    )
    ambiguous_files = [
        row.file_name for row in ambiguous_counts.filter(F.col("count") > 1).collect()
    ]
    simple_records = lines.filter(
        ~F.col("file_name").isin(ambiguous_files) & ~is_header
    ).select("line")
    if not ambiguous_files:
        return simple_records
    file_window = Window.partitionBy("file_name").orderBy("place")
    starts_record = (F.sum(quote_count).over(file_window) - quote_count) % 2 == 0
    record_lines = F.sort_array(F.collect_list(F.struct("place", "line")))["line"]
    reassembled_records = (
        lines.filter(F.col("file_name").isin(ambiguous_files))
        .withColumn(
            "place", F.struct("file_block_start", F.monotonically_increasing_id())
        )
        .withColumn("starts_record", starts_record)
        .withColumn("record", F.count_if("starts_record").over(file_window))
        .filter(F.col("record") > 1)
        .groupBy("file_name", "record")
        .agg(F.array_join(record_lines, LINE_END).alias("line"))
    )
    return simple_records.union(reassembled_records.select("line"))


def read_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read untrusted files or directories `<csv_dir>/<table>*` as a feed of numbered lines.

    Large files are read in parallel splits. Line numbers and ids come from running totals of the
    splits' line counts, so they follow table name, file name and position without sorting lines.
    """
    paths_by_table = defaultdict(list)
    for name, table in product(Folder(spark, csv_dir).names(), STORED_TABLES):
        if name.startswith(table) and name != FULL_RETURNS:
            paths_by_table[table].append(f"{csv_dir}/{name}")
    if not paths_by_table:
        raise FileNotFoundError(f"nothing in {csv_dir} is named after a stored table")

    split_keys = ["table_name", "file_name", "offset"]
    lines = materialize(
        union_all(
            spark.read.text(paths, lineSep="\n").select(
                F.lit(table).alias("table_name"),
                F.col("_metadata.file_path").alias("file_name"),
                F.col("_metadata.file_block_start").alias("offset"),
                F.monotonically_increasing_id().alias("row"),
                F.col("value").alias("line"),
            )
            for table, paths in paths_by_table.items()
        )
    )
    file_window = Window.partitionBy("table_name", "file_name").orderBy("offset")
    table_window = Window.partitionBy("table_name").orderBy("file_name", "offset")
    split_stats = (
        lines.groupBy(*split_keys)
        .agg(F.max("row").alias("last_row"), F.count("*").alias("lines"))
        .withColumn("last_line_no", F.sum("lines").over(file_window))
        .withColumn("last_in_table", F.sum("lines").over(table_window))
    )
    rows_from_end = F.col("last_row") - F.col("row")
    table_no = F.array_position(F.lit(sorted(paths_by_table)), F.col("table_name"))
    numbered_lines = join_skewed(lines, split_stats, split_keys).withColumns(
        {
            "line_id": F.shiftleft(table_no, 48)
            + F.col("last_in_table")
            - rows_from_end,
            "line_no": (F.col("last_line_no") - rows_from_end).cast("int"),
        }
    )
    return numbered_lines.select(IMPORT_LINES.columns)


def spool_lines(lines: DataFrame, path: str) -> DataFrame:
    """Stage a feed of lines as CSV files in a new directory and read them back.

    Each line is stored verbatim, prefixed with four source metadata fields. This lets any number
    of tasks write and read the lines of one source file.
    """
    metadata_fields = IMPORT_LINES.fields[:-1]
    encoded_metadata = (
        F.url_encode(F.col(field.name).cast("string")) for field in metadata_fields
    )
    lines.select(F.concat_ws(",", *encoded_metadata, "line")).write.text(
        path, lineSep="\n"
    )

    staged_df = lines.sparkSession.read.text(path, lineSep="\n")
    parts = F.col("parts")
    return staged_df.select(
        F.split("value", ",", len(metadata_fields) + 1).alias("parts")
    ).select(
        *(
            F.url_decode(parts[index]).cast(field.data_type).alias(field.name)
            for index, field in enumerate(metadata_fields)
        ),
        parts[len(metadata_fields)].alias("line"),
    )
