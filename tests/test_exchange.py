"""Tests for CSV import and export. The corrupt lines are synthetic test data."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lendwright import Library
from lendwright.exchange import exports, imports
from lendwright.operators.constraints import (
    check_column_types,
    check_foreign_key,
    check_primary_key,
)
from lendwright.schema import BRANCH, RETURNS, STORED_TABLES
from lendwright.sources.csv_files import read_csv, read_lines, write_csv
from tests.support import assert_rows, collect_row_counts, collect_rows

RETURNS_HEADER = (
    '"return_id","issued_id","return_book_name","return_date","return_book_isbn"\r\n'
)


def read_part_files(directory: str) -> list[str]:
    return [
        path.read_bytes().decode()
        for path in Path(urlparse(directory).path).glob("part-*")
    ]


def test_read_csv_preserves_text_and_adds_missing_column(spark, tmp_path):
    path = tmp_path / "returns.csv"
    path.write_bytes(
        f'{RETURNS_HEADER}"+007",NULL," a, ""b"" \\","2024-02-29",""\r\n'.encode()
    )
    expected = [("+007", None, ' a, "b" \\', "2024-02-29", None, None)]
    assert_rows(read_csv(spark, str(path), RETURNS), expected)


@pytest.mark.parametrize(
    "content",
    [
        RETURNS_HEADER + "R1,L1,NULL,2025-02-29,NULL",
        RETURNS_HEADER + "R1,L1",
        "a,b,c,d,e\n,,,,",
    ],
)
def test_read_csv_fails_on_malformed_file(spark, tmp_path, content):
    path = tmp_path / "returns.csv"
    path.write_bytes(content.encode())
    with pytest.raises(Exception, match="returns.csv"):
        read_csv(spark, str(path), RETURNS).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    names = ["books_1", "books_2", "members"]
    for name in names:
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{n}\n" for n in range(1, 401))
        )
    lines = read_lines(spark, str(tmp_path))
    expected = [(n, f"{name}{n}") for name in names for n in range(1, 401)]
    assert collect_rows(lines.orderBy("line_id"), "line_no", "line") == expected
    assert lines.select("line_id").distinct().count() == len(expected)


def test_file_import_cascades_rejections_to_child_rows(spark, tmp_path, out_dir, saved):
    files = {
        "branch": ['B1,E9,"1 Elm St",+01', 'B2,E1,"cut off'],
        "employees": ["E1,Kim,Head,10,B1", "E2,Lou,Clerk,5,B2", "E1,Kim,Head,10,B1"],
        "members": ["C1,Ann,,2024-02-30", "C1,Ann,,2024-02-29", "NULL,Bo,,"],
        "books": ["K1,007,,6.005,yes,,"],
        "issued_status": ["L1,C1,,,K1,E2", "L1,C1,,,K1,E1"],
        "return_status": ["R1,L9,,,", "R1,L9,,,"],
    }
    for table, lines in files.items():
        (tmp_path / f"{table}.csv").write_bytes(
            "\r\n".join(["header", *lines]).encode()
        )
    imports.run_import_library_csv(spark, str(tmp_path), out_dir, from_files=True)
    rejected = [
        ("branch", 3, "malformed"),
        ("employees", 3, "missing_parent"),
        ("employees", 4, "duplicate_key"),
        ("members", 2, "bad_value"),
        ("members", 4, "null_key"),
        ("issued_status", 2, "missing_parent"),
    ]
    assert_rows(
        saved(imports.REJECTED_LINES), rejected, "table_name", "line_no", "outcome"
    )
    assert_rows(saved("books"), [("K1", "007", None, "6.01", "yes", None, None)])
    assert_rows(saved("return_status"), [("R1", "L9", None, None, None, None)] * 2)


def test_repeated_import_satisfies_all_constraints(spark, awkward_dir, out_dir):
    for _ in range(2):
        outcomes = imports.run_import_library_csv(spark, awkward_dir, out_dir)
    loaded_counts = dict(
        outcomes.filter("outcome = 'loaded'").groupBy("table_name").count().collect()
    )
    library = Library.open(spark, out_dir)
    for name, spec in STORED_TABLES.items():
        table = library.table(name)
        assert (table.schema, table.count()) == (spec.schema, loaded_counts[name])
        assert check_column_types(table, spec).isEmpty()
        assert spec.key is None or check_primary_key(table, spec.key).isEmpty()
        for key in spec.declared_keys:
            assert check_foreign_key(
                table, key.column, library.keys(key.parent)
            ).isEmpty()


def test_imported_and_quarantined_counts_sum_to_input_count(
    spark, awkward_dir, out_dir, saved
):
    imported_df = imports.run_import_returns_csv(spark, awkward_dir, out_dir)
    lines = spark.read.parquet(f"{awkward_dir}/import_lines.parquet")
    input_counts = collect_row_counts(
        lines.filter("table_name = 'return_status' AND line_no > 1")
    )
    rejected_counts = collect_row_counts(
        saved("refused_lines_return_status").drop("outcome")
    )
    assert rejected_counts and rejected_counts < input_counts
    assert imported_df.count() + rejected_counts.total() == input_counts.total()


def test_export_overwrites_previous_output_and_round_trips(
    spark, small_dir, awkward_dir, out_dir
):
    exports.run_export_library_csv(spark, small_dir, out_dir)
    records = exports.run_export_library_csv(spark, awkward_dir, out_dir)
    columns = {name: spec.columns for name, spec in STORED_TABLES.items()}
    columns |= {
        "return_status": RETURNS.columns[:5],
        "return_status_full": RETURNS.columns,
    }
    written_counts = Counter()
    for directory, names in columns.items():
        for content in read_part_files(f"{out_dir}/csv_export/{directory}"):
            header, *lines, trailing = content.split("\r\n")
            assert (header.replace('"', "").split(","), trailing) == (names, "")
            written_counts.update((directory, line) for line in lines)
    assert written_counts == collect_row_counts(records)
    assert all("/csv_export/" in file for file in records.inputFiles())
    for name in STORED_TABLES:
        original = (
            Library.open(spark, awkward_dir)
            .table(name)
            .replace({"": None, "NULL": None})
        )
        assert collect_row_counts(
            exports.read_exported_library(spark, out_dir).table(name)
        ) == collect_row_counts(original)


def test_multiline_and_header_like_records_round_trip(spark, data_dir_of):
    rows = [tuple(BRANCH.columns), ("B1", 'a\r\n"\r\n\r\nb', "\n"), ("B2",)]
    lines = [
        '"branch_id","manager_id","branch_address","contact_no"',
        '"B1","a\r\n""\r\n\r\nb","\n",NULL',
        '"B2",NULL,NULL,NULL',
    ]
    records = exports.run_export_library_csv(spark, data_dir_of(branch=rows))
    assert_rows(records, [("branch", line) for line in lines])


@pytest.mark.parametrize(("lowest", "records"), [(0, 40), (25, 15), (40, 0)])
def test_every_part_file_has_one_header(spark, tmp_path, lowest, records):
    df = spark.range(40, numPartitions=4).filter(F.col("id") >= lowest)
    directory = str(tmp_path / "branch")
    write_csv(
        df.select(*(F.col("id").alias(name) for name in BRANCH.columns)), directory
    )
    contents = read_part_files(directory)
    assert contents and all(content.rfind('"branch_id"') == 0 for content in contents)
    assert read_csv(spark, directory, BRANCH).count() == records
