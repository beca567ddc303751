"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import importlib
import inspect
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lendwright import schema
from lendwright.jobs import JOB_PREFIX
from lendwright.policy import CLOSING_DATE

SPECS = schema.TABLES

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Dates, timestamps and decimals may be given as strings. Short rows are padded with nulls.
    """
    arrow_schema = to_arrow_schema(SPECS[name].schema)
    rows = [(*row, *[None] * (len(arrow_schema) - len(row))) for row in rows]
    columns = [
        pa.array([row[index] for row in rows]).cast(field.type)
        for index, field in enumerate(arrow_schema)
    ]
    return pa.Table.from_arrays(columns, schema=arrow_schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are empty."""
    assert set(tables) <= set(SPECS)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SPECS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SPECS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL from its package's `sql` module, or None if undefined."""
    module_name = f"{job.__module__.rpartition('.')[0]}.sql"
    constant_name = f"{job.__name__.removeprefix(JOB_PREFIX).upper()}_SQL"
    return getattr(importlib.import_module(module_name), constant_name, None)


def pin_as_of_date(job: Callable) -> Callable:
    """Bind `as_of` to the reference SQL's date if the job would otherwise default to today."""
    as_of_param = inspect.signature(job).parameters.get("as_of")
    return (
        partial(job, as_of=CLOSING_DATE)
        if as_of_param and as_of_param.default is None
        else job
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in result order, converting dates, timestamps and decimals to strings."""
    selected_df = df.select(*columns) if columns else df
    return [normalize_value(row) for row in selected_df.collect()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def normalize_value(value: object) -> object:
    if isinstance(value, tuple | list):
        return tuple(normalize_value(item) for item in value)
    if isinstance(value, float):
        return round(value, 9)
    return value if value is None or isinstance(value, int | str) else str(value)


def assert_rows(df: DataFrame, expected: Iterable[tuple], *columns: str) -> None:
    """Assert that `df` contains exactly the expected rows, in any order."""
    actual_counts = collect_row_counts(df, *columns)
    expected_counts = Counter(normalize_value(row) for row in expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that `df` matches the query's columns, types and rows, and row order if `ordered`."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types)), (df.dtypes, types)
        expected = relation.fetchall()
    if ordered:
        assert collect_rows(df) == [normalize_value(row) for row in expected]
    else:
        assert_rows(df, expected)
