"""Synthetic test text and reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import SPARK_TYPES, assert_rows

DOCS_SCHEMA = "doc_id long, text string"
TABLES = ("documents", "embeddings", "pages", "benchmark", "labels", "conversations")

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows` with at most two partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(2)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def random_words(
    rng: random.Random, count: int, vocab_size: int = 1_000_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(rng: random.Random, count: int, vocab_size: int = 1_000_000) -> str:
    return " ".join(random_words(rng, count, vocab_size))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result_df.dtypes == list(zip(relation.columns, expected_types))
        assert_rows(result_df, relation.fetchall())
