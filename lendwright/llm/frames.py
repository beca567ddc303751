"""DataFrame helpers for applying batch functions and avoiding temporary column name collisions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendwright.llm.arrays import balanced_slices
from lendwright.session import ship_package

# Texts are processed in slices that fit in the CPU cache. Each row also adds a fixed overhead, so
# that slices of empty strings are bounded too.
SLICE_BYTES = 1 << 18
ROW_BYTES = 64


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in slices of whole texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts, SLICE_BYTES)]
        )

    ship_package(SparkSession.active())
    return F.arrow_udf(apply, result_type)(text.cast("string"))


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of about `target_bytes` each. An oversized text is never split."""
    return balanced_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, target_bytes
    )


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def iter_row_chunks(df: DataFrame, target_chars: int) -> Iterator[list[Row]]:
    """Yield rows in chunks of about `target_chars` characters. Always yields at least one chunk.

    Used to broadcast a table of unknown size, at the cost of one pass over the data per chunk.
    """
    chunk, size = [], 0
    for row in df.hint("rebalance").toLocalIterator():
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += ROW_BYTES + sum(len(value) for value in row if isinstance(value, str))
    yield chunk
