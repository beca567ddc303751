"""Type, length, primary key and foreign key validation for whole tables and feeds.

Parquet enforces none of these constraints. The `check_*` functions list violations, and
`validate_inserts` determines which feed rows can be inserted into a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from lendwright.functions.dates import parse_date
from lendwright.functions.money import is_number, parse_amount
from lendwright.functions.text import within_max_length
from lendwright.operators.joins import flag_known_keys, is_broadcastable, semi_join_feed
from lendwright.schema import Field, TableSpec
from lendwright.session import materialize

LOADED = "loaded"


class ConstraintError(ValueError):
    """Raised when a change would violate a type, length, primary key or foreign key constraint."""


def cast_to_field_type(field: Field, value: Column) -> Column:
    """Cast a value to the field's type. Invalid amounts and dates become null; text is kept."""
    text = value.cast("string")
    if isinstance(field.data_type, DecimalType):
        return parse_amount(text)
    if isinstance(field.data_type, DateType):
        return parse_date(text)
    return text


def value_violation(field: Field, value: Column) -> Column:
    """Return the violation code (too_long, bad_number, overflow or bad_date), or null if valid."""
    text = value.cast("string")
    if isinstance(field.data_type, DecimalType):
        violation = F.when(is_number(text), "overflow").otherwise("bad_number")
        return F.when(text.isNotNull() & parse_amount(text).isNull(), violation)
    if isinstance(field.data_type, DateType):
        return F.when(text.isNotNull() & parse_date(text).isNull(), "bad_date")
    if field.max_length is None:
        return F.lit(None).cast("string")
    return F.when(~within_max_length(text, field.max_length), "too_long")


def conform_to_schema(df: DataFrame, spec: TableSpec, *extra_cols: str) -> DataFrame:
    """Cast and order columns to match the schema, then `extra_cols`. Missing columns are null."""
    input_types = {column.name: column.dataType for column in df.schema}

    def conform_field(field: Field) -> Column | str:
        if field.name not in input_types:
            return F.lit(None).cast(field.data_type).alias(field.name)
        if input_types[field.name] != field.data_type:
            return cast_to_field_type(field, F.col(field.name)).alias(field.name)
        return field.name

    return df.select(*map(conform_field, spec.fields), *extra_cols)


def require_known_columns(df: DataFrame, spec: TableSpec, *allowed: str) -> None:
    """Raise on columns outside the schema and `allowed`, rather than silently dropping them."""
    if unknown := [
        name for name in df.columns if name not in (*spec.columns, *allowed)
    ]:
        raise ConstraintError(f"{spec.name} has no column {', '.join(unknown)}")


def check_column_types(df: DataFrame, spec: TableSpec, *extra_cols: str) -> DataFrame:
    """Return one row per invalid value: `extra_cols`, column_name, raw_value and problem."""
    violations = _violations_by_column(df, spec)
    violation_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("raw_value"),
            violation.alias("problem"),
        )
        for name, violation in violations.items()
    ]
    return (
        df.filter(F.coalesce(*violations.values()).isNotNull())
        .select(*extra_cols, F.inline(F.array(*violation_structs)))
        .filter(F.col("problem").isNotNull())
    )


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per duplicate `key` value and one for nulls: key_value, problem, row_count."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    is_null = F.col("key_value").isNull()
    violation = F.when(is_null, "null_key").otherwise("repeated_key")
    return counts.filter(is_null | (F.col("row_count") > 1)).select(
        "key_value", violation.alias("problem"), "row_count"
    )


def check_foreign_key(df: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return one row per non-null `column` value not in `parent_keys`: missing_value, row_count."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_value"))
        .agg(F.count("*").alias("row_count"))
    )
    parents = parent_keys.toDF("missing_value")
    if is_broadcastable(counts) and not is_broadcastable(parents):
        parents = semi_join_feed(parents, counts, "missing_value")
    # Sort-merge join: counts are already partitioned by key; the parent may be the largest table.
    return counts.join(parents.hint("merge"), "missing_value", "left_anti")


def flag_violations(
    feed: DataFrame, spec: TableSpec, get_keys: Callable[[str], DataFrame]
) -> DataFrame:
    """Add `outcome`: the first of bad_value, null_key and missing_parent that applies, else null.

    `get_keys` returns the keys of a parent table given its name.
    """
    violation = F.when(
        F.coalesce(*_violations_by_column(feed, spec).values()).isNotNull(), "bad_value"
    )
    if spec.key:
        violation = violation.when(F.col(spec.key).isNull(), "null_key")
    flagged = feed
    for foreign_key in spec.declared_keys:
        if foreign_key.column in feed.columns:
            flag_col = f"{foreign_key.column}_known"
            parent_keys = get_keys(foreign_key.parent)
            flagged = flag_known_keys(
                flagged, foreign_key.column, parent_keys, flag_col, like=feed
            )
            is_orphan = F.col(foreign_key.column).isNotNull() & ~F.col(flag_col)
            violation = violation.when(is_orphan, "missing_parent")
    return flagged.select(*feed.columns, violation.alias("outcome"))


def validate_inserts(
    feed: DataFrame,
    spec: TableSpec,
    order_col: str,
    get_keys: Callable[[str], DataFrame],
    stored_keys: DataFrame | None = None,
) -> DataFrame:
    """Add the `outcome` of inserting the rows one at a time, ordered by the unique `order_col`.

    A row with no violations (see `flag_violations`) is 'loaded' if it is the first valid row for
    its key and the key is not in `stored_keys`; otherwise it is a 'duplicate_key'. Deduplication
    uses an aggregation joined back on `order_col`, so a heavily duplicated key causes no skew.
    """
    checked = flag_violations(feed, spec, get_keys)
    if spec.key is None:
        return materialize(checked.fillna({"outcome": LOADED}))
    # Without foreign key lookups, recomputing the checks is cheaper than materializing them.
    checked = materialize(checked) if spec.declared_keys else checked
    valid_rows = checked.filter(F.col("outcome").isNull())
    inserts = valid_rows.groupBy(spec.key).agg(F.min(order_col).alias(order_col))
    if stored_keys is not None:
        inserts = inserts.join(
            semi_join_feed(stored_keys, feed, spec.key), spec.key, "left_anti"
        )
    outcome = F.when(F.col("wins"), LOADED).otherwise("duplicate_key")
    flagged = flag_known_keys(checked, order_col, inserts.select(order_col), "wins")
    return materialize(
        flagged.withColumn("outcome", F.coalesce("outcome", outcome)).drop("wins")
    )


def loaded_rows(validated: DataFrame, spec: TableSpec, *extra_cols: str) -> DataFrame:
    """Return the rows accepted by `validate_inserts`, conformed to the table schema."""
    return conform_to_schema(
        validated.filter(F.col("outcome") == LOADED), spec, *extra_cols
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows rejected by `validate_inserts`, unchanged, with the reason in `outcome`."""
    return validated.filter(F.col("outcome") != LOADED)


def _violations_by_column(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    present_fields = [field for field in spec.fields if field.name in df.columns]
    return {
        field.name: value_violation(field, F.col(field.name))
        for field in present_fields
    }
