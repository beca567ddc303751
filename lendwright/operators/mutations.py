"""Insert, update and delete operations implemented as whole-table transformations.

Each operation is atomic: a change that violates a table's constraints raises `ConstraintError`. To
load only the valid rows of an unvalidated feed, check it with `constraints.validate_inserts`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.operators.constraints import (
    ConstraintError,
    check_column_types,
    check_foreign_key,
    check_primary_key,
    conform_to_schema,
    require_known_columns,
    cast_to_field_type,
)
from lendwright.operators.joins import flag_known_keys, semi_join_feed
from lendwright.schema import STORED_TABLES, TableSpec
from lendwright.sources.library import Library


def insert_rows(library: Library, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Return the table with `rows` appended. Missing columns are filled with null."""
    return library.table(spec.name).unionByName(rows_to_insert(library, spec, rows))


def rows_to_insert(library: Library, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Validate and conform `rows` so they can be appended to a saved table without a rewrite."""
    require_known_columns(rows, spec)
    _raise_on_violations(
        check_column_types(rows, spec), f"a value does not fit {spec.name}"
    )
    table = library.table(spec.name)
    new_rows = conform_to_schema(rows, spec)
    if spec.key:
        keys = (
            semi_join_feed(table, new_rows, spec.key)
            .select(spec.key)
            .union(new_rows.select(spec.key))
        )
        _require_primary_key(keys, spec)
    _require_parents(library, spec, new_rows, rows.columns)
    return new_rows


def update_where(
    library: Library, spec: TableSpec, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Return the table with `values` set on rows where `condition` is true (not false or null).

    Each value is a literal or an expression evaluated against the row before the update.
    """
    return _update(library, spec, library.table(spec.name), condition, values)


def update_by_keys(
    library: Library, spec: TableSpec, keys: DataFrame, values: Mapping[str, Any]
) -> DataFrame:
    """Return the table with `values` set on rows whose key is in the single-column `keys`."""
    flagged = flag_known_keys(
        library.table(spec.name), spec.key, keys.distinct(), "chosen"
    )
    return _update(library, spec, flagged, F.col("chosen"), values)


def delete_where(library: Library, spec: TableSpec, condition: Column) -> DataFrame:
    """Return the table without the rows matching `condition`. Rows where it is null are kept."""
    table = library.table(spec.name)
    _require_no_children(
        library, spec, lambda: table.filter(condition).select(spec.key)
    )
    return table.filter(~condition.eqNullSafe(True))


def delete_by_keys(library: Library, spec: TableSpec, keys: DataFrame) -> DataFrame:
    """Return the table without the rows whose key is in the single-column `keys`."""
    table = library.table(spec.name)
    keys_to_delete = keys.toDF(spec.key).distinct()
    _require_no_children(
        library,
        spec,
        lambda: semi_join_feed(library.keys(spec.name), keys_to_delete, spec.key),
    )
    return table.join(keys_to_delete, spec.key, "left_anti")


def _update(
    library: Library,
    spec: TableSpec,
    table: DataFrame,
    condition: Column,
    values: Mapping[str, Any],
) -> DataFrame:
    new_values = table.filter(condition).select(
        *(F.lit(values[name]).alias(name) for name in values)
    )
    require_known_columns(new_values, spec)
    _raise_on_violations(
        check_column_types(new_values, spec), f"a value does not fit {spec.name}"
    )
    _require_parents(library, spec, conform_to_schema(new_values, spec), list(values))
    assignments = {
        name: F.when(
            condition, cast_to_field_type(spec.field(name), F.lit(value))
        ).otherwise(F.col(name))
        for name, value in values.items()
    }
    updated = table.withColumns(assignments).select(spec.columns)
    if spec.key in values:
        _require_primary_key(updated, spec)
        _require_no_children(
            library,
            spec,
            lambda: table.select(spec.key).subtract(updated.select(spec.key)),
        )
    return updated


def _require_primary_key(rows: DataFrame, spec: TableSpec) -> None:
    _raise_on_violations(
        check_primary_key(rows, spec.key), f"{spec.name}.{spec.key} would be no key"
    )


def _require_parents(
    library: Library, spec: TableSpec, rows: DataFrame, written_columns: list[str]
) -> None:
    for foreign_key in spec.declared_keys:
        if foreign_key.column in written_columns:
            violations = check_foreign_key(
                rows, foreign_key.column, library.keys(foreign_key.parent)
            )
            _raise_on_violations(
                violations,
                f"{spec.name}.{foreign_key.column} is not in {foreign_key.parent}",
            )


def _require_no_children(
    library: Library, spec: TableSpec, get_removed_keys: Callable[[], DataFrame]
) -> None:
    for child, column in child_columns(spec):
        referenced_keys = library.table(child).select(F.col(column).alias(spec.key))
        _raise_on_violations(
            semi_join_feed(get_removed_keys(), referenced_keys, spec.key),
            f"{child}.{column} still points to a row of {spec.name}",
        )


def child_columns(parent: TableSpec) -> list[tuple[str, str]]:
    """Return the (table, column) pairs that declare a foreign key to `parent`."""
    return [
        (child.name, foreign_key.column)
        for child in STORED_TABLES.values()
        for foreign_key in child.declared_keys
        if foreign_key.parent == parent.name
    ]


def _raise_on_violations(violations: DataFrame, reason: str) -> None:
    first_violation = violations.first()
    if first_violation is not None:
        raise ConstraintError(f"{reason}: {first_violation.asDict()}")
