"""Tests that inserts, updates and deletes either satisfy table constraints or are rejected."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwright.operators.constraints import ConstraintError
from lendwright.operators.mutations import (
    delete_by_keys,
    delete_where,
    insert_rows,
    update_by_keys,
    update_where,
)
from lendwright.schema import LOANS, MEMBERS
from tests.support import assert_rows

ANN = ("C1", "Ann", "1 Elm St", "2020-01-01")
BO = ("C2", "Bo", None, None)


@pytest.fixture
def library(library_of):
    return library_of(members=[ANN, BO], issued_status=[("L1", "C1")])


@pytest.fixture
def row(spark):
    return (
        lambda **values: spark.range(1)
        .select(*map(F.lit, values.values()))
        .toDF(*values)
    )


def test_insert_casts_values_and_fills_missing_columns(library, row):
    members_df = insert_rows(
        library, MEMBERS, row(reg_date="2024-02-29", member_id="C3")
    )
    assert_rows(members_df, [ANN, BO, ("C3", None, None, "2024-02-29")])
    assert members_df.dtypes == library.members.dtypes


@pytest.mark.parametrize(
    ("values", "reason"),
    [
        ({"issued_id": "L1"}, "repeated_key"),
        ({"issued_member_id": "C1"}, "null_key"),
        ({"issued_id": "L" * 11}, "too_long"),
        ({"issued_id": "L2", "issued_date": "2025-02-29"}, "bad_date"),
        ({"issued_id": "L2", "issued_member_id": "c1"}, "not in members"),
        ({"issued_id": "L2", "due_date": "2025-01-01"}, "no column due_date"),
    ],
)
def test_insert_rejects_constraint_violations(library, row, values, reason):
    with pytest.raises(ConstraintError, match=reason):
        insert_rows(library, LOANS, row(**values))


def test_update_reads_original_values_and_skips_rows_with_null_condition(library):
    swap = {
        "member_name": F.col("member_address"),
        "member_address": F.col("member_name"),
    }
    members_df = update_where(library, MEMBERS, F.col("member_address") != "", swap)
    assert_rows(members_df, [("C1", "1 Elm St", "Ann", "2020-01-01"), BO])


@pytest.mark.parametrize(
    ("spec", "values", "reason"),
    [
        (MEMBERS, {"member_address": "x" * 31}, "too_long"),
        (MEMBERS, {"member_id": "C2"}, "repeated_key"),
        (MEMBERS, {"member_id": "C7"}, "still points"),
        (MEMBERS, {"phone": "1"}, "no column phone"),
        (LOANS, {"issued_member_id": "C9"}, "not in members"),
    ],
)
def test_update_rejects_constraint_violations(library, spec, values, reason):
    with pytest.raises(ConstraintError, match=reason):
        update_where(library, spec, F.col(spec.key).isin("C1", "L1"), values)


def test_duplicate_keys_update_row_once(library, row):
    keys_df = row(id="C1").union(row(id="C1")).union(row(id="C9"))
    members_df = update_by_keys(library, MEMBERS, keys_df, {"reg_date": None})
    assert_rows(members_df, [(*ANN[:3], None), BO])


def test_delete_keeps_rows_with_null_condition(library):
    assert_rows(
        delete_where(library, MEMBERS, F.col("member_address") == "elsewhere"),
        [ANN, BO],
    )


def test_delete_enforces_foreign_key_constraints(library, row):
    assert_rows(delete_by_keys(library, MEMBERS, row(id="C2")), [ANN])
    with pytest.raises(ConstraintError, match="issued_member_id"):
        delete_by_keys(library, MEMBERS, row(id="C1"))
    with pytest.raises(ConstraintError, match="issued_member_id"):
        delete_where(library, MEMBERS, F.col("member_name") == "Ann")
