"""Tests for atomic warehouse commits and versioned reads."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendwright import Changes, Library, Warehouse
from lendwright.schema import MEMBERS
from lendwright.session import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from lendwright.sources.library import open_working_copy
from lendwright.sources.warehouse import TableExistsError
from tests.support import assert_rows


@pytest.fixture
def warehouse(spark, out_dir):
    return Warehouse(spark, out_dir)


def test_save_requires_overwrite_for_existing_table(spark, warehouse):
    original_df = warehouse.save("numbers", spark.range(1))
    with pytest.raises(TableExistsError):
        warehouse.save("numbers", spark.range(2))
    assert_rows(
        warehouse.save("numbers", original_df.union(original_df), overwrite=True),
        [(0,), (0,)],
    )
    assert_rows(original_df, [(0,)])
    assert_rows(Warehouse(spark, warehouse.root, version=1).read("numbers"), [(0,)])


def test_failed_commit_publishes_no_tables(spark, warehouse):
    warehouse.commit(Changes(replace={"good": spark.range(1)}, marks={"step": 1}))
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("lost")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.commit(
            Changes({"good": spark.range(5), "bad": failing_df}, marks={"step": 2})
        )
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.table_names, reopened.marks) == (["good"], {"step": 1})
    assert_rows(reopened.read("good"), [(0,)])


def test_commit_rejects_stale_writer(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.root)
    warehouse.commit(Changes(marks={"winner": "first"}))
    with pytest.raises(FileExistsError):
        stale_writer.commit(Changes(marks={"winner": "second"}))
    assert Warehouse(spark, warehouse.root).marks == {"winner": "first"}


def test_append_allows_new_columns_and_rejects_type_changes(spark, warehouse):
    warehouse.commit(Changes(append={"log": spark.range(1)}))
    warehouse.commit(
        Changes(append={"log": spark.range(1, 2).withColumn("note", F.lit("new"))})
    )
    assert_rows(warehouse.read("log"), [(0, None), (1, "new")])
    with pytest.raises(TypeError):
        warehouse.commit(
            Changes(append={"log": spark.range(1).withColumn("id", F.lit("text"))})
        )


def test_compaction_preserves_rows_and_leaves_old_folders_unused(spark, warehouse):
    for i in range(2):
        warehouse.commit(Changes(append={"log": spark.range(i, i + 1)}))
    original_folders = warehouse.folders("log")
    assert warehouse.unused_folders("log") == []
    warehouse.compact("log")
    assert warehouse.unused_folders("log") == original_folders
    assert_rows(warehouse.read("log"), [(0,), (1,)])


def test_create_and_drop_tables(warehouse):
    warehouse.drop_tables("members")
    warehouse.create_tables({"members": MEMBERS.schema})
    assert warehouse.read("members").schema == MEMBERS.schema
    assert warehouse.read("members").isEmpty()
    with pytest.raises(TableExistsError):
        warehouse.create_tables({"members": MEMBERS.schema})
    warehouse.drop_tables("members")
    with pytest.raises(KeyError):
        warehouse.read("members")


def test_merging_changes_to_same_table_raises(spark):
    with pytest.raises(ValueError, match="log"):
        Changes(append={"log": spark.range(1)}) | Changes(
            replace={"log": spark.range(1)}
        )


def test_library_is_pinned_to_snapshot_version(spark, data_dir_of, out_dir):
    warehouse = open_working_copy(spark, data_dir_of(members=[("C1",)]), out_dir)
    snapshot = Library.of(warehouse)
    warehouse.save("members", warehouse.read("members").limit(0), overwrite=True)
    assert snapshot.members.count() == 1
    assert Library.open(spark, out_dir).members.count() == 0
    assert open_working_copy(spark, out_dir).read("members").count() == 0


def test_partitioned_table_supports_link_and_append(spark, library_of, tmp_path):
    loans_df = library_of(issued_status=[("L1", None, None, "2025-01-01")]).loans
    loans_df.write.partitionBy("issued_date").parquet(
        f"{tmp_path}/issued_status.parquet"
    )
    warehouse = open_working_copy(spark, str(tmp_path))
    warehouse.commit(Changes(append={"issued_status": loans_df}))
    assert_rows(warehouse.read("issued_status"), loans_df.collect() * 2)


def test_create_views_exposes_tables_to_sql(spark, library_of):
    library_of(members=[("C1", "Ann")]).create_views()
    assert_rows(spark.sql("SELECT member_name FROM members"), [("Ann",)])


def test_default_warehouse_root_is_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in Warehouse(spark).root


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
