"""Watching folders for new rows, and backfilling streams from stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendwright.operators.ordered import with_range_buckets
from lendwright.schema import LOANS, RETURNS, TableSpec
from lendwright.session import (
    STATE_STORE_SETTINGS,
    default_settings,
    run_in_parallel,
    materialize,
)
from lendwright.sources.files import Folder
from lendwright.sources.increments import read_increment
from lendwright.sources.warehouse import Changes, Warehouse

DEFAULT_DELIVERIES = 3

# Stored tables are backfilled in order of these dates, and feeds in order of their first column.
# A feed that numbers its own batches is delivered in those.
_EVENT_DATE_COLUMNS = {LOANS.name: "issued_date", RETURNS.name: "return_date"}


class ChangedInputError(ValueError):
    """Rows that a stream has taken in are no longer what they were."""


def read_parquet_stream(spark: SparkSession, inbox: str, spec: TableSpec) -> DataFrame:
    """The rows of the Parquet files that appear anywhere under `inbox`, as a stream.

    Where order matters, move each delivery in as one folder, so that no batch sees half of it.
    """
    return spark.readStream.schema(spec.schema).parquet(inbox, recursiveFileLookup=True)


def backfill(
    warehouse: Warehouse,
    data_dir: str,
    specs: Sequence[TableSpec],
    keep: Callable[..., DataStreamWriter],
    deliveries: int = DEFAULT_DELIVERIES,
    **fixed: object,
) -> Warehouse:
    """Feed stored tables through `keep(warehouse, *streams, **fixed)`, and return the warehouse.

    The tables arrive in `deliveries` consecutive parts. For each, the stream starts afresh from
    what was saved and stops when it has caught up, so calling this again resumes. Rows that the
    tables have gained since arrive in the same way. A stream cannot take rows back, so a table that
    has lost or changed some raises `ChangedInputError`.
    """
    spark = warehouse.spark
    mark = f"backfill_{keep.__name__}"
    root = Folder(spark, warehouse.root)
    deliver = partial(_deliver, spark, root, specs, partial(keep, **fixed))
    if mark in warehouse.marks:
        warehouse = deliver(*warehouse.marks[mark])
    gained = {
        spec: read_increment(warehouse, data_dir, spec.name, mark) for spec in specs
    }
    if not any(increment.has_news for increment in gained.values()):
        return warehouse

    waiting = warehouse.new_folder("_backfill").removeprefix(f"{root.path}/")
    inbox = warehouse.marks[mark][0] if mark in warehouse.marks else f"{waiting}-inbox"

    def stage(spec: TableSpec) -> None:
        rows = gained[spec].rows
        folder = f"{waiting}/{spec.name}"
        if gained[spec].was_rewritten:
            rows = _find_new_rows(f"{root.path}/{inbox}/{spec.name}", rows, spec)
        parts = _split_into_deliveries(rows, spec, deliveries)
        parts.write.partitionBy("delivery").parquet(f"{root.path}/{folder}")
        root.make_folder(f"{inbox}/{spec.name}")
        if not any("=" in name for name in root.names(folder)):
            # An empty file still makes a batch, and with it the stream's tables.
            rows.write.parquet(f"{root.path}/{folder}/delivery=0")

    run_in_parallel(spark, stage, specs)
    receipts = (increment.receipt for increment in gained.values())
    warehouse.commit(reduce(or_, receipts, Changes(marks={mark: [inbox, waiting]})))
    return deliver(inbox, waiting)


def _deliver(
    spark: SparkSession,
    root: Folder,
    specs: Sequence[TableSpec],
    keep: Callable[..., DataStreamWriter],
    inbox: str,
    waiting: str,
) -> Warehouse:
    """Move the `waiting` deliveries to the `inbox` one by one, and let the stream catch up."""
    names = {name for spec in specs for name in root.names(f"{waiting}/{spec.name}")}
    numbers = sorted(int(name.partition("=")[2]) for name in names if "=" in name)
    # A stopped run may have left a delivery in the inbox, which must not merge with the next.
    was_started = any(root.names(f"{inbox}/{spec.name}") for spec in specs)
    for number in [None] * was_started + numbers:
        for spec in specs:
            if root.holds(part := f"{waiting}/{spec.name}/delivery={number}"):
                root.move(
                    part, f"{inbox}/{spec.name}/{waiting.rpartition('/')[2]}-{number}"
                )
        streams = [
            read_parquet_stream(spark, f"{root.path}/{inbox}/{spec.name}", spec)
            for spec in specs
        ]
        writer = keep(Warehouse(spark, root.path), *streams)
        with default_settings(spark, STATE_STORE_SETTINGS):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    return Warehouse(spark, root.path)


def _find_new_rows(inbox: str, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """What a table whose files were replaced has gained, found by comparing whole rows."""
    streamed = rows.sparkSession.read.schema(rows.schema).parquet(
        inbox, recursiveFileLookup=True
    )
    if not streamed.exceptAll(rows).isEmpty():
        raise ChangedInputError(f"rows of {spec.name} changed after they were streamed")
    return materialize(rows.exceptAll(streamed))


def _split_into_deliveries(rows: DataFrame, spec: TableSpec, parts: int) -> DataFrame:
    if "batch_no" in spec.columns:
        return rows.withColumn("delivery", F.col("batch_no"))
    return with_range_buckets(rows, _arrival_order(spec), parts, "delivery")


def _arrival_order(spec: TableSpec) -> Column:
    if spec.name in _EVENT_DATE_COLUMNS:
        return F.coalesce(F.unix_date(_EVENT_DATE_COLUMNS[spec.name]), F.lit(0))
    return F.col(spec.columns[0])
