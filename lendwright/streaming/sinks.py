"""Exactly-once streaming sinks for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendwright.operators.joins import semi_join_feed, union_all
from lendwright.operators.ordered import first_per_group
from lendwright.session import materialize
from lendwright.sources.library import RESET_MARKER
from lendwright.sources.warehouse import Changes, Warehouse


def commit_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    build_changes: Callable[[DataFrame], Changes],
    read_once: bool = False,
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch's changes atomically with its batch ID.

    Spark may replay the last batch after a restart; the stored ID makes the commit idempotent.
    Batches are materialized first unless `read_once` is set, which requires a stateless stream.
    """
    batch_id_key = f"{name}_batch"
    # Resetting the library drops a stream's marks and tables, so it restarts with a new checkpoint.
    checkpoint_dir = (
        f"{warehouse.root}/_streams/{warehouse.marks.get(RESET_MARKER, 0)}/{name}"
    )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Even a skipped batch must be computed, or its updates would be missing from the state store.
        df = batch if read_once else materialize(batch)
        if batch_id > warehouse.marks.get(batch_id_key, -1):
            warehouse.commit(
                build_changes(df) | Changes(marks={batch_id_key: batch_id})
            )

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(commit_batch)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that a stream upserts into by key.

    Rewriting a large table for every small batch would soon dominate the cost of the stream.
    Instead, each batch appends only its own rows, and readers select the latest row per key,
    ordered by the `newest` columns. After `fold_after` batches, compaction removes superseded rows.
    """

    name: str
    key: tuple[str, ...]
    newest: tuple[str, ...] = ("_version",)
    fold_after: int = 32

    def upsert(
        self, warehouse: Warehouse, updates: DataFrame, deletes: DataFrame | None = None
    ) -> Changes:
        """Return the changes that upsert `updates` and delete the keys in `deletes`."""
        changelog = updates.withColumn("_deleted", F.lit(False))
        if deletes is not None:
            changelog = union_all(
                [changelog, deletes.select(*self.key, F.lit(True).alias("_deleted"))]
            )
        changelog = changelog.withColumn("_version", F.lit(warehouse.version + 1))
        if len(warehouse.folders(self.name)) < self.fold_after:
            return Changes(append={self.name: changelog})
        compacted = self._current(warehouse.read(self.name).unionByName(changelog))
        return Changes(replace={self.name: compacted})

    def read(self, warehouse: Warehouse, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those matching the full or partial keys in `among`."""
        changelog = warehouse.read(self.name)
        if among is not None:
            changelog = semi_join_feed(changelog, among, *among.columns)
        return self._current(changelog).drop("_version", "_deleted")

    def _current(self, changelog: DataFrame) -> DataFrame:
        latest = first_per_group(
            changelog, self.key, [F.desc(name) for name in self.newest]
        )
        return latest.filter(~F.col("_deleted"))
