"""Spark session setup and shared checkpoint storage that lets jobs survive executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lendwright.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PACKAGE_ARCHIVE = "lendwright.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()

# Shuffle files are not reread once the result is saved, so Spark can delete them immediately.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Streams have no watermark, so keep their unbounded state on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    **STATE_STORE_SETTINGS,
    # Hot join keys are salted; adaptive query execution handles the remaining skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint at every step, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default codegen cache is too small to reuse classes across batches of desk requests.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, plus any overrides in `settings`."""
    builder = SparkSession.builder.appName("lendwright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lendwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage.

    With `release_shuffles`, shuffle files are deleted immediately rather than at a later garbage
    collection. Leave it off if a cached table depends on those files.
    """
    get_checkpoint_dir(rows.sparkSession)
    if not release_shuffles:
        return rows.checkpoint()
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        # A DataFrame captures the setting at creation, so create a new one.
        return rows.select("*").checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so that Spark has accurate size statistics.

    A checkpoint is cheaper, but keeps its plan's size estimate, which multiplies at every join. A
    small aggregate would then look too large to broadcast, and an iterative self-join would soon
    spend its time computing estimates with millions of digits.
    """
    return _write_and_read(rows, make_scratch_path(rows.sparkSession, "table"))


def write_with_metrics(
    rows: DataFrame,
    *metrics: Column,
    write: Callable[[DataFrame], DataFrame] = write_scratch_table,
) -> tuple:
    """Write `rows` and return the result, followed by `metrics` observed without an extra scan."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metrics))]
    aliased_metrics = (metric.alias(name) for metric, name in zip(metrics, names))
    written_df = write(rows.observe(observation, *aliased_metrics))
    values = observation.get
    return written_df, *(values[name] for name in names)


class ScratchTables:
    """Context manager for intermediate tables, which are deleted on exit.

    Results needed after the `with` block must be saved elsewhere before it ends.
    """

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, get_checkpoint_dir(spark))
        self._written: dict[str, DataFrame] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.keep_only()

    def write(self, rows: DataFrame) -> DataFrame:
        name = f"step-{uuid.uuid4().hex}"
        self._written[name] = _write_and_read(rows, f"{self._shared.path}/{name}")
        return self._written[name]

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete all scratch tables written so far, except `tables`."""
        for name, written_df in list(self._written.items()):
            if not any(written_df is table for table in tables):
                self._shared.remove(name)
                del self._written[name]


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            PACKAGE_ARCHIVE in path for path in sc.listFiles
        ):
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, make_scratch_path(spark, "code"))
        folder.create_file(PACKAGE_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{PACKAGE_ARCHIVE}")


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, to improve cluster utilization for small jobs."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
