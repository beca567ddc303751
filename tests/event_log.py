"""Helpers that capture Spark task metrics from an event log during a test."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of each task run in the block."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    task_metrics = []
    conf = sc.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / log_name).read_text().splitlines())
    task_metrics.extend(
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )


def count_rows_read(task_metrics: list[dict]) -> int:
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
