"""Tests that streaming jobs are independent of arrival order and recover from mid-batch crashes."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lendwright import Changes, Library, Warehouse
from lendwright.jobs import find_jobs
from lendwright.plans.tables import run_rebuild_library_tables
from lendwright.sources.library import open_working_copy
from lendwright.streaming import corrections, desk, intake, reports, sql
from lendwright.streaming.sinks import KeyedTable
from lendwright.streaming.sources import ChangedInputError, read_parquet_stream
from tests.awkward_library import generate_edge_case_tables
from tests.desk_model import DeskModel
from tests.support import (
    SPECS,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    fetch,
    get_reference_sql,
)

STREAMING_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if "stream_" in name and get_reference_sql(job)
}


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Write rows to the source directories, then run the stream over all available input."""
    file_ids = itertools.count()

    def run(build_writer, tables: dict[str, list[tuple]], **kwargs) -> Warehouse:
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / name / f"{next(file_ids)}.parquet",
            )
        streams = [
            read_parquet_stream(spark, str(tmp_path / name), SPECS[name])
            for name in tables
        ]
        writer = build_writer(Warehouse(spark, out_dir), *streams, **kwargs)
        writer.trigger(availableNow=True).start().awaitTermination()
        return Warehouse(spark, out_dir)

    return run


@pytest.fixture
def deliver_shuffled(deliver):
    """Stream the given edge-case tables in three batches, with rows in random order."""

    def run(build_writer, *names: str, **kwargs) -> Warehouse:
        tables = generate_edge_case_tables(seed=1)
        for name in names:
            random.Random(3).shuffle(tables[name])
        for batch in range(3):
            warehouse = deliver(
                build_writer, {name: tables[name][batch::3] for name in names}, **kwargs
            )
        return warehouse

    return run


def test_branch_performance_is_order_independent(spark, awkward_dir, deliver_shuffled):
    library = Library.open(spark, awkward_dir)
    build_writer = reports.keep_branch_performance
    warehouse = deliver_shuffled(
        build_writer, "issued_status", "return_status", library=library
    )
    report_df = warehouse.read(reports.LIVE_PERFORMANCE)
    assert_matches_sql(report_df, sql.STREAM_BRANCH_PERFORMANCE_SQL, awkward_dir)


def test_address_upserts_are_order_independent(spark, awkward_dir, deliver_shuffled):
    library = Library.open(spark, awkward_dir)
    warehouse = deliver_shuffled(
        intake.keep_current_addresses, "address_changes", library=library
    )
    addresses_df = intake.CURRENT_ADDRESSES.read(warehouse)
    assert_matches_sql(addresses_df, sql.STREAM_ADDRESS_UPSERTS_SQL, awkward_dir)


def test_desk_load_is_order_independent(spark, awkward_dir, deliver_shuffled):
    library = Library.open(spark, awkward_dir)
    warehouse = deliver_shuffled(desk.keep_desk_load, "desk_requests", library=library)
    assert_matches_sql(
        desk.DESK_LOAD.read(warehouse), sql.STREAM_DESK_LOAD_SQL, awkward_dir
    )


def test_member_visits_are_order_independent(awkward_dir, deliver_shuffled):
    visits_df = desk.MEMBER_VISITS.read(
        deliver_shuffled(desk.keep_member_visits, "desk_requests")
    )
    assert_matches_sql(visits_df, sql.STREAM_MEMBER_VISITS_SQL, awkward_dir)


def test_late_arriving_request_merges_two_visits(deliver):
    def ingest_requests(*times: str):
        requests = [
            (0, f"2025-09-01 {time}", "issue", None, "C1", "K1") for time in times
        ]
        warehouse = deliver(desk.keep_member_visits, {"desk_requests": requests})
        return desk.MEMBER_VISITS.read(warehouse)

    assert ingest_requests("10:10:00", "11:10:00").count() == 2
    expected = [("C1", "2025-09-01 10:10:00", "2025-09-01 11:10:00", 3, 1)]
    assert_rows(ingest_requests("10:40:00"), expected)


def test_returns_clear_or_retract_alerts_regardless_of_arrival_order(deliver):
    def ingest_batch(loans: list[str], returns: dict[str, str]):
        tables = {
            "issued_status": [(loan, None, None, "2025-01-01") for loan in loans],
            "return_status": [(None, loan, None, day) for loan, day in returns.items()],
        }
        alerts_df = reports.overdue_alerts(deliver(reports.keep_overdue_alerts, tables))
        return alerts_df.select("issued_id", "cleared_on")

    assert_rows(
        ingest_batch(["L1", "L2"], {"L3": "2025-01-05"}), [("L1", None), ("L2", None)]
    )
    updated_alerts_df = ingest_batch(["L3"], {"L1": "2025-01-31", "L2": "2025-02-01"})
    assert_rows(updated_alerts_df, [("L2", "2025-02-01")])


@pytest.fixture
def crash(spark, out_dir, monkeypatch):
    """Run a streaming job and inject a failure just before or after its first batch commits."""
    original_commit = Warehouse.commit

    def run(job, data_dir: str, published: bool, **options) -> None:
        def fail_on_batch_commit(warehouse, changes):
            is_batch = any(marker.endswith("_batch") for marker in changes.marks)
            if published or not is_batch:
                original_commit(warehouse, changes)
            if is_batch:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Warehouse, "commit", fail_on_batch_commit)
            job(spark, data_dir, out_dir, **options)

    return run


@pytest.mark.parametrize(
    ("name", "published"),
    [*((name, True) for name in STREAMING_JOBS), ("stream_distinct_returns", False)],
)
def test_crash_recovery_is_exactly_once(
    spark, awkward_dir, out_dir, crash, name, published
):
    job = STREAMING_JOBS[name]
    crash(job, awkward_dir, published, deliveries=2)
    assert_matches_sql(
        job(spark, awkward_dir, out_dir), get_reference_sql(job), awkward_dir
    )


def test_late_requests_are_applied_in_sequence_after_crash(
    spark, awkward_dir, out_dir, crash
):
    job = corrections.run_stream_out_of_order_circulation
    crash(job, awkward_dir, published=False)
    history_df = job(spark, awkward_dir, out_dir)

    deliveries = fetch(
        awkward_dir, "FROM desk_deliveries ORDER BY batch_no, delivery_id"
    )
    delivery_counts = Counter(row[2] for row in deliveries)
    requests = {}
    first_arrivals = {}
    for batch_no, rows in itertools.groupby(deliveries, lambda row: row[1]):
        max_seq = max(requests, default=-math.inf)
        for row in rows:
            requests.setdefault(row[2], row[2:])
        model = DeskModel(awkward_dir)
        model.requests = sorted(requests.values())
        for seq, outcome in model.apply().outcomes.items():
            arrival = (
                requests[seq][2],
                batch_no,
                delivery_counts[seq],
                seq < max_seq,
                outcome,
            )
            first_arrivals.setdefault(seq, arrival)
    expected = [
        (seq, *arrival, model.outcomes[seq]) for seq, arrival in first_arrivals.items()
    ]
    assert any(row[-2] == "issued" != row[-1] for row in expected)
    assert_rows(history_df, expected)
    model.assert_equals(Warehouse(spark, out_dir))


def test_late_arriving_batch_retracts_issued_loan(spark, data_dir_of, out_dir, saved):
    def run_stream(*deliveries: tuple):
        data_dir = data_dir_of(
            books=[("K1", None, None, None, "yes")], desk_deliveries=deliveries
        )
        return corrections.run_stream_out_of_order_circulation(spark, data_dir, out_dir)

    first_delivery = (1, 1, 20, "2025-09-01", "issue", "N1", None, "K1")
    late_delivery = (2, 2, 10, "2025-09-01", "issue", "N2", None, "K1")
    assert run_stream().isEmpty()
    assert_rows(
        run_stream(first_delivery), [(20, "issue", 1, 1, False, "issued", "issued")]
    )
    expected = [
        (20, "issue", 1, 2, False, "issued", "unavailable"),
        (10, "issue", 2, 1, True, "issued", "issued"),
    ]
    assert_rows(
        run_stream(first_delivery, late_delivery, (3, 3, 20, "2025-09-01", "return")),
        expected,
    )
    assert_rows(saved("issued_status"), [("N2",)], "issued_id")


def test_corrections_fail_if_another_job_modified_table(
    spark, data_dir_of, out_dir, deliver
):
    def ingest_request(seq: int):
        rows = [(1, 1, seq, "2025-09-01", "return")]
        return deliver(
            corrections.keep_corrected_circulation, {"desk_deliveries": rows}
        )

    open_working_copy(spark, data_dir_of(), out_dir)
    ingest_request(5).compact("books")
    with pytest.raises(StreamingQueryException, match="another job has changed books"):
        ingest_request(4)


def test_backfill_accepts_appends_but_rejects_overwrites(
    spark, library_of, data_dir_of, out_dir
):
    def run_stream():
        return intake.run_stream_distinct_returns(
            spark, source.root, out_dir, deliveries=1
        )

    source = open_working_copy(spark, data_dir_of(return_status=[("R1",)]))
    run_stream()
    new_returns_df = library_of(return_status=[("R1",), ("R2",)]).returns
    source.commit(Changes(append={"return_status": new_returns_df}))
    assert_rows(run_stream(), [("R1",), ("R2",)], "return_id")
    source.commit(
        Changes(append={"return_status": library_of(return_status=[("R3",)]).returns})
    )
    source.compact("return_status")
    assert_rows(run_stream(), [("R1",), ("R2",), ("R3",)], "return_id")

    source.save(
        "return_status", new_returns_df.filter("return_id = 'R2'"), overwrite=True
    )
    with pytest.raises(ChangedInputError, match="return_status"):
        run_stream()
    run_rebuild_library_tables(spark, source.root, out_dir)
    assert_rows(run_stream(), [("R2",)], "return_id")


def test_returns_are_deduplicated_across_batches(deliver):
    deliver(
        intake.keep_distinct_returns, {"return_status": [("R1", None), ("R1", None)]}
    )
    warehouse = deliver(
        intake.keep_distinct_returns, {"return_status": [("R1",), ("R1", "L1")]}
    )
    returns_df = warehouse.read(intake.DISTINCT_RETURNS)
    assert_rows(returns_df, [("R1", None), ("R1", "L1")], "return_id", "issued_id")


def test_keyed_table_preserves_rows_after_compaction(spark, out_dir):
    table = KeyedTable("latest", ("id",), fold_after=2)
    warehouse = Warehouse(spark, out_dir)
    for batch in range(4):
        batch_df = spark.range(batch, batch + 2).withColumn("batch", F.lit(batch))
        warehouse.commit(
            table.upsert(warehouse, batch_df, spark.range(1) if batch == 1 else None)
        )
    assert len(warehouse.folders("latest")) == 2
    assert_rows(table.read(warehouse), [(1, 1), (2, 2), (3, 3), (4, 3)])
