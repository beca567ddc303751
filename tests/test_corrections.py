"""Tests that late requests reprocess only the affected books and correct every changed outcome."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwright import Changes, Warehouse
from lendwright.circulation import decisions
from lendwright.circulation.desk import run_apply_circulation
from lendwright.operators.chains import reachable
from lendwright.operators.joins import BloomFilter
from lendwright.session import write_with_metrics
from lendwright.streaming.corrections import (
    CORRECTED_TABLES,
    run_stream_out_of_order_circulation,
)
from tests.event_log import logged_tasks, count_rows_read
from tests.support import assert_rows, collect_rows

NOON = "2025-09-01 12:00:00"


def issue(seq, issued_id, isbn, member=None):
    return (seq, NOON, "issue", issued_id, member, isbn)


def return_request(seq, issued_id):
    return (seq, NOON, "return", issued_id, None, None, None, f"R{seq}", "Good")


def book(isbn, status="yes"):
    return (isbn, None, None, None, status)


@pytest.fixture
def stream(spark, data_dir_of, out_dir):
    """Return a function that streams the batches not yet ingested by the warehouse at `out_dir`."""

    def run(batches: list[list[tuple]], **tables):
        requests = [
            (batch_no, *request)
            for batch_no, batch in enumerate(batches)
            for request in batch
        ]
        deliveries = [
            (delivery_id, *request) for delivery_id, request in enumerate(requests)
        ]
        data_dir = data_dir_of(desk_deliveries=deliveries, **tables)
        return run_stream_out_of_order_circulation(spark, data_dir, out_dir)

    return run


def test_late_request_does_not_reprocess_unaffected_books(stream, monkeypatch):
    link_counts = []

    def count_links(links, *args):
        link_counts.append(links.count())
        return reachable(links, *args)

    monkeypatch.setattr(decisions, "reachable", count_links)
    seqs = range(1, 201)
    ordered_requests = [issue(seq, f"N{seq}", f"K{seq}") for seq in seqs]
    histories = stream(
        [ordered_requests, [issue(0, "N0", "K7")]],
        books=[book(f"K{seq}") for seq in seqs],
    )
    expected = [(seq, "unavailable" if seq == 7 else "issued") for seq in (0, *seqs)]
    assert_rows(histories, expected, "seq", "outcome")
    assert link_counts[0] == 200 and link_counts[1] < 20


def test_late_requests_produce_same_tables_as_in_order_processing(
    spark, stream, data_dir_of, saved, tmp_path, configure
):
    tables = {
        "books": [book("K1"), book("K2"), book("K3", "no"), book("K4"), book("K5")],
        "issued_status": [
            ("L1", None, "Emma", None, "K3"),
            ("L2", None, "Ulysses", None, "K2"),
        ],
    }
    batches = [
        [issue(10, "N1", "K4"), issue(11, "N2", "K4"), issue(12, "N3", "K5")],
        [
            *(issue(30, "N4", "K2"), issue(31, "N5", "K2"), return_request(32, "N4")),
            *(
                return_request(33, "N5"),
                issue(34, "N6", "K3"),
                return_request(35, "N6"),
            ),
            *(
                return_request(36, "N2"),
                issue(37, None, "K4"),
                return_request(38, "N1"),
                return_request(39, "L2"),
            ),
        ],
        # Replay after the first batch: K1 claims K2's loan ID; returning a stored loan frees K3.
        [
            *(issue(20, "N4", "K1"), return_request(21, "L1"), issue(22, "N7", "K4")),
            *(issue(40, "N8", "K4"), return_request(41, "N3"), issue(42, "N9", "K5")),
        ],
        # Replay K4 from the start, while K1 and K5 continue from their current state.
        [issue(-(2**63), "N0", "K4"), return_request(50, "N9"), issue(51, "N10", "K1")],
    ]
    broadcast_conf_key = "spark.sql.autoBroadcastJoinThreshold"
    for num_batches, settings in ((3, {}), (4, {broadcast_conf_key: "-1"})):
        data_dir = data_dir_of(desk_requests=sum(batches[:num_batches], []), **tables)
        run_apply_circulation(
            spark, data_dir, expected_dir := str(tmp_path / f"in-order-{num_batches}")
        )
        configure(settings)
        stream(batches[:num_batches], **tables)
        for name in CORRECTED_TABLES:
            expected = Warehouse(spark, expected_dir).read(name)
            assert saved(name).columns == expected.columns
            assert_rows(saved(name), collect_rows(expected))


def test_replayed_requests_use_newly_registered_members(
    spark, stream, library_of, out_dir
):
    first_batch = [issue(20, "N1", "K1", "C1")]
    books = [book("K1"), book("K2")]
    stream([first_batch], books=books)
    new_members = library_of(members=[("C1",)]).members
    Warehouse(spark, out_dir).commit(Changes(append={"members": new_members}))
    histories = stream([first_batch, [issue(10, "N2", "K2")]], books=books)
    expected = [(20, "rejected", "issued"), (10, "issued", "issued")]
    assert_rows(histories, expected, "seq", "first_outcome", "outcome")


def test_correction_scans_batch_and_log_a_bounded_number_of_times(
    spark, stream, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    size, books = 2000, [book("K1"), book("K2")]
    batches = [
        [issue(seq, f"N{seq}", f"X{seq}") for seq in range(size)],
        [issue(-1, "N", "K1")],
    ]
    with logged_tasks(spark, tmp_path) as tasks:
        histories = stream(batches, books=books)
    assert_rows(histories.filter("outcome = 'issued'"), [(-1,)], "seq")
    assert count_rows_read(tasks) < 21 * size


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_handles_late_requests_with_missing_or_duplicate_ids(
    stream, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    first_batch = [
        issue(10, "N1", "K1"),
        issue(11, None, "K2"),
        return_request(12, "N1"),
        return_request(13, None),
    ]
    late_batch = [
        issue(1, None, None),
        issue(2, "N1", None),
        issue(3, "", "K2"),
        issue(4, "L1", "K1"),
    ]
    # The second batch contains only duplicate deliveries.
    histories = stream(
        [first_batch, first_batch, late_batch * 2],
        books=[book("K1"), book("K2")],
        issued_status=[("L1",), ("L1",)],
    )
    expected = [
        (1, 2, "unavailable", "unavailable"),
        (2, 2, "unavailable", "unavailable"),
        (3, 2, "issued", "issued"),
        (4, 2, "rejected", "rejected"),
        (10, 2, "issued", "rejected"),
        (11, 2, "rejected", "unavailable"),
        (12, 2, "returned", "unknown_loan"),
        (13, 2, "unknown_loan", "unknown_loan"),
    ]
    assert_rows(histories, expected, "seq", "deliveries", "first_outcome", "outcome")


@pytest.mark.parametrize(("size", "greatest"), [(0, None), (50, 49)])
def test_write_collects_metrics_in_single_pass(spark, tmp_path, size, greatest):
    with logged_tasks(spark, tmp_path) as tasks:
        written_df, *metrics = write_with_metrics(
            spark.range(size), F.count("*"), F.max("id")
        )
    assert metrics == [size, greatest] and count_rows_read(tasks) == size
    assert_rows(written_df, zip(range(size)))


def test_bloom_filter_splits_and_flags_rows_consistently(spark):
    df = spark.range(5000)
    bloom_filter = BloomFilter(spark.range(0, 5000, 50), "id")
    matched = collect_rows(bloom_filter.passed(df))
    unmatched = collect_rows(bloom_filter.stopped(df))
    assert set(zip(range(0, 5000, 50))) <= set(matched) and len(matched) < 500
    expected = [
        *((*row, True) for row in matched),
        *((*row, False) for row in unmatched),
    ]
    assert_rows(bloom_filter.flag(df, "passes"), expected)
