"""Waiting lists for members who requested an unavailable book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.circulation.desk import DESK_OUTCOMES, apply_circulation
from lendwright.operators.joins import join_skewed
from lendwright.operators.ordered import accumulate
from lendwright.policy import AVAILABLE
from lendwright.schema import DESK_REQUESTS, MEMBERS
from lendwright.session import write_scratch_table
from lendwright.sources.library import Library, read_table, open_working_copy

WAITING_LISTS = "waiting_lists"


def waiting_lists(library: Library, outcomes: DataFrame) -> DataFrame:
    """Build each book's queue of members who found it unavailable and have not borrowed it since.

    Unknown books and members are excluded. Members are ordered by their first unfulfilled request,
    and entries never expire. The first member in a queue is `ready` if the book is available now.
    """
    key_cols = ["isbn", "member_id"]
    outcome = F.col("outcome")
    seq = F.col("seq")
    last_issued = (
        outcomes.filter(outcome == "issued")
        .groupBy(*key_cols)
        .agg(F.max(seq).alias("served_at"))
    )
    refused = outcomes.filter(outcome == "unavailable").select(
        *key_cols, seq, "requested_at"
    )
    waiting = write_scratch_table(
        join_skewed(refused, last_issued, key_cols, "left")
        .filter(F.isnull("served_at") | (seq > F.col("served_at")))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("requests"),
            F.min(seq).alias("first_seq"),
            F.min_by("requested_at", seq).alias("waiting_since"),
        )
        .transform(join_skewed, library.keys(MEMBERS.name), "member_id", like=refused)
        .transform(
            join_skewed, library.books.select("isbn", "status"), "isbn", like=refused
        )
    )
    ranked = accumulate(
        waiting, ["isbn"], F.col("first_seq"), {"ahead": (F.sum, F.lit(1))}
    )
    return ranked.select(
        *key_cols,
        "requests",
        "first_seq",
        "waiting_since",
        (F.coalesce("ahead", F.lit(0)) + 1).alias("queue_position"),
        (F.isnull("ahead") & F.col("status").eqNullSafe(AVAILABLE)).alias("ready"),
    )


def run_book_waiting_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the desk log and save each book's waiting list, flagging who can borrow it now."""
    warehouse = open_working_copy(spark, data_dir, out_dir)
    warehouse.commit(
        apply_circulation(warehouse, read_table(spark, data_dir, DESK_REQUESTS))
    )
    queues = waiting_lists(Library.of(warehouse), warehouse.read(DESK_OUTCOMES))
    return warehouse.save(WAITING_LISTS, queues, overwrite=True)
