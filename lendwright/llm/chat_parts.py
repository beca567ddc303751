"""Collect and aggregate conversations of any length in size-bounded parts.

A conversation is normally one row and one training text. But logs can be skewed, with most turns
under one ID, such as a bot's session or the null ID. Such a conversation is split at turn
boundaries into parts that are formatted in parallel. A template renders each turn independently, so
concatenating the parts' texts gives exactly the text of the full conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lendwright.llm.chat_template import (
    ChatTemplate,
    add_chat_digests,
    digest_input_columns,
)
from lendwright.llm.frames import ROW_BYTES
from lendwright.operators.joins import flag_known_keys
from lendwright.session import materialize, ship_package, write_scratch_table

# About a million tokens, so a conversation that fits in a model's context window is not split.
PART_BYTES = 4 << 20

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "said", "loss_sha256": "masked"}


def collect_turns(df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Group rows of `turn`, `role` and `text` into rows of `conv_id`, `part` and `turns`.

    A conversation of up to `part_bytes` becomes one row with a null `part`. A longer one is split
    into rows of at most that size plus one turn, with `part` increasing from 0, possibly with gaps.
    Turns are never split or dropped, and the parts do not depend on input order or partitioning.

    Null roles and texts become empty strings, and null IDs form one conversation. Rows without a
    turn number sort last, and ties are ordered by role and text. Duplicate rows are kept as
    duplicate turns. Other columns are ignored, and empty input returns no rows.
    """
    if part_bytes < 1:
        raise ValueError("a part needs at least one byte")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    message = F.struct(role.alias("role"), text.alias("text"))
    turns = df.select(
        # Wrap the ID in an array to make the join key null-safe.
        F.array("conv_id").alias("chat"),
        F.struct(
            F.isnull("turn").alias("unnumbered"), "turn", message.alias("said")
        ).alias("turn"),
        (F.octet_length(role).cast("long") + F.octet_length(text) + ROW_BYTES).alias(
            "size"
        ),
    )
    sizes = turns.groupBy("chat").agg(F.sum("size").alias("size"))
    long_chats = write_scratch_table(
        sizes.where(F.col("size") > part_bytes).select("chat")
    )
    null_part = F.lit(None).cast("long")
    if long_chats.isEmpty():
        return _collect_sorted_turns(turns, null_part)
    turns = flag_known_keys(turns, "chat", long_chats, "is_long", like=turns)
    long_chat_turns = _with_start_offsets(turns.where("is_long"))
    part = F.coalesce(F.floor(F.col("start") / part_bytes), F.lit(0))
    return _collect_sorted_turns(turns.where(~F.col("is_long")), null_part).union(
        _collect_sorted_turns(long_chat_turns, part)
    )


def conversation_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per conversation: `conv_id` and its full text's `add_chat_digests` columns.

    `chats` needs `conv_id` and `part` from `collect_turns`, plus `formatted` and `loss_spans`.
    Other columns are ignored. A null text in any part gives nulls for the conversation.

    Parts are parsed in parallel. Partial SHA-256 digests cannot be merged, so only the hashing step
    streams through a conversation's parts sequentially.
    """
    unsplit = chats.where(F.isnull("part")).select("conv_id", "formatted", "loss_spans")
    unsplit = add_chat_digests(unsplit, template).drop("formatted", "loss_spans")
    parts = chats.where(F.isnotnull("part")).select(
        "conv_id", "part", *digest_input_columns(template)
    )
    ship_package(chats.sparkSession)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = unsplit.schema.toNullable()
    return unsplit.union(
        sorted_parts.mapInArrow(
            partial(_digest_conversations, to_arrow_schema(schema)), schema
        )
    )


def _collect_sorted_turns(turns: DataFrame, part: Column) -> DataFrame:
    grouped = turns.groupBy(F.col("chat")[0].alias("conv_id"), part.alias("part"))
    return grouped.agg(F.sort_array(F.collect_list("turn"))["said"].alias("turns"))


def _with_start_offsets(turns: DataFrame) -> DataFrame:
    """Add `start`, the total size of a conversation's earlier turns, summed per range partition."""

    def preceding_size(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    # Break ties by source partition so that even identical turns can land in different ranges.
    sorted_turns = turns.withColumn("origin", F.spark_partition_id()).orderBy(
        "chat", "turn", "origin"
    )
    sorted_turns = materialize(sorted_turns.withColumn("range", F.spark_partition_id()))
    range_sizes = sorted_turns.groupBy("chat", "range").agg(F.sum("size").alias("size"))
    range_offset = preceding_size(Window.partitionBy("chat").orderBy("range"))
    local_offset = preceding_size(Window.partitionBy("chat", "range").orderBy("turn"))
    joined = sorted_turns.join(
        range_sizes.select("chat", "range", range_offset.alias("before")),
        ["chat", "range"],
    )
    return joined.withColumn("start", F.col("before") + local_offset)


def _digest_conversations(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **_aggregate_parts(parts)}], schema
        )


def _aggregate_parts(parts: Iterator[dict]) -> dict:
    counts = Counter()
    hashers = {name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS}
    for part in parts:
        if part["said"] is None:
            return {}
        counts.update({name: part[name] for name in _COUNT_COLUMNS})
        for name, source_col in _DIGEST_SOURCE_COLUMNS.items():
            hashers[name].update(part[source_col])
    return {**counts, **{name: hasher.hexdigest() for name, hasher in hashers.items()}}
