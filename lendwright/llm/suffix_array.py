"""Distributed suffix array construction and repeat detection over many symbol sequences.

The input has one row per suffix:

- `block` and `at` form its address; the next symbol in the sequence is at `at + 1`.
- `symbol` is its first symbol, a 64-bit hash, and `ties` estimates how many suffixes share it.
- `remaining` is its length, and `sequence` is a hash of the full sequence.
- `origin` is any sortable value. Together with the address, it defines the order of occurrence.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendwright.operators.joins import SALTS_PER_PARTITION, union_all
from lendwright.operators.ordered import first_per_group
from lendwright.session import ScratchTables, get_shuffle_partitions

# Each pass multiplies the sorted prefix length by this factor, equivalent to four doublings. Every
# pass incurs shuffle and file overhead, no matter how few suffixes remain.
PREFIX_GROWTH = 16

# Minimum target number of rows per salt bucket when salting tied suffixes.
ROWS_PER_SALT = 200

# LCP intervals are resolved within slices of this many ranks, then this many slices, and so on.
SLICE_WIDTH = 4096

_ADDRESS = ["block", "at"]
_EARLINESS = ["origin", *_ADDRESS]


def longest_previous_factors(
    suffixes: DataFrame, scratch: ScratchTables, slice_width: int = SLICE_WIDTH
) -> DataFrame:
    """Compute `repeated`, the length of each suffix's longest prefix that also occurs earlier."""
    # Deduplicate identical sequences, then identical suffixes, keeping the earliest occurrence.
    # Later duplicates are repeats over their full length.
    occurrence_order = [F.asc_nulls_last(name) for name in _EARLINESS]
    deduped = scratch.write(
        first_per_group(suffixes, ["sequence", "remaining"], occurrence_order)
    )
    ranked = sort_suffixes(deduped, scratch)
    earliest = F.struct(
        F.isnull("origin").alias("unplaced"), *_EARLINESS, "remaining", "ranks"
    )
    distinct = scratch.write(
        ranked.groupBy("rank")
        .agg(F.min(earliest).alias("earliest"), F.count("*").alias("ties"))
        .select("rank", "ties", "earliest.*")
    )
    lcp = longest_common_prefixes(distinct, ranked)
    suffix_array = (
        distinct.select("rank", *_EARLINESS)
        .join(lcp, "rank", "left")
        .fillna({"common": 0})
    )
    repeat_lengths = _resolve_lcp_intervals(
        suffix_array, deduped.count(), scratch, slice_width
    )
    return suffixes.join(repeat_lengths, _ADDRESS, "left").select(
        *_ADDRESS, F.coalesce("repeated", "remaining").alias("repeated")
    )


def sort_suffixes(suffixes: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add `rank`, the number of smaller suffixes, by prefix doubling (Manber and Myers, 1993).

    Each pass performs several doublings by comparing tuples of ranks instead of pairs
    (Dementiev et al., 2008). `ranks` holds the first symbol, then the ranks at prefix lengths 16,
    256, etc. It ends once the suffix has a unique rank or is shorter than the prefix length.
    """
    unsorted = suffixes.withColumns(
        {
            "rank": F.lit(0),
            "next": _lookahead_ranks(F.col("symbol"), 1),
            "ranks": F.array("symbol"),
        }
    )
    ranked = _break_ties(unsorted.drop("symbol", "sequence"), scratch)
    finished, span = [], PREFIX_GROWTH
    while True:
        is_tied = (F.col("ties") > 1) & (F.col("remaining") >= span)
        is_needed = F.col("is_needed")
        # Keep a resolved suffix in the working set while a preceding tied suffix may need its rank.
        lookahead_cols = {
            "next": F.when(is_tied, _lookahead_ranks(F.col("rank"), span)),
            "is_needed": F.max(is_tied).over(_sequence_window()),
        }
        ranked = scratch.write(ranked.withColumns(lookahead_cols))
        finished.append(ranked.filter(~is_needed))
        if (tied := ranked.filter(is_tied)).isEmpty():
            return union_all(finished).drop("next", "is_needed")
        ranked = union_all(
            [_break_ties(tied, scratch), ranked.filter(is_needed & ~is_tied)]
        )
        span *= PREFIX_GROWTH


def longest_common_prefixes(distinct: DataFrame, ranked: DataFrame) -> DataFrame:
    """Compute `common`, the LCP length of each distinct suffix and its predecessor by `rank`.

    Ranks with no common prefix are omitted. Each pair skips the longest spans with matching ranks,
    then is compared again at the next shorter span length, once per sort pass.
    """
    cols = ["remaining", "ranks", *_ADDRESS]
    previous = distinct.select(
        (F.col("rank") + F.col("ties")).alias("rank"), *_alias_with_suffix(cols, "a")
    )
    pairs = (
        previous.join(distinct.select("rank", *_alias_with_suffix(cols, "b")), "rank")
        .filter(F.col("ranks_a")[0] == F.col("ranks_b")[0])
        .withColumns(
            {"common": F.lit(0), "limit": F.least("remaining_a", "remaining_b")}
        )
    )
    rank_matches = F.zip_with("next_a", "next_b", lambda a, b: a.eqNullSafe(b))
    # Addresses past the end of a suffix belong to another sequence.
    matching_spans = F.when(
        F.col("common") < F.col("limit"), F.array_position(rank_matches, False) - 1
    )
    num_passes = ranked.agg(F.max(F.size("ranks") - 1)).first()[0] or 0
    for level in reversed(range(num_passes)):
        span = PREFIX_GROWTH**level
        rank = F.coalesce(F.get("ranks", level), "rank")
        tied = ranked.withColumn("next", _lookahead_ranks(rank, span)).filter(
            F.size("ranks") > level + 1
        )
        for side in "ab":
            # Avoid a broadcast join: the rank tuples are far larger than their source files.
            lookahead = tied.select(
                *_alias_with_suffix(["next", *_ADDRESS], side)
            ).hint("merge")
            pairs = pairs.join(
                lookahead, [f"{name}_{side}" for name in _ADDRESS], "left"
            )
        pairs = pairs.withColumn("skip", F.coalesce(matching_spans, F.lit(0)) * span)
        updates = {
            name: F.col(name) + F.col("skip") for name in ("common", "at_a", "at_b")
        }
        pairs = pairs.withColumns(updates).drop("next_a", "next_b")
    return pairs.select("rank", "common")


def _alias_with_suffix(names: list[str], side: str) -> list[Column]:
    return [F.col(name).alias(f"{name}_{side}") for name in names]


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("block", F.col("at") + F.col("remaining")).orderBy("at")


def _lookahead_ranks(rank: Column, span: int) -> Column:
    """Return the ranks of each suffix's leading spans, up to `PREFIX_GROWTH` of them."""
    ranks = [
        F.lead(rank, span * step).over(_sequence_window())
        for step in range(1, PREFIX_GROWTH)
    ]
    return F.array_compact(F.array(rank, *ranks))


def _break_ties(suffixes: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Increment each `rank` by the number of suffixes with the same rank and a smaller `next`.

    Ranks can be heavily skewed, and `next` can range from constant to unique within a rank. To
    handle both cases, rows are salted and counts are first summed within range partitions of `next`.
    """
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(suffixes.sparkSession)
    num_salts = F.least(F.ceil(F.col("ties") / ROWS_PER_SALT), F.lit(max_salts))
    salted = suffixes.withColumn("salt", F.pmod(F.xxhash64(*_ADDRESS), num_salts)).drop(
        "ties"
    )
    join_keys = ["rank", "next", "salt"]
    partition_keys = ["rank", "slice"]
    # Spark resamples range boundaries on every evaluation, so materialize the partition IDs.
    counts = scratch.write(
        salted.groupBy("rank", "next")
        .agg(F.count("*").alias("ties"), F.collect_set("salt").alias("salts"))
        .repartitionByRange("rank", "next")
        .withColumn("slice", F.spark_partition_id())
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("ties").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("ties")

    # Give each partition a leading row, with null `next`, holding the count from earlier partitions.
    partition_offsets = (
        counts.groupBy(*partition_keys)
        .agg(F.sum("ties").alias("ties"))
        .withColumn(
            "ties", count_preceding(Window.partitionBy("rank").orderBy("slice"))
        )
        .filter(F.col("ties") > 0)
    )
    rank_increments = (
        union_all([counts, partition_offsets])
        .withColumn(
            "rise",
            count_preceding(
                Window.partitionBy(*partition_keys).orderBy(F.asc_nulls_first("next"))
            ),
        )
        .select("rank", "next", F.explode("salts").alias("salt"), "rise", "ties")
    )
    rank = F.col("rank") + F.col("rise")
    return (
        salted.join(rank_increments.hint("merge"), join_keys)
        .withColumns({"rank": rank, "ranks": F.array_append("ranks", rank)})
        .drop("next", "salt", "rise")
    )


def _resolve_lcp_intervals(
    suffix_array: DataFrame, ranks: int, scratch: ScratchTables, slice_width: int
) -> DataFrame:
    """Compute the length of the longest prefix each distinct suffix shares with an earlier one.

    An LCP interval is a maximal range of the suffix array whose neighbours all share d symbols. It
    holds every occurrence of a repeat of length d. Intervals are resolved bottom-up: when two
    subranges merge, their earliest suffixes are compared, and the later one's longest repeat has
    length d. Each slice leaves at most two suffixes per depth unresolved, and these carry over to
    a wider slice.
    """
    suffix_array = suffix_array.withColumn("repeated", F.lit(None).cast("long"))
    resolved, width = [], 1
    while not resolved or width < ranks:
        width *= slice_width
        is_last_pass = width >= ranks
        pass_result = scratch.write(
            suffix_array.groupBy(
                F.floor(F.col("rank") / width).alias("slice")
            ).applyInArrow(
                lambda table: _resolve_slice_intervals(table, is_last_pass),
                suffix_array.schema,
            )
        )
        resolved.append(
            pass_result.filter(F.isnotnull("repeated")).select(*_ADDRESS, "repeated")
        )
        suffix_array = pass_result.filter(F.isnull("repeated"))
    return union_all(resolved)


def _resolve_slice_intervals(table: pa.Table, is_last_pass: bool) -> pa.Table:
    table = table.sort_by("rank")
    occurrence_order = pc.sort_indices(
        table, [(name, "ascending") for name in _EARLINESS]
    )
    occurrence_ranks = pc.sort_indices(occurrence_order).to_pylist()
    lcp = table["common"].to_pylist()
    repeat_lengths = [0 if is_last_pass else None] * len(table)
    stack: list[int] = []
    for row, next_lcp in enumerate([*lcp[1:], 0 if is_last_pass else math.inf]):
        while stack and lcp[row] >= max(next_lcp, lcp[stack[-1]]):
            depth, outer_depth = lcp[row], lcp[stack[-1]]
            row, later_row = sorted(
                (row, stack.pop()), key=occurrence_ranks.__getitem__
            )
            repeat_lengths[later_row], lcp[row] = depth, outer_depth
        stack.append(row)
    result = table.drop_columns(["common", "repeated"])
    result = result.append_column("common", pa.array(lcp, pa.int64()))
    return result.append_column("repeated", pa.array(repeat_lengths, pa.int64()))
