"""Compute corpus-wide totals for the keys of each document block.

Joining one row per n-gram to a table of counts would shuffle many times the size of the text, and
frequent n-grams would skew a few tasks. Instead, a block sends each of its keys once, packed into
one request row per hash range, and receives the totals in the same order.

Keys are 64-bit hashes. There are about as many ranges as blocks, so each range holds about one
block's worth of data. Beyond `FAN_OUT` blocks, a row would hold only a few keys and a hot key would
still arrive from every block. In that case, relays pre-aggregate what a group of blocks sends to a
wide range and repartition it into narrower ranges. No task has more than `FAN_OUT` senders.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendwright.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    run_offsets,
)
from lendwright.session import materialize

FAN_OUT = 8192

# Most counts fit in one byte. This sentinel marks a count stored separately in the `large` column.
LARGE = 255

QUESTIONS = "block long, receiver long, small binary, large binary, keys binary"

# Across all rows, `key_share` sums to the number of keys with a positive total, and `sum_share` to
# the total of all counts.
ANSWERS = "block long, receiver long, small binary, large binary, key_share long, sum_share long"


@dataclass(frozen=True)
class ShuffleStage:
    """One shuffle stage: senders form `groups`, each with one receiver for each of `ranges`."""

    groups: int
    ranges: int
    fan_out: int

    @classmethod
    def of(cls, num_blocks: int) -> ShuffleStage:
        """Create the first stage for the given number of blocks."""
        num_stages = 1
        while FAN_OUT**num_stages < num_blocks:
            num_stages += 1
        fan_out = max(math.ceil(num_blocks ** (1 / num_stages)), 1)
        return cls(fan_out ** (num_stages - 1), fan_out, fan_out)

    @property
    def onward(self) -> ShuffleStage:
        return ShuffleStage(
            self.groups // self.fan_out, self.ranges * self.fan_out, self.fan_out
        )

    def ask(
        self, block: int, group: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build a block's requests (`QUESTIONS`) from its distinct ascending keys and their counts."""
        range_ids = ((keys >> 32) * self.ranges >> 32).view(np.int64)
        offsets = run_offsets(range_ids)
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, block),
                "receiver": group % self.groups * self.ranges + range_ids[offsets[:-1]],
                **_pack_counts(counts, offsets),
                "keys": to_binary_array(keys, offsets),
            }
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Compute the responses (`ANSWERS`) for all blocks and materialize them in shared storage."""

        def aggregate_counts(requests: pa.Table) -> pa.Table:
            _, inverse, totals = _merge_counts(requests)
            return _build_response(
                requests, totals[inverse], np.count_nonzero(totals), totals.sum()
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            (keys, _, subtotals), relay_id = (
                _merge_counts(requests),
                requests["receiver"][0].as_py(),
            )
            return self.onward.ask(relay_id, relay_id // self.ranges, keys, subtotals)

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            shares = (
                responses[name].to_numpy().sum() for name in ("key_share", "sum_share")
            )
            return _build_response(
                requests, unpack_totals(responses)[_merge_counts(requests)[1]], *shares
            )

        if self.groups == 1:
            responses_df = requests_df.groupBy("receiver").applyInArrow(
                aggregate_counts, ANSWERS
            )
        else:
            by_relay = materialize(requests_df, release_shuffles=True).groupBy(
                "receiver"
            )
            next_stage_df = self.onward.answer(
                by_relay.applyInArrow(forward_requests, QUESTIONS)
            )
            responses_df = by_relay.cogroup(
                next_stage_df.groupBy("block")
            ).applyInArrow(route_responses, ANSWERS)
        return materialize(responses_df, release_shuffles=True)


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode one block's responses into totals, in the order of its keys."""
    return _unpack_counts(responses.sort_by("receiver"))


def _merge_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each requested key's index among them, and their summed counts."""
    keys, inverse = np.unique(
        from_binary_array(requests["keys"], np.uint64)[0], return_inverse=True
    )
    return (
        keys,
        inverse,
        np.bincount(inverse, _unpack_counts(requests)).astype(np.int64),
    )


def _build_response(
    requests: pa.Table, totals: np.ndarray, key_share: int, sum_share: int
) -> pa.Table:
    is_first_row = np.arange(len(requests)) == 0
    return pa.table(
        {
            "block": requests["block"],
            "receiver": requests["receiver"],
            **_pack_counts(totals, from_binary_array(requests["small"], np.uint8)[1]),
            "key_share": is_first_row * key_share,
            "sum_share": is_first_row * sum_share,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    is_large = counts >= LARGE
    return {
        "small": to_binary_array(np.minimum(counts, LARGE).astype(np.uint8), offsets),
        "large": to_binary_array(
            counts[is_large].astype(np.int64), lengths_to_offsets(is_large)[offsets]
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = from_binary_array(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == LARGE] = from_binary_array(rows["large"], np.int64)[0]
    return counts
