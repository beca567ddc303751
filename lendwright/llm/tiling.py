"""Greedy string tiling by running Karp-Rabin matching (Wise, 1993).

The longest common run of tokens becomes a tile, and its tokens are marked in both texts. The process
repeats on the unmarked tokens. Tiles can appear in any order, so a passage still matches after its
parts have been reordered.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from lendwright.llm.arrays import lengths_to_offsets
from lendwright.llm.tokens import GOLDEN_RATIO_64

_INVERSE_BASE = pow(GOLDEN_RATIO_64, -1, 2**64)


class Tile(NamedTuple):
    pattern_at: int
    text_at: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Return tiles of at least `min_length` tokens, longest first. Tokens are 64-bit hashes.

    Ties are broken by earliest start in the pattern, then in the text. Binary search on the match
    length avoids O(len(pattern) * len(text)) cost, even for repetitive texts.
    """
    pattern_seq = _HashedSequence(pattern)
    text_seq = _HashedSequence(text)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            pattern_seq.windows(length)[1], text_seq.windows(length)[1]
        ).any()

    tiles: list[Tile] = []
    length = min(len(pattern), len(text))
    while length >= min_length and not has_no_match(min_length):
        if has_no_match(length):
            length = (
                min_length
                - 1
                + bisect_left(range(min_length, length), True, key=has_no_match)
            )
        tiles += _mark_matches(pattern_seq, text_seq, length)
        length -= 1
    return tiles


class _HashedSequence:
    """A token sequence with a marked-token mask and prefix sums for Karp-Rabin window hashes."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.full(len(tokens), GOLDEN_RATIO_64, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(tokens), _INVERSE_BASE, np.uint64).cumprod()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all unmarked windows of `length` tokens."""
        cum_marked = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cum_marked[length:] == cum_marked[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        # Existing tiles are at least as long as this window, so any overlap includes an endpoint.
        return not (self.marked[start] or self.marked[start + length - 1])


def _mark_matches(
    pattern: _HashedSequence, text: _HashedSequence, length: int
) -> list[Tile]:
    pattern_starts, pattern_hashes = pattern.windows(length)
    text_starts, text_hashes = text.windows(length)
    in_pattern = np.isin(text_hashes, pattern_hashes)
    starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for start, window_hash in zip(
        text_starts[in_pattern].tolist(), text_hashes[in_pattern].tolist()
    ):
        starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        candidates = starts_by_hash.get(window_hash)
        while candidates and pattern.is_free(start, length):
            text_start = candidates.popleft()
            pattern_span = slice(start, start + length)
            text_span = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.tokens[pattern_span] == text.tokens[text_span]).all()
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
