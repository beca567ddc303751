"""Tokenize batches of texts into words or lines, each identified by a 64-bit content hash.

Null texts are treated as empty. Two distinct tokens collide with probability 2 ** -64.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendwright.llm.arrays import (
    explode_indices,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    row_sums,
)

Texts = pa.Array | pa.ChunkedArray

# Word regex for Spark and DuckDB. Matches the same words as `tokenize_whitespace`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = ord(" ")

# Unicode has no letters or digits at or above this code point.
LETTER_CODE_POINT_LIMIT = 0x40000

# 2 ** 64 divided by the golden ratio: an odd multiplier that spreads small numbers evenly.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """A tokenized batch. `starts` and `ends` index the text buffer; texts begin at `bounds`."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def tokenize_whitespace(texts: Texts) -> Tokens:
    """Lowercase ASCII letters and split on ASCII whitespace. Positions are byte offsets."""
    content, text_offsets = to_newline_terminated_bytes(pc.ascii_lower(texts))
    is_space = (content == SPACE) | ((content >= ord("\t")) & (content <= ord("\r")))
    return _build_tokens(content, text_offsets, *_find_runs(~is_space))


def tokenize_alphanumeric(code_points: np.ndarray, text_offsets: np.ndarray) -> Tokens:
    """Split `normalize_code_points` output into alphanumeric runs. Positions are code point offsets."""
    return _build_tokens(code_points, text_offsets, *_find_runs(code_points != SPACE))


def lines(content: np.ndarray, text_offsets: np.ndarray) -> Tokens:
    """Split `to_newline_terminated_bytes` output into lines, excluding the newlines.

    Positions are byte offsets.
    """
    ends = np.flatnonzero(content == ord("\n"))
    return _build_tokens(
        content, text_offsets, np.concatenate([[0], ends + 1])[:-1], ends
    )


def to_newline_terminated_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Append a newline to each text and return the concatenated UTF-8 bytes and text offsets."""
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    terminated = pc.binary_join_element_wise(texts.fill_null(empty), empty, newline)
    return from_binary_array(terminated, np.uint8)


def normalize_code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points and text offsets, padding each text with a space on both sides.

    Letters are lowercased, and anything other than a letter, mark or digit is replaced with a space.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace')} " for text in encoded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_offsets = lengths_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )
    return _build_normalization_table().take(code_points, mode="clip"), text_offsets


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each token, using fewer than `n` tokens at the start of a text."""
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngrams = hashes
    for _ in range(n - 1):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[text_starts] = GOLDEN_RATIO_64
        ngrams = mix64(prefix_hashes) + hashes
    return ngrams


def span_hashes(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each `content[start:end]` span in eight-byte chunks."""
    padded = np.concatenate([content.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(content.nbytes + 1, "<u8", padded, strides=(1,))
    byte_lengths = (ends - starts) * content.itemsize
    num_chunks = byte_lengths // 8 + 1
    span_idx, chunk_idx = explode_indices(num_chunks)
    bytes_left = byte_lengths[span_idx] - 8 * chunk_idx
    values = uint64_view[starts[span_idx] * content.itemsize + 8 * chunk_idx]
    values &= _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    return row_sums(
        mix64(values + (bytes_left + 1).view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(num_chunks),
    )


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _build_tokens(
    content: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Tokens:
    hashes = span_hashes(content, starts, ends)
    return Tokens(
        hashes, np.searchsorted(starts, text_offsets), starts, ends, text_offsets
    )


@cache
def _build_normalization_table() -> np.ndarray:
    def normalize(character: str) -> int:
        return (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else SPACE
        )

    return np.fromiter(
        map(normalize, map(chr, range(LETTER_CODE_POINT_LIMIT))),
        np.uint32,
        LETTER_CODE_POINT_LIMIT,
    )
