"""Corpus-wide deduplication of repeated runs of lines, keeping the first occurrence.

Lines are identified by hash. A repeated run cannot contain a unique line, so documents are split
into segments of non-unique lines. A suffix array over those segments (see `suffix_array`) gives,
for each line, the longest run starting there that also occurs earlier.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    explode_indices,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    value_counts,
)
from lendwright.llm.blocks import BLOCK_BYTES, DocumentBlocks
from lendwright.llm.counting import unpack_totals
from lendwright.llm.suffix_array import longest_previous_factors
from lendwright.llm.tokens import (
    WORD_PATTERN,
    Tokens,
    lines,
    span_hashes,
    to_newline_terminated_bytes,
)
from lendwright.session import ScratchTables, materialize

# Shorter runs of rare lines may repeat by chance, so they are kept.
MIN_RUN_CHARS = 50

# A line that occurs this often, such as a header, footer or licence, is boilerplate at any length.
FREQUENT_COPIES = 3

_SUFFIX_COLUMNS = (
    "block long, at long, symbol long, ties long, remaining long, sequence long, origin long, "
    "needed long"
)


def remove_repeated_lines(
    docs: DataFrame,
    min_run_chars: int = MIN_RUN_CHARS,
    report: bool = True,
    block_bytes: int = BLOCK_BYTES,
    frequent_copies: int = FREQUENT_COPIES,
) -> DataFrame:
    """Remove from `text` every run of whole lines that also occurs earlier, unless short and rare.

    A duplicate run of one or more lines is removed if it has at least `min_run_chars` characters,
    excluding line feeds, or contains a frequent line: one that occurs at least `frequent_copies`
    times in the corpus and is not just ASCII whitespace.

    Lines are split on line feeds and must match exactly. Occurrences are ordered by `doc_id`, then
    by start position within the document, so the first occurrence of every line is kept. `report`
    adds `n_lines` (the original line count) and `removed_lines` (zero-based line numbers).

    Every row is returned. Null and empty texts are unchanged and have no lines; a text with all its
    lines removed becomes empty. Null IDs sort last. Ties between rows with the same ID are broken
    arbitrarily, so only one copy of a duplicate row keeps its text.
    """
    if min_run_chars < 1:
        raise ValueError("a run needs at least one character")
    blocks = DocumentBlocks.of(docs, block_bytes)
    counts = blocks.count_keys(
        lambda block: value_counts(
            lines(*to_newline_terminated_bytes(block["text"])).hashes
        )
    )
    with ScratchTables(docs.sparkSession) as scratch:
        build_suffixes = partial(_build_suffix_rows, min_run_chars, frequent_copies)
        suffixes = blocks.apply(counts, build_suffixes, _SUFFIX_COLUMNS)
        # Rebalance to avoid small files: most lines are unique, so each task outputs few rows.
        suffixes = scratch.write(suffixes.hint("rebalance", "block"))
        repeats = longest_previous_factors(suffixes.drop("needed"), scratch)
        repeats = repeats.join(
            suffixes.select("block", "at", "needed"), ["block", "at"]
        )
        repeats = materialize(repeats.filter("repeated >= needed").drop("needed"))
    report_schema = "n_lines long, removed_lines array<long>" if report else None
    return blocks.rewrite(
        repeats, partial(_remove_duplicate_lines, report), report_schema
    )


def _line_char_offsets(content: np.ndarray, line_tokens: Tokens) -> np.ndarray:
    """Return the character offset of each line and of the end, excluding line feeds."""
    continuation_positions = np.flatnonzero(content & 0xC0 == 0x80)
    starts = np.append(line_tokens.starts, len(content))
    return (
        starts
        - np.searchsorted(continuation_positions, starts)
        - np.arange(len(starts))
    )


def _filter_nonblank_lines(
    content: np.ndarray, line_tokens: Tokens, line_indices: np.ndarray
) -> np.ndarray:
    """Return the subset of `line_indices` whose lines contain at least one word."""
    selected_lines = to_binary_array(
        content, np.append(line_tokens.starts, len(content))
    ).take(line_indices)
    return line_indices[
        pc.match_substring_regex(selected_lines, WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ]


def _build_suffix_rows(
    min_run_chars: int,
    frequent_copies: int,
    block: int,
    docs: pa.Table,
    counted: pa.Table,
) -> pa.Table:
    """Build one suffix row per line of each segment that could contain a removable run.

    A run starting at that line is removed if at least `needed` of its lines repeat.
    """
    content, text_offsets = to_newline_terminated_bytes(docs["text"])
    line_tokens = lines(content, text_offsets)
    counts = unpack_totals(counted)[
        np.unique(line_tokens.hashes, return_inverse=True)[1]
    ]
    doc_indices = offsets_to_row_indices(line_tokens.offsets)
    segment_offsets = run_offsets(doc_indices, counts > 1)
    segment_indices = offsets_to_row_indices(segment_offsets)
    # Treat a frequent line as meeting the minimum run length on its own.
    lengths = np.diff(_line_char_offsets(content, line_tokens))
    lengths[
        _filter_nonblank_lines(
            content, line_tokens, np.flatnonzero(counts >= frequent_copies)
        )
    ] = min_run_chars
    char_offsets = lengths_to_offsets(lengths)
    meets_min_length = np.diff(char_offsets[segment_offsets]) >= min_run_chars
    line_indices = np.flatnonzero((counts > 1) & meets_min_length[segment_indices])
    segment_hashes = span_hashes(
        line_tokens.hashes, segment_offsets[:-1], segment_offsets[1:]
    )
    return pa.table(
        {
            "block": np.full(len(line_indices), block),
            "at": line_indices,
            "symbol": line_tokens.hashes[line_indices].view(np.int64),
            "ties": counts[line_indices],
            "remaining": segment_offsets[segment_indices[line_indices] + 1]
            - line_indices,
            "sequence": segment_hashes[segment_indices[line_indices]].view(np.int64),
            "origin": docs["doc_id"].cast(pa.int64()).take(doc_indices[line_indices]),
            "needed": np.searchsorted(
                char_offsets, char_offsets[line_indices] + min_run_chars
            )
            - line_indices,
        }
    )


def _remove_duplicate_lines(
    report: bool, docs: pa.Table, repeats: pa.Table
) -> pa.Table:
    texts = docs["text"]
    content, text_offsets = to_newline_terminated_bytes(texts)
    line_tokens = lines(content, text_offsets)
    run_starts = repeats["at"].to_numpy()
    run_ends = np.zeros(len(line_tokens.hashes), np.int64)
    run_ends[run_starts] = run_starts + repeats["repeated"].to_numpy()
    is_removed = np.maximum.accumulate(run_ends) > np.arange(len(run_ends))

    line_sizes = line_tokens.ends - line_tokens.starts + 1
    retained_sizes = row_sums(line_sizes * ~is_removed, line_tokens.offsets)
    retained_texts = to_binary_array(
        content[np.repeat(~is_removed, line_sizes)], lengths_to_offsets(retained_sizes)
    )
    trimmed_texts = (
        pc.binary_slice(retained_texts, 0, -1).view(pa.string()).cast(texts.type)
    )
    cleaned_texts = pc.if_else(texts.is_valid(), trimmed_texts, texts)
    docs = docs.set_column(docs.column_names.index("text"), "text", cleaned_texts)
    if not report:
        return docs

    line_counts = np.diff(line_tokens.offsets)
    removed_lines = to_list_array(
        explode_indices(line_counts)[1][is_removed],
        lengths_to_offsets(is_removed)[line_tokens.offsets],
    )
    docs = docs.append_column(
        "n_lines", pa.array(line_counts * (np.diff(text_offsets) > 1))
    )
    return docs.append_column("removed_lines", removed_lines)
