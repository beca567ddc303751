"""Detect documents that contain a benchmark's test items, even with passages reordered.

Documents and items are joined on seeds, which are short word n-grams. A pair whose shared seeds
could cover enough of the item is verified by greedy tiling (see `tiling`), and the document leaks
the item if the tiles meet that threshold. The seeds are broadcast, so the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendwright.llm.arrays import explode_indices, row_sums, run_offsets, value_counts
from lendwright.llm.frames import (
    iter_row_chunks,
    map_texts,
    with_struct_fields,
    temp_column_name,
)
from lendwright.llm.tiling import greedy_tiles
from lendwright.llm.tokens import (
    Tokens,
    normalize_code_points,
    ngram_hashes,
    tokenize_alphanumeric,
)
from lendwright.session import materialize

# `spans` locate the tiles in the document, as 0-based, end-exclusive code point offsets.
LEAKS_TYPE = "array<struct<coverage: double, item_id: long, spans: array<struct<start: long, end: long>>>>"


@dataclass(frozen=True)
class OverlapConfig:
    """An item leaks when tiles of `min_words` or more cover at least `min_coverage` of its words.

    The benchmark is broadcast in chunks of about `index_characters`. Each chunk takes one pass over
    the corpus; chunking does not affect the result.
    """

    min_words: int = 4
    min_coverage: float = 0.5
    index_characters: int = 8 << 20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError("a tile needs a word, and the coverage must lie in (0, 1]")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`, the items found in `text` by descending coverage.

    `benchmark` needs `item_id` and `text` columns. Words are runs of letters and digits, and
    matching ignores case, whitespace and punctuation. Null or empty texts have no leaks, and items
    shorter than `min_words` never match. Items are deduplicated. Ties in coverage are ordered by
    `item_id`, nulls first.
    """
    leaks_col = temp_column_name()

    def with_sort_key(leak: Column) -> Column:
        return F.struct((-leak["coverage"]).alias("gap"), leak.alias("leak"))

    leaks = F.transform(
        F.array_sort(F.transform(leaks_col, with_sort_key)), lambda pair: pair["leak"]
    )
    new_fields = F.struct(
        (F.size(leaks_col) > 0).alias("contaminated"), leaks.alias("leaks")
    )
    return with_struct_fields(
        _with_leaks(docs, benchmark, config, leaks_col), new_fields
    ).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that `find_leaks` would flag, leaving the columns unchanged."""
    leaks_col = temp_column_name()
    return (
        _with_leaks(docs, benchmark, config, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


class SeedIndex:
    """Tokenized benchmark items and an inverted index from seeds to items.

    Items often share a template, whose seeds would pair every document containing it with all of
    those items. To avoid this, an item's most frequent seeds are pruned, provided they cannot reach
    the coverage threshold on their own. Every leak therefore still has a seed in the index.
    """

    def __init__(self, items: Sequence[Row], config: OverlapConfig):
        words = tokenize_alphanumeric(
            *normalize_code_points(
                pa.array([item.text for item in items], pa.large_string())
            )
        )
        self.width = config.min_words
        self.ids = [item.item_id for item in items]
        self.words = words.hashes
        self.offsets = words.offsets
        # Round first so floating-point error cannot push a product such as 0.55 * 20 up to 12 words.
        self.needed = np.ceil(
            (np.diff(words.offsets) * config.min_coverage).round(9)
        ).astype(int)

        item_idx, ends, seeds = _hash_seed_ngrams(words, self.width)
        _, inverse, counts = np.unique(seeds, return_inverse=True, return_counts=True)
        seed_freqs = counts[inverse]
        cutoffs, self.left_out = self._cutoffs(ends, seed_freqs)
        is_indexed = seed_freqs <= cutoffs[item_idx]
        order = np.lexsort((item_idx[is_indexed], seeds[is_indexed]))
        item_idx = item_idx[is_indexed][order]
        seeds = seeds[is_indexed][order]

        postings = run_offsets(seeds, item_idx)
        self.items = item_idx[postings[:-1]]
        self.repeats = np.diff(postings)
        self.starts = run_offsets(seeds[postings[:-1]])
        self.seeds = seeds[postings[self.starts[:-1]]]
        # Nearly all lookups miss, so prefilter them cheaply with a table of seed hash prefixes.
        self.shift = 64 - (16 * len(self.seeds) + 1).bit_length()
        self.is_likely = np.zeros(1 << 64 - self.shift, bool)
        self.is_likely[self.seeds >> self.shift] = True

    def _cutoffs(
        self, ends: np.ndarray, seed_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per item, the frequency above which seeds are pruned and how many words they cover."""
        max_freqs = np.zeros(len(self.words), np.int64)
        for lag in range(self.width):
            max_freqs[ends - lag] = np.maximum(max_freqs[ends - lag], seed_freqs)
        item_idx, positions = explode_indices(np.diff(self.offsets))
        is_at_threshold = positions == self.needed[item_idx] - 1
        cutoffs = np.zeros(len(self.ids), np.int64)
        cutoffs[item_idx[is_at_threshold]] = max_freqs[
            np.lexsort((-max_freqs, item_idx))
        ][is_at_threshold]
        return cutoffs, row_sums(max_freqs > cutoffs[item_idx], self.offsets)

    def candidates(self, words: Tokens) -> Iterator[tuple[int, int]]:
        """Return the (text, item) index pairs whose shared seeds could meet the coverage threshold."""
        text_idx, _, seeds = _hash_seed_ngrams(words, self.width)
        probe_idx = np.flatnonzero(self.is_likely[seeds >> self.shift])
        seed_idx = np.searchsorted(self.seeds, seeds[probe_idx]).clip(
            max=len(self.seeds) - 1
        )
        hits, _ = value_counts(
            (text_idx[probe_idx] << 32 | seed_idx)[
                self.seeds[seed_idx] == seeds[probe_idx]
            ]
        )
        text_idx, seed_idx = hits >> 32, hits & 0xFFFFFFFF
        hit_idx, positions = explode_indices(
            self.starts[seed_idx + 1] - self.starts[seed_idx]
        )
        postings = self.starts[seed_idx[hit_idx]] + positions
        pairs, inverse = np.unique(
            text_idx[hit_idx] << 32 | self.items[postings], return_inverse=True
        )
        texts, items = pairs >> 32, pairs & 0xFFFFFFFF
        max_covered = self.left_out[items] + self.width * np.bincount(
            inverse, self.repeats[postings]
        )
        is_candidate = max_covered >= self.needed[items]
        return zip(texts[is_candidate].tolist(), items[is_candidate].tolist())

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = tokenize_alphanumeric(*normalize_code_points(texts))
        leaks_by_text = [[] for _ in range(len(texts))]
        for text_idx, item_idx in self.candidates(words):
            word_slice = slice(words.offsets[text_idx], words.offsets[text_idx + 1])
            pattern = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            tiles = greedy_tiles(pattern, words.hashes[word_slice], self.width)
            if (covered := sum(tile.length for tile in tiles)) >= self.needed[item_idx]:
                # Skip the space that normalization prepends to the text.
                text_start = words.bounds[text_idx] + 1
                starts, ends = (
                    words.starts[word_slice] - text_start,
                    words.ends[word_slice] - text_start,
                )
                spans = sorted(
                    (starts[pos], ends[pos + length - 1]) for _, pos, length in tiles
                )
                leaks_by_text[text_idx].append(
                    (covered / len(pattern), self.ids[item_idx], spans)
                )
        return leaks_by_text


def _hash_seed_ngrams(
    words: Tokens, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, last word index and hash of every n-gram of `width` words."""
    text_idx, positions = explode_indices(np.diff(words.offsets))
    ends = np.flatnonzero(positions >= width - 1)
    return text_idx[ends], ends, ngram_hashes(words.hashes, words.offsets, width)[ends]


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, leaks_col: str
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    arrow_type = to_arrow_type(DataType.fromDDL(LEAKS_TYPE))
    for chunk_idx, chunk in enumerate(iter_row_chunks(items, config.index_characters)):
        index = docs.sparkSession.sparkContext.broadcast(SeedIndex(chunk, config))
        leaks = map_texts(
            partial(_match_leaks, index, arrow_type), LEAKS_TYPE, F.col("text")
        )
        if chunk_idx:
            docs = materialize(docs)
            leaks = F.concat(leaks_col, leaks)
        docs = docs.withColumn(leaks_col, leaks)
    return docs


def _match_leaks(
    index: Broadcast, arrow_type: pa.DataType, texts: pa.Array
) -> pa.Array:
    return pa.array(index.value.leaks(texts), arrow_type)
