from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendwright.llm import counting
from lendwright.llm.arrays import to_list_array, balanced_slices, value_counts
from lendwright.llm.blocks import DocumentBlocks
from lendwright.llm.tokens import (
    normalize_code_points,
    lines,
    tokenize_alphanumeric,
    tokenize_whitespace,
    to_newline_terminated_bytes,
)
from tests.llm.corpus import make_df, random_text, split_words
from tests.support import assert_rows

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0😀,1 \t\n\x0b\r\x1c\xa0", max_size=40), max_size=6
)


def assert_same_tokens(actual, expected: list[list[str]]) -> None:
    """Assert that token counts match per text and that tokens map one-to-one to hashes."""
    assert np.diff(actual.offsets).tolist() == [len(tokens) for tokens in expected]
    flat_tokens = [token for tokens in expected for token in tokens]
    assert (
        len(set(zip(flat_tokens, actual.hashes)))
        == len(set(flat_tokens))
        == len(set(actual.hashes))
    )


@given(TEXTS)
@settings(deadline=None)
def test_word_and_line_tokenizers_match_python_reference(texts):
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    assert_same_tokens(
        tokenize_whitespace(batch), [split_words(text) for text in texts]
    )
    assert_same_tokens(
        lines(*to_newline_terminated_bytes(batch)),
        [(t or "").split("\n") for t in texts],
    )
    expected = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    assert_same_tokens(tokenize_alphanumeric(*normalize_code_points(batch)), expected)


@given(st.lists(st.integers(1, 50), max_size=30), st.integers(1, 80))
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(sizes, limit):
    parts = [sizes[part] for part in balanced_slices(np.array(sizes, int), limit)]
    assert [size for part in parts for size in part] == sizes
    assert all(part and sum(part[:-1]) <= limit for part in parts)


@pytest.mark.parametrize(
    "fan_out", [counting.FAN_OUT, 3], ids=["directly", "through relays"]
)
def test_each_block_receives_global_word_counts(spark, monkeypatch, fan_out):
    monkeypatch.setattr(counting, "FAN_OUT", fan_out)
    rng = random.Random(1)
    rows = [
        (doc_id, f"{random_text(rng, 20, 300)} {'common ' * 9}") for doc_id in range(60)
    ]
    rows += [(60, None), (61, "")]
    blocks = DocumentBlocks.of(make_df(spark, rows), block_bytes=1000)
    assert blocks.count > 10

    def with_counts(docs, packed_counts):
        words = tokenize_whitespace(docs["text"])
        counts = counting.unpack_totals(packed_counts)[
            np.unique(words.hashes, return_inverse=True)[1]
        ]
        return docs.append_column("counts", to_list_array(counts, words.offsets))

    counts_df = blocks.count_keys(
        lambda docs: value_counts(tokenize_whitespace(docs["text"]).hashes)
    )
    counts = Counter(word for _, text in rows for word in split_words(text))
    expected = [(*row, [counts[word] for word in split_words(row[1])]) for row in rows]
    assert_rows(blocks.rewrite(counts_df, with_counts, "counts array<long>"), expected)
    assert_rows(
        counts_df.groupBy().sum("key_share", "sum_share"),
        [(len(counts), counts.total())],
    )
