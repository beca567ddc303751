from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from lendwright.llm.arrays import mix64
from lendwright.llm.decontamination import (
    OverlapConfig,
    SeedIndex,
    drop_contaminated,
    find_leaks,
)
from lendwright.llm.queries import detect_benchmark_contamination
from lendwright.llm.tiling import greedy_tiles
from tests.llm.corpus import fetch, make_df, random_text
from tests.support import assert_rows, collect_rows

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(1, 3), max_size=30)


def brute_force_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern = [*pattern, "end"]
    text = [*text, "stop"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                length = 0
                while pattern[pattern_start + length] == text[text_start + length]:
                    length += 1
                best = max(
                    best,
                    (pattern_start, text_start, length),
                    key=lambda match: match[2],
                )
        pattern_start, text_start, length = best
        if length < min_length:
            return tiles
        pattern[pattern_start : pattern_start + length] = ["end"] * length
        text[text_start : text_start + length] = ["stop"] * length
        tiles.append(best)


@given(TOKENS, TOKENS, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert greedy_tiles(*hashes, min_length) == brute_force_tiles(
        pattern, text, min_length
    )


@pytest.mark.parametrize("overlap", [OverlapConfig(2, 0.75), OverlapConfig(3, 0.5)])
def test_seed_join_has_no_false_negatives(overlap):
    rng = random.Random(13)
    template = "which of these"
    items = [f"{template} {random_text(rng, rng.randrange(12), 6)}" for _ in range(25)]
    texts = [f"{random_text(rng, rng.randrange(30), 6)} {template}" for _ in range(40)]
    index = SeedIndex(
        [Row(item_id=i, text=item) for i, item in enumerate(items)], overlap
    )
    for text, leaks in zip(texts, index.leaks(pa.array(texts))):
        item_tiles = [
            brute_force_tiles(item.split(), text.split(), overlap.min_words)
            for item in items
        ]
        coverages = [
            sum(t[2] for t in tiles) / len(item.split())
            for tiles, item in zip(item_tiles, items)
        ]
        expected = [
            (coverage, i)
            for i, coverage in enumerate(coverages)
            if coverage >= overlap.min_coverage
        ]
        assert [leak[:2] for leak in leaks] == expected


def test_shared_template_generates_no_candidates():
    rng = random.Random(14)
    template = "which of the following is true"
    items = [
        Row(item_id=i, text=f"{template} {random_text(rng, 10)}") for i in range(100)
    ]
    assert np.diff(SeedIndex(items, OverlapConfig()).starts).max() == 1


@pytest.mark.parametrize("index_characters", [1 << 20, 100])
def test_handles_reordered_partial_and_edge_case_text(spark, index_characters):
    # A synthetic benchmark question, split into two five-word halves.
    first = "Über which river does the"
    second = "old stone bridge run today"
    item = f"{first} {second}?"
    items = [(7, item), (7, item), (None, first), (8, None), (9, "too few words")]
    padding = random_text(random.Random(15), 200_000)
    rows = [
        (1, f"😀 {second.upper()}. Or: über which “river” does\nthe"),
        *[(None, f"{padding} {second}")] * 2,
        (3, "old stone bridge run, too few words"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_df(
        spark,
        [(*row, "mine") for row in rows],
        "doc_id long, text string, leaks string",
    )
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    overlap = OverlapConfig(index_characters=index_characters)
    trailing_spans = [(len(padding) + 1, len(padding) + 1 + len(second))]
    expected = [
        (1, True, [(1.0, None, [(34, 61)]), (1.0, 7, [(2, 28), (34, 61)])]),
        *[(None, True, [(0.5, 7, trailing_spans)])] * 2,
        *[(doc_id, False, []) for doc_id in (3, 4, 5)],
    ]
    assert_rows(find_leaks(docs_df, benchmark_df, overlap).drop("text"), expected)
    assert_rows(
        drop_contaminated(docs_df, benchmark_df, overlap),
        [(*row, "mine") for row in rows[3:]],
    )


def test_handles_empty_input(spark):
    rows = [(1, "a b c d e")]
    assert (
        find_leaks(make_df(spark, []), make_df(spark, rows, ITEMS_SCHEMA)).count() == 0
    )
    assert_rows(
        drop_contaminated(make_df(spark, rows), make_df(spark, [], ITEMS_SCHEMA)), rows
    )


def test_job_flags_all_verbatim_matches_and_few_other_documents(spark, medium_dir):
    sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim_ids = set(fetch(medium_dir, sql))
    flagged_ids = set(
        collect_rows(
            detect_benchmark_contamination(spark, medium_dir).filter("contaminated"),
            "doc_id",
        )
    )
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) <= 1.25 * len(verbatim_ids)
