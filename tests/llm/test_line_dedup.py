from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from lendwright.llm import suffix_array
from lendwright.llm.line_dedup import (
    FREQUENT_COPIES,
    MIN_RUN_CHARS,
    remove_repeated_lines,
)
from lendwright.llm.queries import deduplicate_document_lines
from lendwright.llm.suffix_array import longest_previous_factors, sort_suffixes
from lendwright.session import ScratchTables, ship_package
from tests.llm.corpus import fetch, make_df, random_text, split_words
from tests.support import assert_rows

SUFFIXES_SCHEMA = "block long, at long, symbol long, ties long, remaining long, sequence long, origin long"


def brute_force_dedup(rows, min_run_chars: int, frequent_copies: int = FREQUENT_COPIES):
    """Yield (doc_id, text, removed line indices) by comparing each suffix with all earlier ones."""
    counts = Counter(line for _, text in rows for line in text.split("\n"))
    frequent = {
        line for line in counts if counts[line] >= frequent_copies and split_words(line)
    }
    suffixes_by_first_line: dict[str, list] = {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for pos, line in enumerate(lines):
            candidates = suffixes_by_first_line.setdefault(line, [])
            run = max(
                (commonprefix([lines[pos:], suffix]) for suffix in candidates),
                key=len,
                default=[],
            )
            if sum(map(len, run)) >= min_run_chars or frequent.intersection(run):
                removed.update(range(pos, pos + len(run)))
            candidates.append(lines[pos:])
        retained_lines = [line for pos, line in enumerate(lines) if pos not in removed]
        yield doc_id, "\n".join(retained_lines), sorted(removed)


def test_suffix_array_and_longest_previous_factors_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_array, "ROWS_PER_SALT", 5)
    ship_package(spark)
    rng = random.Random(16)
    symbols = [-(2**62), -1, 5, 2**62]
    sequences = [
        rng.choices(symbols, [8, 4, 1, 1], k=rng.randint(1, 14)) for _ in range(40)
    ]
    sequences += [
        sequences[0],
        sequences[1][1:],
        [5] * 16,
        [5] * 15 + [-1],
        [-1, 5] * 7,
    ]
    suffixes = {
        (block, pos): seq[pos:]
        for block, seq in enumerate(sequences)
        for pos in range(len(seq))
    }
    symbol_counts = Counter(suffix[0] for suffix in suffixes.values())
    rows = [
        (
            block,
            pos,
            suffix[0],
            symbol_counts[suffix[0]],
            len(suffix),
            sequences.index(sequences[block]),
            block,
        )
        for (block, pos), suffix in suffixes.items()
    ]
    sorted_suffixes = sorted(suffixes.values())
    input_suffixes = list(suffixes.values())
    match_lengths = [
        max(
            (len(commonprefix([suffix, other])) for other in input_suffixes[:i]),
            default=0,
        )
        for i, suffix in enumerate(input_suffixes)
    ]
    with ScratchTables(spark) as scratch:
        table = scratch.write(make_df(spark, rows, SUFFIXES_SCHEMA))
        expected_ranks = [
            (*key, sorted_suffixes.index(suffix)) for key, suffix in suffixes.items()
        ]
        assert_rows(
            sort_suffixes(table, scratch), expected_ranks, "block", "at", "rank"
        )
        expected_factors = [
            (*key, length) for key, length in zip(suffixes, match_lengths)
        ]
        assert_rows(
            longest_previous_factors(table, scratch, slice_width=5), expected_factors
        )


# These thresholds classify all, some and none of the repeated lines as frequent.
@pytest.mark.parametrize("copies", [FREQUENT_COPIES, 101, 1000])
def test_removed_lines_match_brute_force(spark, copies):
    rng = random.Random(17)
    choices = ["", "a", "éé", "ccc", "dddd"]

    def generate_line() -> str:
        return random_text(rng, 1) if rng.random() < 0.1 else rng.choice(choices)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(2, 12))) for _ in range(80)
    ]
    rows = list(zip(rng.sample(range(1000), 90), texts + texts[:10]))
    docs = make_df(spark, rows)
    cleaned = remove_repeated_lines(
        docs, min_run_chars=9, block_bytes=1500, frequent_copies=copies
    )
    assert_rows(
        cleaned, brute_force_dedup(rows, 9, copies), "doc_id", "text", "removed_lines"
    )


def test_long_repeat_writes_few_scratch_files(spark, monkeypatch):
    files, original_write = [], ScratchTables.write

    def write_and_track_files(scratch, df):
        table = original_write(scratch, df)
        files.extend(table.inputFiles())
        return table

    monkeypatch.setattr(ScratchTables, "write", write_and_track_files)
    shared = "\n".join(f"line {i}" for i in range(1023))
    rows = [(1, f"{shared}\na"), (2, f"{shared}\nb"), (3, "a"), (4, "b")]
    cleaned = remove_repeated_lines(make_df(spark, rows))
    assert_rows(cleaned, [rows[0], (2, "b"), *rows[2:]], "doc_id", "text")
    assert len(files) <= 12


def test_repeats_ending_near_pass_boundaries_match_brute_force(spark, configure):
    # Disable partition coalescing so that values with the same rank span several slices.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ship_package(spark)
    shared = random.Random(19).choices([-7, 3], [9, 1], k=290)
    lengths = (15, 16, 17, 32, 255, 256, 257, 273, 290)
    sequences = [
        shared[:length] + tail for length in lengths for tail in ([], [-9], [8, 3])
    ]
    sequences += [[-7] * 40, [-7] * 300, [8, *shared]]
    suffixes = [
        (seq_id, seq[pos:])
        for seq_id, seq in enumerate(sequences)
        for pos in range(len(seq))
    ]
    symbol_counts = Counter(suffix[0] for _, suffix in suffixes)
    rows, expected, trie = [], [], {}
    for pos, (seq_id, suffix) in enumerate(suffixes):
        rows.append(
            (0, pos, suffix[0], symbol_counts[suffix[0]], len(suffix), seq_id, seq_id)
        )
        node, length = trie, 0
        for symbol in suffix:
            length += symbol in node
            node = node.setdefault(symbol, {})
        expected.append((0, pos, length))
    with ScratchTables(spark) as scratch:
        assert_rows(
            longest_previous_factors(
                scratch.write(make_df(spark, rows, SUFFIXES_SCHEMA)), scratch
            ),
            expected,
        )


def test_frequent_short_footer_is_kept_only_in_first_document(spark):
    # Synthetic 30-character footer.
    footer = "(c) Example Press, do not copy"
    rows = [(doc_id, f"body {doc_id}\n{footer}") for doc_id in range(60)]
    cleaned = remove_repeated_lines(make_df(spark, reversed(rows)), block_bytes=50)
    expected = [
        (*rows[0], []),
        *[(doc_id, f"body {doc_id}", [1]) for doc_id in range(1, 60)],
    ]
    assert_rows(cleaned, expected, "doc_id", "text", "removed_lines")


def test_removes_blank_and_rare_short_lines_only_in_runs_with_frequent_line(spark):
    rows = [
        (1, "é\n\nmenu\na\n\n \t\r\nb\nYes."),
        (2, "é\n\nmenu\nc\n\n \t\r\nd\nYes."),
        (3, "e\n\n \t\r\né"),
    ]
    expected = [
        (*rows[0], []),
        (2, "c\n\n \t\r\nd\nYes.", [0, 1, 2]),
        (3, "e\n\n \t\r", [3]),
    ]
    cleaned = remove_repeated_lines(make_df(spark, rows))
    assert_rows(cleaned, expected, "doc_id", "text", "removed_lines")


def test_edge_cases_and_column_name_collisions(spark):
    long_text = random_text(random.Random(18), 200_000)
    notice = "n" * MIN_RUN_CHARS
    rows = [
        (None, f"own\n{long_text}"),
        (5, f"{long_text}\nshort"),
        (6, "short\n"),
        *[(7, notice)] * 2,
        (8, f"{notice}\nmiddle\n{notice}\n{notice} "),
        *[(9, None), (10, None), (11, ""), (12, "")],
    ]
    schema = "doc_id long, text string, n_lines string, at int"
    cleaned = remove_repeated_lines(
        make_df(spark, [(*row, "mine", 3) for row in rows], schema)
    )
    assert cleaned.columns == ["doc_id", "text", "at", "n_lines", "removed_lines"]
    expected = [
        (None, "own", 3, 2, [1]),
        (5, f"{long_text}\nshort", 3, 2, []),
        (6, "short\n", 3, 2, []),
        (7, notice, 3, 1, []),
        (7, "", 3, 1, [0]),
        (8, f"middle\n{notice} ", 3, 4, [0, 2]),
        *[(*row, 3, 0, []) for row in rows[-4:]],
    ]
    assert_rows(cleaned, expected)


def test_empty_input(spark):
    assert remove_repeated_lines(make_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    rows = fetch(small_dir, "SELECT doc_id, text FROM documents")
    cleaned = deduplicate_document_lines(spark, small_dir)
    assert_rows(
        cleaned,
        brute_force_dedup(rows, MIN_RUN_CHARS),
        "doc_id",
        "text",
        "removed_lines",
    )
