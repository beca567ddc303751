from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import make_df
from tests.support import collect_row_counts, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
ITEMS_SCHEMA = "item_id long, text string"


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text in a synthetic language."""
    syllables = "ka lo mi tu ne sa ri".split()
    return " ".join("".join(rng.choices(syllables, k=4)) for _ in range(num_words))


def write_input_tables(spark, data_dir, rows, benchmark_rows) -> str:
    rows = [(*row, row[1] and len(row[1]) or 0, "mine") for row in rows]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, benchmark_rows, ITEMS_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows(spark, tmp_path):
    rng = random.Random(21)
    original, footer, question, body = (
        generate_text(rng, count) for count in (200, 20, 20, 30)
    )
    clean_rows = [
        (doc_id, generate_text(rng, 50), "aa", f"s{doc_id % 3}")
        for doc_id in range(10, 40)
    ]
    clean_rows += [
        (None, generate_text(rng, 60_000), None, None),
        (1, original, "aa", "s0"),
    ]
    clean_rows += [
        (2, f"{generate_text(rng, 9)}\n{footer}", "aa", "s0"),
        (3, f"{body}\n{footer}", "aa", "s0"),
    ]
    dropped_by_stage = [
        [(4, None, "aa", "s0"), (5, "", "aa", "s0"), (6, "12 34", "aa", "s0")],
        [(7, original, "aa", "s1"), (1, original, "aa", "s0")],
        [(8, f"{original} kalo", "aa", "s1")],
        [(9, f"{generate_text(rng, 40)} {question}", "aa", "s2")],
    ]
    rows = clean_rows + [row for dropped in dropped_by_stage for row in dropped]
    data_dir = write_input_tables(spark, tmp_path, rows, [(0, question)])
    mixed = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    for i, (name, _) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        expected = clean_rows + [
            row for dropped in dropped_by_stage[i + 1 :] for row in dropped
        ]
        assert (
            stage_df.schema
            == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        )
        assert sorted(collect_rows(stage_df, "doc_id"), key=str) == sorted(
            (r[:1] for r in expected), key=str
        )
    assert collect_rows(stage_df.filter("doc_id = 3")) == [
        (3, body, "aa", "s0", len(body), "mine")
    ]
    assert set(collect_rows(mixed.drop("copy"))) == set(collect_rows(stage_df))
    assert set(collect_rows(mixed, "copy")) == {(0,), (1,)}


@pytest.mark.parametrize(
    ("name", "wordless", "repeated"),
    [
        ("language_id", 0, 2),
        ("line_dedup", 0, 1),
        ("ngram_jaccard_join", 2, 1),
        ("benchmark_decontamination", 2, 2),
        ("mix_sources", 2, 2),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(
    spark, tmp_path, name, wordless, repeated
):
    text = generate_text(random.Random(22), 30)
    rows = [(None, None, None, None, None, None), (1, "", "aa", None, 0, "mine")]
    rows.append((None, text, "aa", None, len(text), "mine"))
    stage = dict(corpus_pipeline.STAGES)[name]
    stage_df = stage(
        spark,
        make_df(spark, rows * 2, DOCUMENTS_SCHEMA),
        write_input_tables(spark, tmp_path, [], []),
    )
    counts = collect_row_counts(
        stage_df.filter("copy = 0").drop("copy") if name == "mix_sources" else stage_df
    )
    assert [counts[row] for row in rows] == [wordless, wordless, repeated]


def test_empty_inputs(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [])).count()
        == 0
    )
