from __future__ import annotations

from collections import Counter

import pytest

from lendwright.llm.mixing import (
    MixtureConfig,
    weights_by_name,
    round_robin_weights,
    mix_sources,
    plan_mix,
    source_targets,
)
from lendwright.llm.queries import source_mix
from tests.llm.corpus import fetch, make_df, split_words
from tests.support import assert_rows, collect_row_counts

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES_SCHEMA = "source string, size long"
WEIGHTED_MIXTURE = MixtureConfig(
    round_robin_weights([3, 1, 2]), budget=1.5, max_repeats=2
)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # 1500 words at weights 3, 1, 2, 3. "B" is capped first; its excess then caps the null source.
    source_sizes = make_df(
        spark, [("a", 460), ("B", 10), (None, 270), ("é", 260)], SOURCE_SIZES_SCHEMA
    )
    expected = [
        ("B", 10, 20.0),
        ("a", 460, 420.0),
        ("é", 260, 520.0),
        (None, 270, 540.0),
    ]
    assert_rows(source_targets(source_sizes, WEIGHTED_MIXTURE), expected)


def test_budget_above_all_caps_is_left_unallocated(spark):
    source_sizes = make_df(spark, [("a", 10), ("b", 30), ("c", 5)], SOURCE_SIZES_SCHEMA)
    mixture = MixtureConfig(weights_by_name({"a": 1, "b": 1}), budget=9, max_repeats=2)
    assert_rows(
        source_targets(source_sizes, mixture),
        [("a", 10, 20.0), ("b", 30, 60.0), ("c", 5, 0.0)],
    )


def test_round_robin_weights_continue_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [f"s{i:03}" for i in range(200)] + [None]
    weighted = round_robin_weights([3, 1, 2])(
        make_df(spark, [(name,) for name in names[::-1]], "source string")
    )
    assert_rows(
        weighted, [(name, [3.0, 1.0, 2.0][i % 3]) for i, name in enumerate(names)]
    )


def test_copy_count_is_stochastically_rounded_sampling_rate(spark):
    docs = make_df(
        spark, [(n, "two words", "ab"[n % 2]) for n in range(8000)], SOURCE_DOCS_SCHEMA
    )
    mixture = MixtureConfig(weights_by_name({"a": 9, "b": 1}), budget=1.25)
    mixed = collect_row_counts(mix_sources(docs, mixture), "doc_id", "source", "copy")
    counts = Counter((source, copy) for _, source, copy in mixed)
    assert counts.pop(("a", 0)) == counts.pop(("a", 1)) == 4000
    assert counts == pytest.approx({("a", 2): 1000, ("b", 0): 1000}, rel=0.1)

    plan = plan_mix(docs.repartition(7), mixture).collect()
    assert mixed == Counter(
        (r.doc_id, r.source, copy) for r in plan for copy in range(r.copies)
    )


def test_skewed_source_is_spread_across_partitions_without_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    source_expr = "if(id % 3 = 0, NULL, string(id)) AS source"
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'word' AS text", source_expr)
    mixed = mix_sources(
        docs, MixtureConfig(round_robin_weights([1]), budget=1, max_repeats=1)
    )
    partition_sizes = collect_row_counts(mixed.selectExpr("spark_partition_id()"))
    assert partition_sizes.total() == 60_000
    assert max(partition_sizes.values()) < 60_000 / 5


def test_edge_cases_and_column_name_collisions(spark):
    long_text = "word " * 200_000
    rows = [
        (None, long_text, None),
        (1, "a b", "s"),
        (1, "a b", "s"),
        (2, None, "s"),
        (3, "", "silent"),
    ]
    docs = make_df(
        spark,
        [(*row, "x", 9) for row in rows],
        f"{SOURCE_DOCS_SCHEMA}, size string, copy int",
    )
    mixture = MixtureConfig(weights_by_name({}, others=1), budget=2, max_repeats=2)
    mixed = mix_sources(docs, mixture)
    assert mixed.columns == docs.columns
    assert_rows(mixed, [(*row, "x", copy) for row in rows[:4] for copy in (0, 1)])
    expected_plan = [(None, 200_000, 2), (1, 2, 2), (1, 2, 2), (2, 0, 2), (3, 0, 0)]
    assert_rows(plan_mix(docs, mixture), expected_plan, "doc_id", "size", "copies")


def test_empty_input(spark):
    assert (
        plan_mix(make_df(spark, [], SOURCE_DOCS_SCHEMA), WEIGHTED_MIXTURE).count() == 0
    )


def test_job_meets_source_targets_within_tolerance(spark, medium_dir):
    texts = dict(fetch(medium_dir, "SELECT doc_id, text FROM documents"))
    rows = source_mix(spark, medium_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        i: len(split_words(t)) for i, t in texts.items()
    }
    assert all(row.taken <= 2 * row.size for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        max_stddev = sum(row.size**2 for row in source_rows) ** 0.5 / 2
        assert abs(sum(row.taken for row in source_rows) - target) <= 3 * max_stddev
