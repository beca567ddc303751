"""Tests that compare the ordered, graph and similarity operators with brute-force results."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwright.operators import chains
from lendwright.operators import pairs as pairs_module
from lendwright.operators.chains import reachable
from lendwright.operators.graphs import ancestors, bipartite_rank, connected_components
from lendwright.operators.ordered import (
    accumulate,
    repeat_in_order,
    repeat_rows,
    with_range_buckets,
)
from lendwright.operators.pairs import (
    overlapping_sets,
    pairs_by_signature,
    similar_sets,
    pairs_within_one_edit,
)
from tests.event_log import logged_tasks
from tests.support import assert_rows, collect_rows


@pytest.fixture
def draw():
    return random.Random(7)


def memberships(spark, sets: dict[str, set[str]]):
    rows = [(item, element) for item, elements in sets.items() for element in elements]
    return spark.createDataFrame(rows, "item string, element string")


def test_range_buckets_are_balanced_despite_outlier(spark):
    df = spark.range(999).union(spark.range(10**18, 10**18 + 1))
    sizes = dict(
        with_range_buckets(df, F.col("id"), 4, "slice")
        .groupBy("slice")
        .count()
        .collect()
    )
    assert sorted(sizes) == [0, 1, 2, 3]
    assert max(sizes.values()) <= 300


def test_accumulate_matches_running_total(spark, draw):
    rows = [
        (draw.choice(["hot"] * 6 + ["cold", None]), i, draw.randrange(9))
        for i in range(300)
    ]
    expected, totals = [], {}
    for key, position, value in rows:
        expected.append((key, position, value, totals.get(key)))
        totals[key] = totals.get(key, 0) + value
    df = spark.createDataFrame(
        draw.sample(rows, 300), "key string, at long, value long"
    )
    sort_key = F.floor(F.col("at") / 7)
    aggregations = {"before": (F.sum, F.col("value"))}
    assert_rows(accumulate(df, ["key"], sort_key, aggregations, ties=["at"]), expected)


def test_accumulate_splits_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    id_col = F.col("id")
    df = spark.range(60_000).withColumn("key", F.when(id_col % 2 == 1, id_col % 1000))
    counts_df = accumulate(df, ["key"], id_col, {"earlier": (F.sum, F.lit(1))})
    expected = [(n, n // (1000 if n % 2 else 2) or None) for n in range(60_000)]
    assert_rows(counts_df.drop("key"), expected)
    assert (
        counts_df.filter("key IS NULL")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 3
    )


def test_rows_are_repeated_across_pages(spark):
    repeated_df = repeat_rows(spark.range(-1, 9), F.col("id"), page=3)
    assert_rows(repeated_df, [(count, i) for count in range(9) for i in range(count)])


def test_repeated_rows_stay_in_order_across_pages(spark):
    repeated_df = repeat_in_order(spark.range(8, -1, -1), F.col("id"), ["id"], page=3)
    assert collect_rows(repeated_df) == [
        (count, i) for count in range(9) for i in range(count)
    ]


@pytest.mark.parametrize(
    "sources_of",
    [
        pytest.param(lambda node: [node - 1], id="one unbroken chain"),
        pytest.param(lambda node: [node - 1] * (node != 900), id="a broken chain"),
        pytest.param(lambda node: [node - 2, node - 4], id="two ladders"),
        pytest.param(
            lambda node: range(node - 40, node, 2) if node < 400 else [], id="dense"
        ),
    ],
)
def test_reachability_across_tasks(spark, sources_of):
    edges = [(None, 0)] + [
        (source, node) for node in range(1, 2000) for source in sources_of(node)
    ]
    visited = {None}
    for source, target in edges:
        if source in visited:
            visited.add(target)
    edges_df = spark.createDataFrame(
        [("K1", *edge) for edge in edges], "c string, s long, t long"
    )
    reachable_df = reachable(edges_df, links_per_task=len(edges) // 4)
    assert_rows(reachable_df, [(node,) for node in visited - {None}])


def test_reachability_of_long_chain_within_one_range(spark):
    node = F.col("id")
    edges_df = spark.range(9000).select(F.lit("K1"), F.when(node > 0, node - 1), node)
    assert_rows(reachable(edges_df.filter(node != 7000)), zip(range(7000)))


def test_reachability_across_forty_ranges_takes_two_recursion_levels(
    spark, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        chains, "reachable", lambda *args: calls.append(1) or reachable(*args)
    )
    node = F.col("id")
    sources = F.explode_outer(F.when(node > 0, F.array(node - 1, node - 2)))
    edges_df = spark.range(10_000).select(F.lit("K1"), sources, node)
    assert chains.reachable(edges_df, 500).count() == 10_000
    assert len(calls) == 2


def test_root_nodes_and_short_chains_skip_python_traversal(spark, monkeypatch):
    monkeypatch.delattr(chains, "_sweep")
    edges = [
        ("K1", None, 1),
        ("K1", None, 2),
        ("K1", 1, 2),
        ("K2", None, 3),
        ("K2", 3, 4),
    ]
    edges_df = spark.createDataFrame([*edges, ("K3", 5, 6)], "c string, s long, t long")
    assert_rows(reachable(edges_df, links_per_task=2), [(1,), (2,), (3,), (4,)])


def test_connected_components_of_long_path_and_star_graphs(spark, draw):
    path = draw.sample(range(1000, 1400), 400)
    edges = [*itertools.pairwise(path), *((99, leaf) for leaf in range(50)), (77, 77)]
    expected = [(node, 1000) for node in range(1001, 1400)]
    expected += [(node, 0) for node in [*range(1, 50), 99]]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_ancestors_of_long_path_ending_in_cycle(spark):
    parents = {node: node + 1 for node in range(20)} | {20: 14, 30: 30, 40: 41, 41: 40}
    expected = []
    for node in parents:
        visited = [node]
        while parents[visited[-1]] not in visited:
            visited.append(parents[visited[-1]])
            expected.append((node, visited[-1], len(visited) - 1))
    assert_rows(
        ancestors(spark.createDataFrame(parents.items(), "a long, b long")), expected
    )


def test_bipartite_rank_is_within_tolerance_of_exact_solution(spark, draw):
    edges = {(draw.randrange(40), draw.randrange(30)) for _ in range(90)}
    edges |= {(0, link) for link in range(30)} | {(item, 0) for item in range(40)}
    edges |= {
        (item, 100 + item + step) for item in range(39, 60) for step in (0, 1)
    } | {(60, 199)}
    incidence = np.zeros((61, 200))
    incidence[tuple(zip(*edges))] = 1
    transition = (incidence / np.maximum(incidence.sum(0), 1)) @ (
        incidence.T / incidence.sum(1)
    )
    exact_scores = np.linalg.solve(np.eye(61) - 0.85 * transition, np.full(61, 0.15))

    edges_df = spark.createDataFrame(edges, "item long, link long")
    ranked = sorted(bipartite_rank(edges_df, 0.85, 0.001, edges_per_shard=8).collect())
    assert [row["degree"] for row in ranked] == incidence.sum(1).tolist()
    assert [row["score"] for row in ranked] == pytest.approx(exact_scores, rel=0.001)


def test_tiling_generates_each_pair_once(spark):
    df = spark.range(41).withColumn("signature", F.col("id") < 40)
    pairs_df = pairs_by_signature(df, "signature", "id", tile_rows=7)
    assert_rows(pairs_df, itertools.combinations(range(40), 2), "id_a", "id_b")


def test_pairs_require_at_least_one_row_matching_condition(spark):
    df = spark.range(30).withColumn("signature", F.lit(0))
    pairs_df = pairs_by_signature(df, "signature", "id", F.col("id") >= 20, tile_rows=7)
    expected = [(a, b) for a in range(20, 30) for b in range(30) if b < 20 or a < b]
    assert_rows(pairs_df, expected, "id_a", "id_b")


def test_pairs_within_one_edit_match_brute_force(spark):
    texts = [
        "".join(letters)
        for n in range(1, 5)
        for letters in itertools.product("aé", repeat=n)
    ]
    rows = list(enumerate(itertools.product("xy", texts + texts[:5])))

    def edit_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        costs = edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
        return min(*costs, edit_distance(a[1:], b[1:]) + (a[0] != b[0]))

    expected = [
        (id_a, id_b, edit_distance(a, b))
        for (id_a, (group_a, a)), (id_b, (group_b, b)) in itertools.combinations(
            rows, 2
        )
        if group_a == group_b and edit_distance(a, b) <= 1
    ]
    df = spark.createDataFrame(
        [(n, *row) for n, row in rows], "id long, at string, text string"
    )
    assert_rows(pairs_within_one_edit(df, "at", "id", "text"), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, draw, threshold):
    words = [f"w{i}" for i in range(40)]
    sets = {}
    for size, variant in itertools.product(range(1, 31), range(6)):
        base_words = draw.sample(words[:size], max(size - variant, 1))
        sets[f"{size}-{variant}"] = {*base_words, *draw.sample(words, variant % 3)}
    expected = [
        (a, b, similarity)
        for a, b in itertools.combinations(sorted(sets), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    df = (
        memberships(spark, sets)
        .groupBy("item")
        .agg(F.collect_set("element").alias("words"))
    )
    assert_rows(similar_sets(df, "item", "words", threshold), expected)


@pytest.mark.parametrize(
    ("min_overlap", "common_above"), [(1, 0), (3, 0), (3, 20), (4, 10)]
)
def test_overlaps_are_exact_with_frequent_element_pruning(
    spark, draw, min_overlap, common_above
):
    sets = {
        f"K{book}": {
            f"C{member}" for member in range(25) if draw.random() < 2 / (member + 2.5)
        }
        for book in range(70)
    }
    expected = [
        (a, b, overlap, overlap / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b])) >= min_overlap
    ]
    df = memberships(spark, sets)
    assert_rows(
        overlapping_sets(df, "item", "element", min_overlap, common_above), expected
    )


def test_shuffle_records_per_task_stay_bounded_with_many_pairs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pairs_module, "PAIRS_MADE_PER_TASK", 5000, raising=False)
    monkeypatch.setattr(pairs_module, "PAIRS_COUNTED_PER_TASK", 5000, raising=False)
    # Each of 100 members has 48 unique books plus two shared by all, giving 122,500 pairs.
    sets = {
        f"K{member}-{book}": {f"C{member}"}
        for member in range(100)
        for book in range(48)
    }
    sets |= {book: {f"C{member}" for member in range(100)} for book in "AB"}
    sets = {book: {*readers, f"only-{book}"} for book, readers in sets.items()}
    with logged_tasks(spark, tmp_path) as tasks:
        overlaps_df = overlapping_sets(memberships(spark, sets), "item", "element", 2)
        assert_rows(overlaps_df, [("A", "B", 100, 100 / 102)])
    records_written = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ]
    records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    assert max(records_written + records_read) < 20_000
