from __future__ import annotations

import math

import numpy as np
import pytest

from lendwright.llm.queries import embedding_neighbours
from lendwright.llm.sql import EMBEDDING_NEIGHBOURS_SQL
from lendwright.llm.vector_search import (
    nearest_neighbours,
    segment_lengths,
    segment_statistics,
)
from tests.llm.corpus import assert_matches_sql, make_df
from tests.support import assert_rows

INTEGER_VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_knn(queries, candidates, k, metric):
    ids = np.array([row[0] for row in candidates])
    matrix = np.array([row[1] for row in candidates])
    for query_id, vector in queries:
        is_euclidean = metric == "euclidean"
        scores = (
            np.square(matrix - vector).sum(axis=1) if is_euclidean else matrix @ vector
        )
        order = np.lexsort((ids, scores if is_euclidean else -scores))
        for rank, i in enumerate(order[ids[order] != query_id][:k], 1):
            yield query_id, rank, int(ids[i]), int(scores[i])


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize(("count", "block_components"), [(20_000, 1 << 21), (300, 200)])
def test_matches_brute_force_with_many_ties(spark, metric, count, block_components):
    rng = np.random.default_rng(5)
    base_vectors = np.repeat(rng.integers(-9, 10, (count, 2)), [8, 3], axis=1)
    vectors = base_vectors + rng.integers(0, 2, base_vectors.shape)
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(count).tolist(), vectors.tolist()))
    queries = make_df(spark, rows[:40], INTEGER_VECTORS_SCHEMA)
    candidates = make_df(spark, rows, INTEGER_VECTORS_SCHEMA)
    neighbours = nearest_neighbours(
        queries, candidates, 5, metric, block_components=block_components
    )
    assert_rows(neighbours, brute_force_knn(rows[:40], rows, 5, metric))


def test_distance_lower_bounds_tighten_with_finer_segments():
    left, right = np.random.default_rng(6).normal(size=(2, 500, 64))
    bounds = [
        np.square(
            segment_statistics(left, length) - segment_statistics(right, length)
        ).sum(axis=1)
        for length in [*segment_lengths(64), 1]
    ]
    assert segment_lengths(64) == [32, 8, 2]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert bounds[-1] == pytest.approx(np.square(left - right).sum(axis=1))


def test_edge_cases(spark):
    schema = "vec_id long, embedding array<double>, score string, row int"
    invalid_rows = [
        (None, [9.0]),
        (7, None),
        (8, [None, 9.0]),
        (9, [math.nan]),
        (10, [math.inf]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, 5.0]),
        *invalid_rows,
    ]
    queries = make_df(spark, [rows[0], rows[0], *invalid_rows], schema)
    expected = [(1, 1, 2, 0.5), (1, 2, 2, 0.5), (1, 3, 3, 0.0), (1, 4, 4, -1.0)]
    assert_rows(nearest_neighbours(queries, make_df(spark, rows, schema)), expected)


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [(1, [2**31 + 1]), (2, [2**31 + 3]), (3, [2**40]), (4, [-(2**40)])]
    neighbours = nearest_neighbours(
        make_df(spark, rows[:1], INTEGER_VECTORS_SCHEMA),
        make_df(spark, rows, INTEGER_VECTORS_SCHEMA),
    )
    product = (2**31 + 1) * (2**31 + 3)
    assert_rows(
        neighbours, [(1, 1, 3, 2**63 - 1), (1, 2, 2, product), (1, 3, 4, 1 - 2**63)]
    )


def test_empty_inputs(spark):
    empty_df = make_df(spark, [], INTEGER_VECTORS_SCHEMA)
    single_row_df = make_df(spark, [(1, [1])], INTEGER_VECTORS_SCHEMA)
    assert nearest_neighbours(empty_df, single_row_df).count() == 0
    assert nearest_neighbours(single_row_df, empty_df).count() == 0


def test_job_rounds_down_and_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (-100, [1.0, -0.0001]),
        (1, [0.5, 0.9999]),
        (2, [3e38, 0.0]),
        (3, [math.nan, 1.0]),
    ]
    rows += [(4, [-math.inf, 1.0]), (100, [None, 1.0]), (200, None)]
    vectors = make_df(spark, rows, "vec_id long, embedding array<float>")
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(-100, 1, 2, 2**63 - 1), (-100, 2, 1, 1024 * 512 - 1023)]
    assert_rows(embedding_neighbours(spark, str(tmp_path)), expected)


def test_job_matches_reference_sql(spark, medium_dir):
    neighbours = embedding_neighbours(spark, medium_dir)
    assert_matches_sql(neighbours, EMBEDDING_NEIGHBOURS_SQL, medium_dir)
