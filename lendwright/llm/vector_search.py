"""Exact nearest neighbour search with coarse-to-fine pruning on segment statistics.

Split two vectors into segments of n components, each with mean m and standard deviation s. Their
squared distance is at least the sum of n * ((m - m') ** 2 + (s - s') ** 2) over the segments, and
the bound tightens as segments shrink (Hwang et al., "A Fast Nearest Neighbor Search Algorithm by
Nonlinear Embedding", 2012). The statistics preserve a vector's norm, so they also give an upper
bound on the inner product. Only pairs that pass at every resolution are scored exactly.

Queries and candidates are both partitioned into blocks, and each pair of blocks is one unit of
work. Neither side is broadcast or collected, and per-task memory does not grow with input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lendwright.llm.arrays import explode_indices, run_offsets
from lendwright.operators.ordered import top_per_group
from lendwright.session import ship_package

Metric = Literal["inner_product", "euclidean"]

# Target number of vector components per block.
BLOCK_COMPONENTS = 1 << 21

# Batch sizes within a pair of blocks. Pruning cannot start until a query has a top-k threshold,
# so the first candidates are processed in smaller batches.
QUERY_BATCH_SIZE = 256
FIRST_BATCH_SIZE = 256
CANDIDATE_BATCH_SIZE = 2048

# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering them.
DENSE_FRACTION = 0.02

# Bounds are relaxed by this fraction of the squared norms, well above any rounding error.
ROUNDING_MARGIN = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: Metric = "inner_product",
    skip_own_id: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product (descending) or the squared Euclidean distance (ascending). Ties are broken by smallest
    `vec_id`. If both sides hold integers, scores are exact longs that saturate on overflow. With
    `skip_own_id`, candidates with the same id as the query are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Queries are deduplicated, and distinct vectors that share a query id
    are ranked separately; candidates are not deduplicated. A query returns fewer than `k` rows if
    there are not enough candidates.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean"
        )
    spark = queries.sparkSession
    ship_package(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries = (
        _filter_valid_vectors(queries, dtype)
        .distinct()
        .withColumn("key", F.xxhash64("vec_id", "embedding"))
    )
    candidates = _filter_valid_vectors(candidates, dtype)

    query_blocks = _block_count(queries, block_components)
    min_candidate_blocks = math.ceil(
        spark.sparkContext.defaultParallelism / query_blocks
    )
    candidate_blocks = max(
        _block_count(candidates, block_components), min_candidate_blocks
    )
    # Salt the hash with the partition id so that even identical rows can spread across blocks.
    salted_hash = F.xxhash64("vec_id", "embedding", F.spark_partition_id())
    query_side = queries.withColumn("row", F.pmod("key", F.lit(query_blocks)))
    candidate_side = candidates.withColumn(
        "column", F.pmod(salted_hash, F.lit(candidate_blocks))
    )
    query_side = query_side.withColumn(
        "column", _explode_range(candidate_blocks)
    ).groupBy("row", "column")
    candidate_side = candidate_side.withColumn(
        "row", _explode_range(query_blocks)
    ).groupBy("row", "column")

    search = _TopKSearch(k, metric == "euclidean", skip_own_id)
    block_top_k = query_side.cogroup(candidate_side).applyInArrow(
        lambda left, right: search.in_blocks(left, right),
        f"query_id long, key long, vec_id long, score {dtype}",
    )
    score_order = F.asc("score") if search.by_distance else F.desc("score")
    top_k = top_per_group(block_top_k, ["query_id", "key"], [score_order, "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return the mean and standard deviation of each `length`-sized segment, times sqrt(length)."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


def segment_lengths(dim: int) -> list[int]:
    """Return segment lengths from coarse to fine, decreasing by a factor of 4 down to 2."""
    lengths = [2]
    while 4 * lengths[0] < dim:
        lengths.insert(0, 4 * lengths[0])
    return lengths


def _filter_valid_vectors(vectors: DataFrame, dtype: str) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{dtype}>").alias("embedding"),
    )
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return vectors.filter(F.isnotnull("vec_id") & is_finite)


def _block_count(vectors: DataFrame, block_components: int) -> int:
    num_rows, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return max(math.ceil(num_rows * (dim or 1) / block_components), 1)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    components: np.ndarray
    squared_lengths: np.ndarray
    statistics: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> _Vectors:
        values = pc.list_flatten(table["embedding"]).to_numpy()
        components = np.zeros((len(table), dim), values.dtype)
        components[
            explode_indices(pc.list_value_length(table["embedding"]).to_numpy())
        ] = values
        squared_norms = np.square(components, dtype=float).sum(axis=1)
        statistics = [
            segment_statistics(components, length) for length in segment_lengths(dim)
        ]
        return cls(table["vec_id"].to_numpy(), components, squared_norms, statistics)


@dataclass(frozen=True)
class _TopKSearch:
    """Top-k search over a block pair. Distances are negated internally, so higher is always better."""

    k: int
    by_distance: bool
    skip_own_id: bool

    def in_blocks(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        chunks = [*queries["embedding"].chunks, *candidates["embedding"].chunks]
        dim = max(pc.max(pc.list_value_length(batch)).as_py() or 1 for batch in chunks)
        first = candidates[:CANDIDATE_BATCH_SIZE]
        rest = candidates[CANDIDATE_BATCH_SIZE:]
        batches = [
            *_iter_batches(first, FIRST_BATCH_SIZE),
            *_iter_batches(rest, CANDIDATE_BATCH_SIZE),
        ]
        candidate_batches = [_Vectors.of(batch, dim) for batch in batches]
        empty_scores = pc.list_flatten(queries["embedding"])[:0].to_numpy()
        rows = [np.zeros(0, np.int64)]
        ids = [np.zeros(0, np.int64)]
        scores = [empty_scores]
        for batch_idx, batch in enumerate(_iter_batches(queries, QUERY_BATCH_SIZE)):
            query_batch = _Vectors.of(batch, dim)
            top_k = (rows[0], ids[0], scores[0])
            for candidate_batch in candidate_batches:
                top_k = self._improve(top_k, query_batch, candidate_batch)
            rows.append(top_k[0] + batch_idx * QUERY_BATCH_SIZE)
            ids.append(top_k[1])
            scores.append(top_k[2])
        query_keys = queries.select(["vec_id", "key"])
        scores = np.concatenate(scores)
        columns = [*query_keys.take(np.concatenate(rows)).columns, np.concatenate(ids)]
        output_scores = -scores if self.by_distance else scores
        return pa.table(
            [*columns, output_scores], ["query_id", "key", "vec_id", "score"]
        )

    def _improve(self, top_k: tuple, queries: _Vectors, candidates: _Vectors) -> tuple:
        """Merge a candidate batch into each query's top `k` (query row, candidate id, score)."""
        rows, _, scores = top_k
        thresholds = np.full(len(queries.ids), -np.inf)
        is_kth = explode_indices(np.diff(run_offsets(rows)))[1] == self.k - 1
        thresholds[rows[is_kth]] = scores[is_kth]
        new_rows, columns = self.survivors(queries, candidates, thresholds)
        new_scores = self._exact(queries, candidates, new_rows, columns)
        qualifies = new_scores >= thresholds[new_rows]
        matches = (
            new_rows[qualifies],
            candidates.ids[columns[qualifies]],
            new_scores[qualifies],
        )
        rows, ids, scores = map(np.concatenate, zip(top_k, matches))
        order = np.lexsort((ids, -scores, rows))
        top_idx = order[explode_indices(np.diff(run_offsets(rows[order])))[1] < self.k]
        return rows[top_idx], ids[top_idx], scores[top_idx]

    def survivors(
        self, queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose upper bound meets the query's threshold at every resolution."""
        squared_norms = queries.squared_lengths[:, None] + candidates.squared_lengths
        # Minimum dot product of the two vectors' statistics needed to avoid pruning.
        min_dot = (
            (thresholds[:, None] + squared_norms) / 2
            if self.by_distance
            else thresholds[:, None]
        )
        min_dot = min_dot - ROUNDING_MARGIN * squared_norms
        unpruned = (queries.ids[:, None] != candidates.ids) | (not self.skip_own_id)
        for query_stats, candidate_stats in zip(
            queries.statistics, candidates.statistics
        ):
            if unpruned.mean() > DENSE_FRACTION:
                unpruned &= ~(query_stats @ candidate_stats.T < min_dot)
            else:
                rows, columns = np.nonzero(unpruned)
                products = np.einsum(
                    "ij,ij->i", query_stats[rows], candidate_stats[columns]
                )
                unpruned[rows, columns] = ~(products < min_dot[rows, columns])
        return np.nonzero(unpruned)

    def _exact(
        self,
        queries: _Vectors,
        candidates: _Vectors,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        def compute_scores(dtype: np.dtype) -> np.ndarray:
            scores = np.empty(len(rows), dtype)
            offsets = run_offsets(rows)
            for start, end in zip(offsets, offsets[1:]):
                query = queries.components[rows[start]].astype(dtype, copy=False)
                vectors = candidates.components[columns[start:end]].astype(
                    dtype, copy=False
                )
                scores[start:end] = (
                    -np.square(vectors - query).sum(axis=1)
                    if self.by_distance
                    else vectors @ query
                )
            return scores

        scores, limit = compute_scores(queries.components.dtype), np.iinfo(np.int64).max
        score_bound = 2 * (
            queries.squared_lengths.max() + candidates.squared_lengths.max()
        )
        if scores.dtype == np.int64 and score_bound >= limit:
            approx = compute_scores(np.dtype(float))
            scores = np.where(
                np.abs(approx) < limit, scores, np.where(approx > 0, limit, -limit)
            )
        return scores


def _iter_batches(table: pa.Table, batch_size: int) -> Iterator[pa.Table]:
    return (
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    )
