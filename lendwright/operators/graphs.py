"""Iterative graph algorithms, checkpointed so that a lost executor costs only one iteration."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.operators.joins import join_skewed, union_all, with_surrogate_key
from lendwright.session import ScratchTables, materialize, write_scratch_table

# Each vertex's edges are salted across join keys with about this many edges each.
EDGES_PER_SHARD = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`: the smallest node in it, which itself gets no row.

    `edges` has two non-null columns. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and even a
    long path converges in a logarithmic number of iterations.
    """
    endpoints = F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias(
        "low"
    )
    edges = edges.select(*endpoints).filter(F.col("high") != F.col("low"))
    with ScratchTables(edges.sparkSession) as scratch:
        while True:
            edges = scratch.write(edges.distinct())
            scratch.keep_only(edges)
            nodes = materialize(
                edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
                .groupBy("node")
                .agg(F.min("low").alias("least"), F.count("*").alias("degree"))
            )
            if nodes.filter(
                (F.col("least") < F.col("node")) & (F.col("degree") > 1)
            ).isEmpty():
                return write_scratch_table(edges.toDF("node", "component"))
            # Large-star, then small-star: link larger, then smaller, neighbours to the minimum one.
            large_star = join_skewed(
                edges, nodes.withColumnRenamed("node", "low"), "low"
            ).select("high", F.col("least").alias("low"))
            min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("least"))
            new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
                F.col("low")
            )
            with_min = join_skewed(large_star, min_neighbours, "high", like=edges)
            edges = with_min.select(new_high, "least").toDF("high", "low")


def ancestors(parents: DataFrame) -> DataFrame:
    """Return the transitive closure as `node`, `ancestor` and minimum `steps`, without self-pairs.

    `parents` has two columns, a node and its only parent; cycles are allowed. Each iteration
    doubles the maximum path length.
    """
    not_self_loop = F.col("node") != F.col("ancestor")
    with ScratchTables(parents.sparkSession) as scratch:
        paths = scratch.write(
            parents.toDF("node", "ancestor")
            .filter(not_self_loop)
            .withColumn("steps", F.lit(1))
        )
        length = 1
        while not (frontier := paths.filter(F.col("steps") == length)).isEmpty():
            extended = join_skewed(
                frontier.select("node", F.col("ancestor").alias("via")),
                paths.withColumnRenamed("node", "via"),
                "via",
            ).select("node", "ancestor", (F.col("steps") + length).alias("steps"))
            paths = scratch.write(
                paths.union(extended.filter(not_self_loop))
                .groupBy("node", "ancestor")
                .agg(F.min("steps").alias("steps"))
            )
            scratch.keep_only(paths)
            length *= 2
        return write_scratch_table(paths)


def bipartite_rank(
    edges: DataFrame,
    damping: float,
    tolerance: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute PageRank for an item-link-item random walk, returning `item`, `degree` and `score`.

    `edges` holds distinct (item, link) pairs. Scores average 1, and each has a guaranteed relative
    error of at most `tolerance`. The edges are partitioned once per direction, with high-degree
    vertices split into shards; only scores are shuffled after that.
    """
    edges = materialize(edges.toDF("item", "link"))
    items = with_surrogate_key(
        edges.groupBy("item").agg(F.count("*").alias("degree")), "item_no"
    )
    links = with_surrogate_key(
        edges.groupBy("link").agg(F.count("*").alias("reach")), "link_no"
    )

    def count_shards(degree_col: str) -> Column:
        return F.ceil(F.col(degree_col) / edges_per_shard)

    def explode_shards(degree_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), count_shards(degree_col) - 1)).alias(
            "shard"
        )

    indexed = join_skewed(join_skewed(edges, items, "item"), links, "link", like=edges)
    indexed = materialize(indexed.drop("item", "link"))
    # Adaptive query execution sized the checkpoint's partitions, but cannot size cached ones.
    num_partitions = max(
        indexed.rdd.getNumPartitions(), indexed.rdd.context.defaultParallelism
    )

    def partition_edges(src: str, degree_col: str, dst: str) -> DataFrame:
        shard = F.pmod(F.xxhash64(dst), count_shards(degree_col)).alias("shard")
        sharded = indexed.select(src, shard, dst).repartition(
            num_partitions, src, "shard"
        )
        return sharded.sortWithinPartitions(src, "shard").persist()

    by_item = partition_edges("item_no", "degree", "link_no")
    by_link = partition_edges("link_no", "reach", "item_no")

    def propagate(masses: DataFrame) -> DataFrame:
        contribution = (F.col("mass") / F.col("degree")).alias("mass")
        item_msgs = masses.select("item_no", explode_shards("degree"), contribution)
        link_msgs = (
            by_item.join(item_msgs.hint("merge"), ["item_no", "shard"])
            .groupBy("link_no")
            .agg(F.avg("mass").alias("mass"), F.count("*").alias("reach"))
            .select("link_no", explode_shards("reach"), "mass")
        )
        return by_link.join(link_msgs.hint("merge"), ["link_no", "shard"]).select(
            "item_no", "mass"
        )

    try:
        scores = _solve_rank(
            items.select("item_no", "degree"), propagate, damping, tolerance
        )
    finally:
        by_item.unpersist()
        by_link.unpersist()
    return items.join(scores, "item_no").drop("item_no")


def _solve_rank(
    items: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve `score - damping * propagate(score) = 1 - damping` for the score of each `item_no`.

    The transition operator is symmetric when weighted by inverse degree, so the conjugate gradient
    method applies and needs far fewer steps than power iteration. This variant uses one aggregation
    per iteration (Chronopoulos and Gear, 1989).
    """
    score = F.col("score")
    residual = F.col("residual")
    degree = F.col("degree")
    damped = F.col("echo")
    matvec = residual - damped
    # Adding the residual to the score leaves the damped, propagated residual (`echo`) as the new
    # one. Propagation keeps both the uniform teleport vector and the degrees in proportion, so
    # either one bounds the remaining error.
    estimate = F.greatest(score + residual, F.lit(1 - damping))
    error = F.least(
        F.max(F.abs(damped)), F.max(F.abs(damped) / degree) * F.max(degree / estimate)
    )
    agg_exprs = [
        error,
        F.sum(residual * residual / degree),
        F.sum(residual * matvec / degree),
    ]

    zero = F.lit(0.0)
    state = items.withColumns(
        {
            "score": zero,
            "residual": F.lit(1 - damping),
            "direction": zero,
            "its_image": zero,
        }
    )
    state_aggs = [
        F.max(name).alias(name) for name in state.columns if name != "item_no"
    ]
    prev_norm = step_size = math.inf
    while True:
        propagated = materialize(
            union_all([state, propagate(state.withColumnRenamed("residual", "mass"))])
            .groupBy("item_no")
            .agg(*state_aggs, (damping * F.sum("mass")).alias("echo"))
        )
        max_error, norm, curvature = propagated.agg(*agg_exprs).first()
        if not max_error or max_error / (1 - damping) <= tolerance / (1 + tolerance):
            final_score = F.greatest(score + residual + damped, F.lit(1 - damping))
            return propagated.select("item_no", final_score.alias("score"))
        momentum = norm / prev_norm
        step_size = norm / (curvature - momentum * norm / step_size)
        prev_norm = norm
        direction = residual + momentum * F.col("direction")
        direction_matvec = matvec + momentum * F.col("its_image")
        state = propagated.withColumns(
            {
                "score": score + step_size * direction,
                "residual": residual - step_size * direction_matvec,
                "direction": direction,
                "its_image": direction_matvec,
            }
        ).drop("echo")
