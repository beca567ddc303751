"""Reachability over dependency chains of any length, computed in bounded-size chunks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.operators.joins import flag_known_keys, join_skewed
from lendwright.session import ship_package, write_with_metrics, write_scratch_table

LINKS_PER_TASK = 500_000

# Resolving a chain within one row is quadratic in its link count, which is cheap up to this size.
SHORT_CHAIN = 4096

# A node with more origins than this becomes the origin of its successors, which defers them to the
# next recursion level instead of multiplying their links.
MAX_ORIGINS = 16


def reachable(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return every `target` reachable from a root link (one with a null source).

    `links` has three columns: chain ID, nullable source and target. Nodes are numeric IDs that each
    belong to one non-null chain, and links point from a lower ID to a higher one.

    Nearly all chains are short and are resolved in a single Spark expression. Only long chains are
    processed in chunks.
    """
    links = links.toDF("chain", "source", "target")
    sizes = links.groupBy("chain").count()
    long_chains = sizes.filter(
        F.col("count") > min(SHORT_CHAIN, links_per_task)
    ).select("chain")
    long_chains, long_count = write_with_metrics(long_chains, F.count("*"))
    if long_count == 0:
        return write_scratch_table(_resolve_chains(links))
    links = flag_known_keys(links, "chain", long_chains, "is_long", like=links)
    long_targets = _resolve_chains_in_chunks(
        links.filter("is_long").drop("is_long"), links_per_task
    )
    return write_scratch_table(
        _resolve_chains(links.filter(~F.col("is_long"))).union(long_targets)
    )


def _resolve_chains(links: DataFrame) -> DataFrame:
    def visit_link(acc: Column, link: Column) -> Column:
        is_reachable = link["source"].isNull() | F.array_contains(acc, link["source"])
        return F.when(is_reachable, F.concat(F.array(link["target"]), acc)).otherwise(
            acc
        )

    sorted_links = F.sort_array(F.collect_list(F.struct("target", "source")))
    reached = F.aggregate(sorted_links, F.array().cast("array<long>"), visit_link)
    chains = links.groupBy("chain").agg(F.array_distinct(reached).alias("reached"))
    # With a plain explode, Spark would evaluate each chain twice, once for its non-empty filter.
    return chains.select(F.explode_outer("reached").alias("target")).dropna()


def _resolve_chains_in_chunks(links: DataFrame, links_per_task: int) -> DataFrame:
    """Return the reachable targets of chains of any length.

    Targets of root links are resolved immediately. The other targets' links are range-partitioned
    into bounded chunks, so a long chain spans many tasks. Each task applies path compression until
    every source is either null, which resolves the link, or a node before its range. These few
    boundary nodes form a much smaller reachability problem, which is solved recursively.
    """
    is_root = F.col("source").isNull()
    root_targets = write_scratch_table(
        links.filter(is_root).select("target").distinct()
    )
    remaining = (
        links.filter(~is_root).distinct().join(root_targets, "target", "left_anti")
    )
    dependent, dependent_count = write_with_metrics(
        flag_known_keys(remaining, "source", root_targets, "known", like=links).select(
            F.xxhash64("chain").alias("chain"),
            F.when(~F.col("known"), F.col("source")).alias("source"),
            "target",
        ),
        F.count("*"),
    )
    num_tasks = math.ceil(dependent_count / links_per_task)
    if num_tasks == 0:
        return root_targets

    ship_package(links.sparkSession)
    sort_cols = ["chain", "target", "source"]
    chunks = dependent.repartitionByRange(num_tasks, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    compressed = write_scratch_table(chunks.mapInArrow(_sweep, dependent.schema))
    resolved = compressed.filter(is_root).select("target")
    if num_tasks == 1:
        return root_targets.union(resolved)

    unresolved = compressed.filter(~is_root)
    boundary_nodes = unresolved.select(F.col("source").alias("target")).distinct()
    boundary_links = write_scratch_table(
        compressed.join(boundary_nodes, "target", "left_semi")
    )
    reached = reachable(boundary_links.select(links.columns), links_per_task).toDF(
        "source"
    )
    newly_resolved = join_skewed(unresolved, reached, "source").select("target")
    return root_targets.union(resolved.union(newly_resolved).distinct())


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each source in a sorted partition with its origins: null or nodes preceding it."""
    if not (batch_list := list(batches)):
        return
    links = pa.Table.from_batches(batch_list)
    chain, source, target = (column.fill_null(0).to_numpy() for column in links.columns)
    is_root = links["source"].is_null().to_numpy()
    has_prior_partition = TaskContext.get().partitionId() > 0
    is_external = is_root | (
        has_prior_partition & (chain == chain[0]) & (source <= target[0])
    )

    nodes, offsets, in_degree = np.unique(target, return_index=True, return_counts=True)
    src_idx = np.searchsorted(nodes, source).clip(max=len(nodes) - 1)
    is_local = ~is_external & (nodes[src_idx] == source)

    # Most nodes have one incoming link. Pointer jumping maps each of them to the head of its path.
    head = np.where(
        (in_degree == 1) & is_local[offsets], src_idx[offsets], np.arange(len(nodes))
    )
    while (head != (next_head := head[head])).any():
        head = next_head

    # An origin's ID is the index of a link from it; a node's own ID is its index plus len(source).
    _, first_idx, inverse_idx = np.unique(
        source[~is_root], return_index=True, return_inverse=True
    )
    origin_ids = np.full(len(source), -1)
    origin_ids[~is_root] = np.flatnonzero(~is_root)[first_idx][inverse_idx]
    origins = np.empty((len(nodes), MAX_ORIGINS), np.int32)
    origins[:, 0], counts = origin_ids[offsets], is_external[offsets].astype(int)
    deferred_nodes, deferred_origins = [], []
    for node in np.flatnonzero(in_degree > 1).tolist():
        origin_set = set()
        for link in range(offsets[node], offsets[node] + in_degree[node]):
            if is_external[link]:
                origin_set.add(origin_ids[link])
            elif is_local[link]:
                origin_set.update(
                    origins[(pred := head[src_idx[link]]), : counts[pred]].tolist()
                )
        if -1 in origin_set:
            origin_set = {-1}
        elif len(origin_set) > MAX_ORIGINS:
            deferred_nodes += [node] * len(origin_set)
            deferred_origins += origin_set
            origin_set = {len(source) + node}
        origins[node, : len(origin_set)], counts[node] = list(origin_set), len(
            origin_set
        )

    node, origin_idx = np.nonzero(np.arange(MAX_ORIGINS) < counts[head, None])
    origin = origins[head[node], origin_idx]
    not_self_loop = origin != len(source) + node
    node = np.concatenate([node[not_self_loop], np.array(deferred_nodes, int)])
    origin = np.concatenate([origin[not_self_loop], np.array(deferred_origins, int)])
    new_source = pa.array(np.concatenate([source, nodes])[origin], mask=origin < 0)
    yield pa.record_batch(
        [chain[offsets[node]], new_source, nodes[node]], links.column_names
    )
