"""Exact Jaccard similarity self-join of documents over word shingles.

Documents with identical shingle sets are collapsed into one node. Nodes are indexed by
token-combination prefixes (see `prefixes`), and candidate pairs that share a signature are verified
against their full sets.

Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
yields one shingle containing all its words. A null text or one without words has an empty set and
matches nothing, not even its own duplicates. Every row is treated as a document, so other duplicate
rows match each other. IDs are only labels: they need not be unique, and null IDs sort last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    explode_indices,
    mix64,
    lengths_to_offsets,
    row_sums,
    value_counts,
)
from lendwright.llm.blocks import BLOCK_BYTES, DocumentBlocks
from lendwright.llm.counting import unpack_totals
from lendwright.llm.prefixes import CLASS_LIMITS, min_required_overlap, signatures
from lendwright.llm.tokens import ngram_hashes, tokenize_whitespace
from lendwright.operators.graphs import connected_components
from lendwright.operators.joins import join_skewed
from lendwright.operators.ordered import top_per_group
from lendwright.session import ScratchTables, materialize

# Pivots per signature grow by this factor each pass, capped at the largest top-k that Spark still
# applies within each task before the shuffle. Passes continue until no candidates remain.
PIVOT_GROWTH = 30
MOST_PIVOTS = 900

# The all-pairs join splits each signature's nodes into tiles of about this many nodes per side.
TILE_NODES = 1000

# Number of 64-bit words in a set's bitmap sketch. Each shared shingle toggles one bit.
SKETCH_WORDS = 4

# `shared` holds the shingles that also occur in other documents, and `own` counts the rest.
_SET_COLUMNS = (
    "block long, place long, doc_id long, size long, fingerprint binary, own long, "
    "shared array<long>, sketch array<long>, signatures array<struct<signature: long, reach: long>>"
)
_ABOUT_SET = ("size", "own", "shared", "sketch", "signatures")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection over shingles of `shingle_words` words.

    Documents match when their Jaccard similarity is at least `threshold`. `class_limits` and
    `block_bytes` affect performance only, not results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: Sequence[int] = CLASS_LIMITS
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each document.

    Each group is a connected component of the similarity graph, identified by its minimum `doc_id`.
    """
    with _build_index(docs.select("doc_id", "text"), similarity) as index:
        singletons = index.sets.filter(F.col("fingerprint").isNull())
        groups = (
            _group_documents(index)
            .select("doc_id", "size", "first.doc_id", "members")
            .union(singletons.select("doc_id", "size", "doc_id", F.lit(1)))
        )
        return materialize(
            groups.toDF("doc_id", "n_shingles", "component_id", "component_size")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum `doc_id` per component, preserving all columns."""

    def drop_duplicate_rows(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        return block.filter(
            ~np.isin(np.arange(len(block)), duplicates["place"].to_numpy())
        )

    with _build_index(docs, similarity) as index:
        duplicate_docs = _group_documents(index).filter(
            ~F.col("first").eqNullSafe(_document_sort_key())
        )
        return index.blocks.rewrite(
            materialize(duplicate_docs.select("block", "place")), drop_duplicate_rows
        )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each document's equivalence class.

    The first result has one row per pair: `class_a`, `class_b` and `jaccard`. The second maps every
    `doc_id` to its `class_id`, the minimum ID among documents with the same set.
    The number of pairs is roughly quadratic in the size of a near-duplicate group;
    `find_near_duplicate_groups` avoids enumerating them.
    """
    with _build_index(docs.select("doc_id", "text"), similarity) as index:
        pairs = _self_join_on_signature(index.steps.write(index.postings()))
        edges = index.verify(
            pairs.filter(_is_candidate_pair(index.threshold)).select("node_a", "node_b")
        )
        classes = index.nodes.select("node", F.col("first.doc_id"))
        for side in "ab":
            class_ids = classes.toDF(f"node_{side}", side)
            edges = join_skewed(index.steps.write(edges), class_ids, f"node_{side}")
        endpoints = F.array_sort(F.array("a", "b"))
        edges = edges.select(
            endpoints[0].alias("class_a"), endpoints[1].alias("class_b"), "jaccard"
        )
        singletons = index.sets.filter(F.col("fingerprint").isNull()).select(
            "doc_id", "doc_id"
        )
        members = index.members(index.nodes.select("fingerprint", "first"))
        members = (
            members.select("doc_id", "first.doc_id")
            .union(singletons)
            .toDF("doc_id", "class_id")
        )
        return materialize(edges), materialize(members)


@dataclass(frozen=True)
class _ShingleIndex:
    """Index with one `sets` row per document and one `nodes` row per distinct matchable set."""

    blocks: DocumentBlocks
    sets: DataFrame
    nodes: DataFrame
    threshold: Fraction
    steps: ScratchTables

    def postings(self) -> DataFrame:
        return self.nodes.select(
            "node", "size", "own", "sketch", F.inline("signatures")
        )

    def members(self, node_attributes: DataFrame) -> DataFrame:
        """Join the documents that belong to a node with `node_attributes` on `fingerprint`."""
        documents = self.sets.select("fingerprint", "block", "place", "doc_id", "size")
        return join_skewed(
            documents.dropna(subset="fingerprint"), node_attributes, "fingerprint"
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return distinct (`node_a`, `node_b`) pairs that meet the threshold, with `jaccard`."""
        pairs = distinct_candidates = self.steps.write(candidates.distinct())
        for side in "ab":
            column_names = [f"{name}_{side}" for name in ("node", "size", "shared")]
            sets = self.nodes.select("node", "size", "shared").toDF(*column_names)
            pairs = join_skewed(pairs, sets, f"node_{side}", like=distinct_candidates)
        overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
        total_size = F.col("size_a") + F.col("size_b")
        numerator, denominator = self.threshold.as_integer_ratio()
        edges = pairs.filter(
            overlap * (denominator + numerator) >= total_size * numerator
        )
        return edges.select(
            *distinct_candidates.columns,
            (overlap / (total_size - overlap)).alias("jaccard"),
        )


@contextmanager
def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator[_ShingleIndex]:
    blocks = DocumentBlocks.of(docs, similarity.block_bytes)
    frequencies = blocks.count_keys(
        partial(_document_frequencies, similarity.shingle_words)
    )
    with ScratchTables(docs.sparkSession) as scratch:
        sets = scratch.write(
            blocks.apply(
                frequencies, partial(_summarize_shingle_sets, similarity), _SET_COLUMNS
            )
        )
        nodes = scratch.write(
            sets.filter(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(
                F.min(_document_sort_key()).alias("first"),
                F.count("*").alias("members"),
                *(F.first(name).alias(name) for name in _ABOUT_SET),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        yield _ShingleIndex(blocks, sets, nodes, similarity.fraction, scratch)


def _document_sort_key() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "block", "place"
    )


def _shingle_sets(
    width: int, docs: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's unique shingles, plus the document and shingle index of each set element."""
    words = tokenize_whitespace(docs["text"])
    lengths = np.diff(words.offsets)
    doc_indices, positions = explode_indices(lengths)
    is_complete = positions >= np.minimum(lengths, width)[doc_indices] - 1
    shingles = ngram_hashes(words.hashes, words.offsets, width)[is_complete]
    unique_shingles, shingle_indices = np.unique(shingles, return_inverse=True)
    packed_pairs, _ = value_counts(doc_indices[is_complete] << 32 | shingle_indices)
    return unique_shingles, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _document_frequencies(width: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    unique_shingles, _, shingle_indices = _shingle_sets(width, docs)
    return unique_shingles, np.bincount(shingle_indices)


def _summarize_shingle_sets(
    similarity: SimilarityConfig, block: int, docs: pa.Table, counted: pa.Table
) -> pa.Table:
    """Summarize each document's shingle set.

    A set with too few shared shingles to meet the threshold gets no fingerprint or tokens.
    """
    unique_shingles, doc_indices, shingle_indices = _shingle_sets(
        similarity.shingle_words, docs
    )
    frequencies = unpack_totals(counted)[shingle_indices]
    sizes = np.bincount(doc_indices, minlength=len(docs))
    tokens = unique_shingles[shingle_indices]
    offsets = lengths_to_offsets(sizes)
    shared_counts = row_sums(frequencies > 1, offsets)
    can_match = (sizes > 0) & (
        shared_counts >= min_required_overlap(sizes, similarity.fraction)
    )
    token_mask = (frequencies > 1) & can_match[doc_indices]
    prefix_signatures = signatures(
        sizes,
        doc_indices[token_mask],
        tokens[token_mask],
        frequencies[token_mask],
        similarity.fraction,
        similarity.class_limits,
    )
    positions = np.arange(len(docs) + 1)
    hash_sums = np.column_stack(
        [row_sums(tokens, offsets), row_sums(mix64(tokens), offsets)]
    )
    fingerprints = to_binary_array(hash_sums.ravel(), 2 * positions)
    sketches = np.zeros(len(docs) * SKETCH_WORDS, np.int64)
    word_indices, bit_indices = np.divmod(
        tokens[token_mask].view(np.int64) % (64 * SKETCH_WORDS), 64
    )
    np.bitwise_xor.at(
        sketches,
        doc_indices[token_mask] * SKETCH_WORDS + word_indices,
        1 << bit_indices,
    )
    return pa.table(
        {
            "block": np.full(len(docs), block),
            "place": positions[:-1],
            "doc_id": docs["doc_id"].cast(pa.int64()),
            "size": sizes,
            "fingerprint": fingerprints.take(pa.array(positions[:-1], mask=~can_match)),
            "own": sizes - shared_counts,
            "shared": to_list_array(
                tokens[token_mask].view(np.int64),
                lengths_to_offsets(shared_counts * can_match),
            ),
            "sketch": to_list_array(sketches, SKETCH_WORDS * positions),
            "signatures": to_list_array(
                to_struct_array(
                    signature=prefix_signatures.hash.view(np.int64),
                    reach=prefix_signatures.reach,
                ),
                np.searchsorted(prefix_signatures.owner, positions),
            ),
        }
    )


def _group_documents(index: _ShingleIndex) -> DataFrame:
    """Return documents that belong to a node, with their component's `first` and `members`."""
    labels = _find_components(index)
    labelled_nodes = index.steps.write(
        index.nodes.join(labels, "node", "left").select(
            "fingerprint",
            "first",
            "members",
            F.coalesce("component", "node").alias("component"),
        )
    )
    components = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("members").alias("members")
    )
    return index.members(
        join_skewed(
            labelled_nodes.select("fingerprint", "component"), components, "component"
        )
    )


def _find_components(index: _ShingleIndex) -> DataFrame:
    """Return the connected `component` of every `node` that has at least one edge.

    Comparing all nodes that share a signature is quadratic in the size of a near-duplicate group.
    Instead, each pass compares a few pivots per signature with its nodes in other components, then
    removes those pivots from its postings. A signature is resolved once all its nodes are in one
    component. Skipped pairs are already connected, so the components are exact.
    """
    scratch, pivots_per_signature = index.steps, 1
    labels = index.nodes.select("node", F.col("node").alias("component")).limit(0)
    postings = scratch.write(_label_postings(index.postings(), labels))
    while not (
        postings := scratch.write(_filter_unresolved_postings(postings))
    ).isEmpty():
        scratch.keep_only(index.sets, index.nodes, labels, postings)
        # Prefer unmatched nodes as pivots, since removing them resolves a signature fastest. Among
        # those, the one with the least unique content is likely the source of the other copies.
        pivot_order = ["linked", F.col("size") / F.col("reach"), "node"]
        pivots = scratch.write(
            top_per_group(postings, ["signature"], pivot_order, pivots_per_signature)
        )
        candidates = (
            join_skewed(
                _with_side_suffix(postings, "a"),
                _with_side_suffix(pivots, "b"),
                "signature",
            )
            .filter(
                (F.col("component_a") != F.col("component_b"))
                & _is_candidate_pair(index.threshold)
            )
            .select("node_a", "node_b", "component_a", "component_b")
        )
        edges = scratch.write(
            index.verify(candidates).select("component_a", "component_b")
        )
        if not edges.isEmpty():
            merged = connected_components(edges.union(labels))
            roots = merged.select("component", "component").distinct()
            labels = scratch.write(merged.union(roots))
        remaining = postings.join(pivots, ["signature", "node"], "left_anti")
        postings = scratch.write(_label_postings(remaining, labels))
        pivots_per_signature = min(pivots_per_signature * PIVOT_GROWTH, MOST_PIVOTS)
    return labels


def _label_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Set each posting's current `component` and flag whether its node has an edge (`linked`)."""
    labelled = postings.drop("component", "linked").join(labels, "node", "left")
    return labelled.withColumns(
        {
            "linked": F.isnotnull("component"),
            "component": F.coalesce("component", "node"),
        }
    )


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that could still connect two components."""
    unresolved_signatures = (
        postings.groupBy("signature")
        .agg(
            (F.min("component") != F.max("component")).alias("is_mixed"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter("is_mixed")
    )
    return (
        join_skewed(postings, unresolved_signatures, "signature")
        .filter(
            (F.col("least_size") <= F.col("reach"))
            & (F.col("size") <= F.col("most_reach"))
        )
        .select(postings.columns)
    )


def _self_join_on_signature(postings: DataFrame) -> DataFrame:
    """Return all pairs of postings that share a signature, using a tiled self-join."""
    tile_counts = postings.groupBy("signature").agg(
        F.ceil(F.count("*") / TILE_NODES).alias("tiles")
    )
    tiled = join_skewed(postings, tile_counts, "signature").select(
        *postings.columns,
        F.pmod(F.xxhash64("node"), "tiles").alias("tile"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"),
    )
    left = _with_side_suffix(tiled, "a").withColumnsRenamed(
        {"tile_a": "row", "other_a": "column"}
    )
    right = _with_side_suffix(tiled, "b").withColumnsRenamed(
        {"tile_b": "column", "other_b": "row"}
    )
    pairs = left.join(right, ["signature", "row", "column"])
    return pairs.filter(F.col("node_a") < F.col("node_b"))


def _with_side_suffix(postings: DataFrame, side: str) -> DataFrame:
    non_key_columns = [name for name in postings.columns if name != "signature"]
    return postings.withColumnsRenamed(
        {name: f"{name}_{side}" for name in non_key_columns}
    )


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Build a cheap prefilter that every true match passes for at least one signature.

    The symmetric difference of two sets is at least the sum of their `own` counts plus the Hamming
    distance between their sketches. This prunes most pairs that only share a template.
    """
    xor_words = (
        F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])
        for i in range(SKETCH_WORDS)
    )
    min_diff = sum(map(F.bit_count, xor_words), F.col("own_a") + F.col("own_b"))
    numerator, denominator = threshold.as_integer_ratio()
    size_a, size_b = F.col("size_a"), F.col("size_b")
    sizes_compatible = (size_a <= F.col("reach_b")) & (size_b <= F.col("reach_a"))
    return sizes_compatible & (
        min_diff * (denominator + numerator)
        <= (size_a + size_b) * (denominator - numerator)
    )
