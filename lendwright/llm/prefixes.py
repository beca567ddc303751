"""Prefix filtering with k-wise signatures: any two sufficiently similar sets share a signature.

Each set's tokens are sorted by ascending frequency and split into frequency classes. A rare token
is a signature by itself. In the class of width k, tokens are hashed into groups, and every
combination of k tokens in a group is a signature, which is far more selective than a single token.

A candidate that shares no signature with a prefix has none of its rare tokens and at most k - 1
tokens per group. The prefix is extended until that implies more mismatches than the threshold
allows. Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from lendwright.llm.arrays import (
    explode_indices,
    mix64,
    lengths_to_offsets,
    run_offsets,
)

# Tokens found in more sets than the first limit are indexed in pairs; above the second, in triples.
CLASS_LIMITS = (16, 1024)

# Approximate number of prefix tokens per group. Keeps the signature count linear in the set size.
TOKENS_PER_GROUP = 2


class SignatureBatch(NamedTuple):
    """Parallel arrays with one entry per signature.

    `owner` is the set index and `hash` is the signature hash. `reach` is the maximum size of a
    similar set that shares no earlier signature.
    """

    owner: np.ndarray
    hash: np.ndarray
    reach: np.ndarray


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens a set of each size must share with a similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def signatures(
    sizes: np.ndarray,
    set_ids: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> SignatureBatch:
    """Generate prefix signatures for sets of the given `sizes`, ordered by set index.

    `set_ids`, `tokens` and `frequencies` cover only tokens that also occur in other sets. Tokens
    unique to a set are the rarest, so they implicitly start its prefix and never match a candidate.

    Larger sets need more groups, but both sets in a pair must use the same grouping. Sizes are
    therefore bucketed into power-of-two bands, and a pair is matched in its smaller set's band.
    Each set is indexed in every band that could contain a smaller similar set.
    """
    order = np.lexsort((tokens, frequencies, set_ids))
    set_ids, tokens = set_ids[order], tokens[order]
    widths = 1 + np.searchsorted(class_limits, frequencies[order])
    band = _size_band(sizes)
    lowest_band = _size_band(min_required_overlap(sizes, threshold))
    batches = [SignatureBatch(set_ids[:0], tokens[:0], set_ids[:0])]
    while (in_band := (band >= lowest_band)[set_ids]).any():
        set_ids = set_ids[in_band]
        tokens = tokens[in_band]
        widths = widths[in_band]
        batches += _band_signatures(
            sizes, band, set_ids, tokens, widths, threshold, len(class_limits) + 1
        )
        band = band - 1
    combined = SignatureBatch(*map(np.concatenate, zip(*batches)))
    # Deduplicate signatures across bands, keeping the largest `reach`.
    order = np.lexsort((-combined.reach, combined.hash, combined.owner))
    distinct_idx = order[run_offsets(combined.owner[order], combined.hash[order])[:-1]]
    return SignatureBatch(*(column[distinct_idx] for column in combined))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1


def _group_counts(
    band: np.ndarray, threshold: Fraction, num_classes: int
) -> np.ndarray:
    """Return the number of groups per class, or 0 where all tokens are indexed individually.

    The first k - 1 tokens of a group add no pruning power, yet the prefix including them must still
    fit within the set. Tiny sets and very low thresholds cannot accommodate enough groups.
    """
    min_size = 1 << band
    overlap = min_required_overlap(min_size, threshold)
    target_groups = np.maximum((min_size - overlap) // TOKENS_PER_GROUP, 1)
    max_groups = (overlap - 1) // max(num_classes * (num_classes - 1) // 2, 1)
    return np.where(
        2 * max_groups >= target_groups, np.minimum(target_groups, max_groups), 0
    )


def _band_signatures(
    sizes: np.ndarray,
    band: np.ndarray,
    set_ids: np.ndarray,
    tokens: np.ndarray,
    widths: np.ndarray,
    threshold: Fraction,
    num_classes: int,
) -> Iterator[SignatureBatch]:
    num_groups = _group_counts(band, threshold, num_classes)[set_ids]
    widths = np.where(num_groups > 0, widths, 1)
    group_ids = np.where(
        widths > 1, tokens.view(np.int64) % np.maximum(num_groups, 1), 0
    )

    order = np.lexsort((group_ids, widths, set_ids))
    _, pos_in_group = explode_indices(
        np.diff(run_offsets(set_ids[order], widths[order], group_ids[order]))
    )
    ends_signature = np.empty(len(tokens), bool)
    ends_signature[order] = pos_in_group >= widths[order] - 1

    # Upper bound on the overlap with a candidate that shares no signature ending before this token.
    shared_counts = np.bincount(set_ids, minlength=len(sizes))
    cum_ends = lengths_to_offsets(ends_signature)
    max_overlap = shared_counts[set_ids] - (
        cum_ends[:-1] - cum_ends[lengths_to_offsets(shared_counts)[set_ids]]
    )
    in_prefix = ends_signature & (
        max_overlap >= min_required_overlap(sizes, threshold)[set_ids]
    )
    max_candidate_size = (
        max_overlap
        + max_overlap * threshold.denominator // threshold.numerator
        - sizes[set_ids]
    )

    sorted_tokens = tokens[order]
    for width in range(1, num_classes + 1):
        last_idx = current_idx = np.flatnonzero((in_prefix & (widths == width))[order])
        hashes = sorted_tokens[last_idx]
        for _ in range(width - 1):
            parent_idx, lag = explode_indices(pos_in_group[current_idx])
            last_idx = last_idx[parent_idx]
            current_idx = current_idx[parent_idx] - lag - 1
            hashes = mix64(hashes[parent_idx]) + sorted_tokens[current_idx]
        yield SignatureBatch(
            set_ids[order[last_idx]], hashes, max_candidate_size[order[last_idx]]
        )
