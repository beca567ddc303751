"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. Mixture weights are bucketed by the length and frequency of the longest context seen
in training. They are learned by expectation-maximisation (EM) on leave-one-out counts: each
training document is subtracted from the counts in turn and predicted from the remainder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.arrays import offsets_to_row_indices, row_sums
from lendwright.llm.blocks import BLOCK_BYTES, DocumentBlocks
from lendwright.llm.counting import unpack_totals
from lendwright.llm.frames import temp_column_name
from lendwright.llm.tokens import ngram_hashes, tokenize_whitespace
from lendwright.operators.joins import union_all
from lendwright.session import materialize

MAX_ORDER = 4

# Hash value of the end-of-text token.
END = 0

# Context counts are bucketed by powers of two; the last bucket is unbounded.
FREQUENCY_BUCKETS = 20

# Held-out tokens are pooled by quantising their estimates, relative to the largest, to powers of
# two; the last level is unbounded. This caps the number of pools regardless of corpus size (about
# half a million for trigrams), and each pool retains its exact mean estimates.
POOL_LEVELS = 12

EM_TOLERANCE = 1e-4
EM_MAX_STEPS = 500

SCORE_COLUMNS = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class Vocabulary:
    """Total and distinct token counts of the training texts."""

    tokens: int
    distinct: int


def score_texts(
    docs: DataFrame, training: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train a model on the documents where `training` is true, then score all documents.

    Text is split on ASCII whitespace, with A to Z lowercased and an end token appended. Adds
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (the log10 probability
    of the text) and `base_score` (the same under an add-one smoothed unigram baseline).

    A null or empty text has only the end token. Documents with a null `training` are scored only.
    Duplicate rows are counted each time. All out-of-vocabulary words share one outcome, so every
    score is 0 without training data. Training documents are scored with their own counts included,
    which inflates their scores; compare those scores only with each other.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    training_col = temp_column_name()
    blocks = DocumentBlocks.of(
        docs.withColumn(training_col, F.coalesce(training, F.lit(False))), block_bytes
    )
    counts, vocabulary = count_ngrams(blocks, order)
    weights = learn_weights(blocks, counts, vocabulary, order)
    return blocks.rewrite(
        counts, partial(_score_block, vocabulary, weights), SCORE_COLUMNS
    ).drop(training_col)


def count_ngrams(blocks: DocumentBlocks, order: int) -> tuple[DataFrame, Vocabulary]:
    """Return the training counts of each block's n-grams, and the vocabulary statistics.

    The last column of each block must be the training flag.
    """
    # Count the longest n-grams first to limit peak disk usage, since they need the most space.
    counts_by_length = [
        blocks.count_keys(partial(_training_counts, length)).withColumn(
            "length", F.lit(length)
        )
        for length in range(order, 0, -1)
    ]
    total_tokens, vocab_size = (
        counts_by_length[-1].agg(F.sum("sum_share"), F.sum("key_share")).first()
    )
    return union_all(counts_by_length), Vocabulary(total_tokens or 0, vocab_size or 0)


def learn_weights(
    blocks: DocumentBlocks, counts: DataFrame, vocabulary: Vocabulary, order: int
) -> np.ndarray:
    """Learn mixture weights, indexed by component (uniform, unigram and so on) and bucket."""
    sum_columns = ["tokens", *(f"estimate_{length}" for length in range(order + 1))]
    schema = "pool long, " + ", ".join(f"{name} double" for name in sum_columns)
    pools = (
        blocks.apply(counts, partial(_held_out_pools, vocabulary, order), schema)
        .groupBy("pool")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    pools = materialize(pools, release_shuffles=True).toArrow().sort_by("pool")
    token_counts, *estimates = (pools[name].to_numpy() for name in sum_columns)
    buckets = pools["pool"].to_numpy() // POOL_LEVELS ** (order + 1)
    return fit_em_weights(np.array(estimates), buckets, token_counts)


def fit_em_weights(
    estimates: np.ndarray, buckets: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights with EM from per-component estimates and token counts.

    Components whose context was seen in a bucket get a pseudocount of one, so they retain some
    weight even without observations. The others get zero weight, which keeps the model normalised.
    """
    n_components = len(estimates)
    max_seen_order = np.arange(n_components * FREQUENCY_BUCKETS) // FREQUENCY_BUCKETS
    prior = (np.arange(n_components)[:, None] <= max_seen_order).astype(float)
    weights = prior / prior.sum(axis=0)
    for _ in range(EM_MAX_STEPS):
        responsibilities = estimates * weights[:, buckets]
        responsibilities *= token_counts / responsibilities.sum(axis=0)
        expected_counts = prior + [
            np.bincount(buckets, row, len(max_seen_order)) for row in responsibilities
        ]
        weights, prev_weights = expected_counts / expected_counts.sum(axis=0), weights
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def _tokenize(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, per-document offsets and a per-token training mask."""
    words = tokenize_whitespace(docs["text"])
    offsets = words.offsets + np.arange(len(words.offsets))
    is_training = np.repeat(docs.columns[-1].to_numpy(), np.diff(offsets))
    return np.insert(words.hashes, words.offsets[1:], END), offsets, is_training


def _training_counts(length: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets, is_training = _tokenize(docs)
    keys, ngram_indices = np.unique(
        ngram_hashes(hashes, offsets, length), return_inverse=True
    )
    return keys, np.bincount(ngram_indices[is_training], minlength=len(keys))


def _lookup_ngram_counts(
    hashes: np.ndarray,
    offsets: np.ndarray,
    counted: pa.Table,
    length: int,
    delete_own: bool,
) -> np.ndarray:
    """Look up the count of the n-gram ending at each token.

    If `delete_own` is true, subtract the occurrences in the token's own document.
    """
    _, ngram_indices = np.unique(
        ngram_hashes(hashes, offsets, length), return_inverse=True
    )
    counts = unpack_totals(counted.filter(pc.equal(counted["length"], length)))[
        ngram_indices
    ]
    if delete_own:
        repeat_positions = np.flatnonzero(np.bincount(ngram_indices)[ngram_indices] > 1)
        doc_ngram_keys = (
            offsets_to_row_indices(offsets)[repeat_positions] << 32
            | ngram_indices[repeat_positions]
        )
        _, key_indices, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        counts -= 1
        counts[repeat_positions] -= in_doc_counts[key_indices] - 1
    return counts


def _estimate_probabilities(
    counts: list[np.ndarray],
    offsets: np.ndarray,
    total_tokens: np.ndarray,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each token's per-component probabilities and bucket from n-gram counts by length."""
    estimates = np.empty((len(counts) + 1, offsets[-1]))
    estimates[0] = 1 / (vocab_size + 1)
    max_seen_order = np.zeros(offsets[-1], np.int64)
    frequency = np.ones(offsets[-1], np.int64)
    context_counts = total_tokens
    for length, ngram_counts in enumerate(counts, 1):
        estimates[length] = ngram_counts / np.maximum(context_counts, 1)
        max_seen_order += context_counts > 0
        frequency = np.where(context_counts > 0, context_counts, frequency)
        context_counts = np.roll(ngram_counts, 1)
        # The start-of-text context count equals the end-token count.
        context_counts[offsets[:-1]] = counts[0][offsets[1:] - 1]
    log2_frequency = np.minimum(np.frexp(frequency)[1] - 1, FREQUENCY_BUCKETS - 1)
    return estimates, max_seen_order * FREQUENCY_BUCKETS + log2_frequency


def _held_out_pools(
    vocabulary: Vocabulary, order: int, _block: int, docs: pa.Table, counted: pa.Table
) -> pa.Table:
    hashes, offsets, is_training = _tokenize(docs)
    counts = [
        _lookup_ngram_counts(hashes, offsets, counted, n, delete_own=True)
        for n in range(1, order + 1)
    ]
    doc_lengths = np.diff(offsets)
    remaining_tokens = np.repeat(vocabulary.tokens - doc_lengths, doc_lengths)
    estimates, buckets = _estimate_probabilities(
        counts, offsets, remaining_tokens, vocabulary.distinct
    )
    estimates, pool_keys = estimates.compress(is_training, axis=1), buckets[is_training]
    estimates /= estimates.max(axis=0)
    for estimate in estimates:
        level = 1 - np.frexp(np.maximum(estimate, 2.0 ** (1 - POOL_LEVELS)))[1]
        pool_keys = pool_keys * POOL_LEVELS + level
    pools, pool_indices = np.unique(pool_keys, return_inverse=True)
    values_to_sum = {"tokens": None} | {
        f"estimate_{n}": values for n, values in enumerate(estimates)
    }
    sums = {
        name: np.bincount(pool_indices, values).astype(float)
        for name, values in values_to_sum.items()
    }
    return pa.table({"pool": pools, **sums})


def _score_block(
    vocabulary: Vocabulary, weights: np.ndarray, docs: pa.Table, counted: pa.Table
) -> pa.Table:
    hashes, offsets, _ = _tokenize(docs)
    ngram_lengths = range(1, len(weights))
    counts = [
        _lookup_ngram_counts(hashes, offsets, counted, n, delete_own=False)
        for n in ngram_lengths
    ]
    total_tokens = np.full(len(hashes), vocabulary.tokens)
    estimates, buckets = _estimate_probabilities(
        counts, offsets, total_tokens, vocabulary.distinct
    )
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    baseline_probs = (counts[0] + 1) / (vocabulary.tokens + vocabulary.distinct + 1)
    scores = {
        "n_tokens": np.diff(offsets),
        "n_known": row_sums(counts[0] > 0, offsets),
        "train_tokens": np.full(len(docs), vocabulary.tokens),
        "base_score": row_sums(np.log10(baseline_probs), offsets),
        "score": row_sums(np.log10(interpolated_probs), offsets),
    }
    return pa.table([*docs.columns, *scores.values()], [*docs.column_names, *scores])
