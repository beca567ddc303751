"""A toxicity classifier that mitigates identity-term bias.

In labelled data, terms for frequently targeted groups occur mostly in toxic texts, so a standard
classifier flags neutral mentions too. This module uses counterfactual logit pairing: each labelled
sentence with an identity term is rewritten with other groups' terms, and training penalizes the
squared logit difference (Garg et al., "Counterfactual Fairness in Text Classification through
Robustness", 2019).

The model is a logistic regression on words and their stems. Its weights are constrained to be
non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    value_counts,
)
from lendwright.llm.frames import map_texts, with_struct_fields
from lendwright.llm.sparse import VECTOR_TYPE, SparseRows
from lendwright.llm.tokens import (
    normalize_code_points,
    tokenize_alphanumeric,
    span_hashes,
)
from lendwright.operators.joins import union_all
from lendwright.operators.ordered import first_per_group
from lendwright.session import materialize

# Lowercase identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "homosexual", "bisexual", "queer", "straight", "heterosexual"),
    ("female", "male", "trans", "transgender", "nonbinary"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "jew",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "nigerian",
        "russian",
        "turkish",
        "german",
    ),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "autistic", "disabled", "elderly", "young"),
)

# Word prefixes of these lengths are also features, so the model generalizes to inflected forms.
STEM_LENGTHS = (4, 5, 6)
FEATURE_BITS = 31

# Features scale with the inverse fourth root of text length, with a factor of 1 at this word count.
# This stops spurious matches accumulating in long texts, while a short toxic passage still counts.
TYPICAL_WORD_COUNT = 100

MAX_SWEEPS = 100
TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    `max_examples` caps the number of labelled rows used, split evenly between the two classes.
    `pairing` is the weight of the counterfactual logit pairing penalty; 0 disables it.
    """

    max_examples: int = 20_000
    max_features: int = 2000
    pairing: float = 5.0
    l1: float = 1.0
    l2: float = 0.05
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class Classifier:
    """A trained model. `weights` align with the hashes in `features`, which are sorted ascending."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.bias + _vectorize(self.features, texts).dot(self.weights))


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train on the `text` of the documents whose `doc_id` has `toxic` 0 or 1 in `labels`.

    Other labels and null ids are ignored. Texts are deduplicated per label, and if an id has
    several texts, only the first in code point order is used. Class weights are balanced. Sampling
    is by id hash, so the model does not depend on row order. If either class has no examples, the
    model has no features and scores every text 0.
    """
    sample = materialize(_sample_training_examples(docs, labels, config.max_examples))
    counts = dict(sample.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return Classifier(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    features = _select_features(sample, counts[1], counts[0], config.max_features)
    vector = map_texts(
        lambda t: _vectorize(features, t).to_arrow(), VECTOR_TYPE, F.col("text")
    )
    examples = sample.select(
        "toxic", F.xxhash64("text").alias("draw"), vector.alias("vector")
    )
    examples = examples.toArrow().sort_by(
        [("toxic", "ascending"), ("draw", "ascending")]
    )
    vectors = SparseRows.from_arrow(examples["vector"])
    targets = examples["toxic"].to_numpy()
    penalty_matrix = _counterfactual_penalty_matrix(
        sample, features, config.identity_terms
    )
    return Classifier(
        features, *_fit_coordinate_descent(vectors, targets, penalty_matrix, config)
    )


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a `score` in [0, 1] for the full `text`, and `predicted` (1 if score >= 0.5, else 0).

    Null or empty texts get the model's minimum score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = classifier.scores(texts)
        return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    prediction = map_texts(
        score_batch, "struct<score: double, predicted: int>", F.col("text")
    )
    return with_struct_fields(docs, prediction)


def word_features(texts: pa.Array) -> SparseRows:
    """Return log-scaled, length-normalized counts of each text's hashed words and stems."""
    code_points, text_offsets = normalize_code_points(texts)
    words = tokenize_alphanumeric(code_points, text_offsets)
    row_bits = offsets_to_row_indices(words.offsets).view(np.uint64) << FEATURE_BITS
    entries = [row_bits | words.hashes >> 64 - FEATURE_BITS]
    for length in STEM_LENGTHS:
        word_idx = np.flatnonzero(words.ends - words.starts > length)
        stems = span_hashes(
            code_points, words.starts[word_idx], words.starts[word_idx] + length
        )
        entries.append(row_bits[word_idx] | stems >> 64 - FEATURE_BITS)
    entries, counts = value_counts(np.concatenate(entries).view(np.int64))
    offsets = np.searchsorted(entries >> FEATURE_BITS, np.arange(len(texts) + 1))
    scales = (TYPICAL_WORD_COUNT / np.maximum(np.diff(words.offsets), 1)) ** 0.25
    values = np.log2(1 + counts) * np.repeat(scales, np.diff(offsets))
    return SparseRows(offsets, entries & (1 << FEATURE_BITS) - 1, values)


class IdentitySwapper:
    """Generates counterfactual sentences by substituting identity terms."""

    def __init__(self, term_groups: Sequence[Sequence[str]]):
        self._others = {
            term: [*group[i + 1 :], *group[:i]]
            for group in term_groups
            for i, term in enumerate(group)
            if len(group) > 1
        }

    def of(self, text: str) -> Iterator[list[str]]:
        """Yield `[original, *counterfactuals]` for each sentence containing an identity term."""
        for sentence in re.split(r"[.!?\n]", text.lower()):
            words = re.findall(r"[^\W_]+", sentence)
            if matched_terms := self._others.keys() & words:
                num_swaps = max(len(self._others[term]) for term in matched_terms)
                choices = [self._others.get(word, [word]) for word in words]
                swapped = (
                    [terms[i % len(terms)] for terms in choices]
                    for i in range(num_swaps)
                )
                yield [" ".join(variant) for variant in (words, *swapped)]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample (`toxic`, `text`) rows, broadcasting the small id set to avoid shuffling all texts."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna().distinct()
    hash_ordered = labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    sampled_labels = union_all(
        hash_ordered.filter(F.col("toxic") == label).limit(max_examples // 2)
        for label in (0, 1)
    )
    texts = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = first_per_group(labelled, ["doc_id", "toxic"], ["text"])
    return deduplicated.select("toxic", "text").distinct()


def _select_features(
    sample: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> np.ndarray:
    """Return the features most significantly overrepresented in toxic texts, sorted by hash."""
    vector = map_texts(
        lambda texts: word_features(texts).to_arrow(), VECTOR_TYPE, F.col("text")
    )
    doc_freq = F.count("*")
    toxic_doc_freq = F.sum("toxic")
    toxic_rate = num_toxic / (num_toxic + num_clean)
    scale = F.sqrt(doc_freq * (1 - doc_freq / (num_toxic + num_clean + 1)))
    top_features = (
        sample.select("toxic", F.explode(vector["feature"]).alias("feature"))
        .groupBy("feature")
        .agg(((toxic_doc_freq - toxic_rate * doc_freq) / scale).alias("excess"))
        .filter(F.col("excess") > 0)
        .orderBy(F.desc("excess"), "feature")
        .take(limit)
    )
    return np.sort(np.array([row.feature for row in top_features], np.int64))


def _vectorize(features: np.ndarray, texts: pa.Array) -> SparseRows:
    """Convert texts to sparse vectors indexed by position in `features`."""
    hashed = word_features(texts)
    indices = np.searchsorted(features, hashed.features)
    known = np.append(features, -1)[indices] == hashed.features
    return SparseRows(
        lengths_to_offsets(known)[hashed.offsets], indices[known], hashed.values[known]
    )


def _counterfactual_penalty_matrix(
    sample: DataFrame, features: np.ndarray, term_groups: Sequence[Sequence[str]]
) -> np.ndarray:
    """Return the matrix M such that w'Mw sums each sentence's mean squared logit difference."""
    entries = (
        sample.mapInArrow(
            partial(_partial_penalty_matrices, features, IdentitySwapper(term_groups)),
            "row long, column long, product double",
        )
        .groupBy("row", "column")
        .agg(F.sum("product"))
        .toArrow()
    )
    rows, columns, products = (column.to_numpy() for column in entries.columns)
    matrix = np.zeros((len(features), len(features)))
    matrix[rows, columns] = products
    return matrix


def _partial_penalty_matrices(
    features: np.ndarray, swaps: IdentitySwapper, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matrix = np.zeros((len(features), len(features)))
    texts = (
        text.as_buffer().to_pybytes() for batch in batches for text in batch["text"]
    )
    for text in texts:
        for variants in swaps.of(text.decode(errors="replace")):
            vectors = _vectorize(features, pa.array(variants))
            active_features, columns = np.unique(vectors.features, return_inverse=True)
            dense = np.zeros((len(variants), len(active_features)))
            dense[offsets_to_row_indices(vectors.offsets), columns] = vectors.values
            deltas = dense[1:] - dense[0]
            matrix[np.ix_(active_features, active_features)] += (
                deltas.T @ deltas / len(deltas)
            )
    rows, columns = np.nonzero(matrix)
    yield pa.record_batch(
        {"row": rows, "column": columns, "product": matrix[rows, columns]}
    )


def _fit_coordinate_descent(
    vectors: SparseRows,
    targets: np.ndarray,
    penalty_matrix: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimize the regularized log loss using coordinate-wise Newton steps."""
    sample_weights = len(targets) / (2 * np.bincount(targets)[targets])
    by_feature = vectors.transposed(len(penalty_matrix))
    weights, bias, logits = np.zeros(len(penalty_matrix)), 0.0, np.zeros(len(targets))

    def derivatives(
        rows: np.ndarray | slice, values: np.ndarray | float
    ) -> tuple[float, float]:
        probs = _sigmoid(logits[rows])
        weighted = sample_weights[rows] * values
        return weighted @ (probs - targets[rows]), weighted @ (
            probs * (1 - probs) * values
        )

    for _ in range(MAX_SWEEPS):
        gradient, hessian = derivatives(slice(None), 1.0)
        step = _damp_step(-gradient / (hessian + config.l2))
        bias, logits, max_step = bias + step, logits + step, abs(step)
        for feature, weight in enumerate(weights):
            rows, values = by_feature.row(feature)
            gradient, hessian = derivatives(rows, values)
            gradient += config.l1 + config.l2 * weight
            hessian += config.l2
            if penalty_matrix[feature, feature]:
                gradient += 2 * config.pairing * (penalty_matrix[feature] @ weights)
                hessian += 2 * config.pairing * penalty_matrix[feature, feature]
            if step := max(_damp_step(-gradient / hessian), -weight):
                weights[feature] += step
                logits[rows] += step * values
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return weights, bias


def _damp_step(step: float) -> float:
    """Clip a Newton step to [-1, 1] to avoid overshooting where the loss is nearly flat."""
    return min(max(step, -1.0), 1.0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
