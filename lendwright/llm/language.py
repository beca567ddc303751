"""Language identification for text.

The model is a multinomial logistic regression on TF-IDF vectors of character n-grams. It is trained
with follow-the-regularised-leader (FTRL; McMahan et al., "Ad Click Prediction", 2013), whose L1
penalty leaves most weights at exactly zero. Temperature scaling, fitted on held-out examples,
then calibrates its scores into probabilities that can be thresholded.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.arrays import to_struct_array, row_sums, value_counts
from lendwright.llm.frames import (
    SLICE_BYTES,
    map_texts,
    text_slices,
    with_struct_fields,
)
from lendwright.llm.sparse import VECTOR_TYPE, SparseRows
from lendwright.llm.tokens import SPACE, normalize_code_points
from lendwright.operators.joins import join_skewed
from lendwright.operators.ordered import top_per_group
from lendwright.session import ship_package, write_scratch_table

UNDETERMINED = "und"

# N-grams of one to three characters are hashed into 2 ** 18 features. The other 14 bits of a 32-bit
# word hold the text's index within its slice.
LONGEST_NGRAM = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

# Every Nth example is held out of training to fit the temperature.
CALIBRATION_ONE_IN = 5
TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` caps the sample, split evenly across languages."""

    max_examples: int = 4000
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained classifier. `weights` has a row per language and a column per entry in `features`."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities with one row per text and one column per language."""
        vectors = tf_idf(texts, self.idf).restricted_to(self.features, FEATURES)
        return softmax(_logits(vectors, self.weights) / self.temperature)


def train_identifier(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train a classifier on `text` and `lang`, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. The weights are fitted on a
    deduplicated sample, selected by text hash and stratified evenly by language. The model does not
    depend on row order or partitioning.
    """
    labelled = labelled.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    )
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    idf = _compute_idf(labelled)
    broadcast_idf = labelled.sparkSession.sparkContext.broadcast(idf)
    vector = map_texts(
        lambda texts: tf_idf(texts, broadcast_idf.value).to_arrow(),
        VECTOR_TYPE,
        F.col("text"),
    )
    sample = _sample_examples(labelled, config.max_examples)
    sample = sample.select("draw", "lang", "place", vector.alias("vector")).toArrow()
    order = pc.sort_indices(
        sample, [(name, "ascending") for name in ("place", "draw", "lang")]
    )
    is_holdout = sample["place"].to_numpy()[order] % CALIBRATION_ONE_IN == 0
    train_indices = order.to_numpy()[~is_holdout]
    holdout_indices = order.to_numpy()[is_holdout]

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    vectors = SparseRows.from_arrow(sample["vector"])
    features, _ = value_counts(vectors.features)
    vectors = vectors.restricted_to(features, FEATURES)
    examples = [(*vectors.row(i), labels[i]) for i in train_indices]
    weights = fit_ftrl(examples, (len(languages), len(features)), config)
    temperature = fit_temperature(
        _logits(vectors, weights)[holdout_indices], labels[holdout_indices]
    )
    is_nonzero = weights.any(axis=0)
    return LanguageIdentifier(
        languages.tolist(),
        idf,
        features[is_nonzero],
        weights[:, is_nonzero],
        temperature,
    )


def identify_language(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and its probability `score`.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first by code point.
    """
    return with_struct_fields(docs, _prediction_column(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents predicted as one of `languages` (default: any) with at least `min_score`."""
    prediction = _prediction_column(docs, model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count hashed n-grams per text, ignoring case and treating digits and symbols as spaces."""
    if len(texts) > 1 << 32 - FEATURE_BITS:
        raise ValueError("too many texts for one slice")
    code_points, text_offsets = normalize_code_points(texts)
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(text_offsets)
    )
    is_space = (code_points == SPACE) | (
        (code_points >= ord("0")) & (code_points <= ord("9"))
    )
    code_points[is_space] = SPACE
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[text_offsets[:-1]] = False
    code_points = code_points[~is_repeated_space]
    row_bits = row_bits[~is_repeated_space]

    hashes = np.zeros(len(code_points) + 1, np.uint32)
    packed_keys = []
    for end_offset in range(LONGEST_NGRAM):
        # The multiplier is 2 ** 32 divided by the golden ratio.
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[end_offset:]
        ) * 0x9E3779B9
        start_row_bits = row_bits[: len(hashes)]
        packed_keys.append(
            (start_row_bits | hashes >> 32 - FEATURE_BITS)[
                start_row_bits == row_bits[end_offset:]
            ]
        )
    packed_keys, counts = value_counts(np.concatenate(packed_keys))
    offsets = np.searchsorted(packed_keys >> FEATURE_BITS, np.arange(len(texts) + 1))
    return SparseRows(offsets, packed_keys & FEATURES - 1, counts)


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(row_sums(values * values, counts.offsets))
    values /= np.repeat(norms, np.diff(counts.offsets))
    return SparseRows(counts.offsets, counts.features, values)


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    shape: tuple[int, int],
    config: TrainingConfig,
) -> np.ndarray:
    """Fit a class-by-feature weight matrix using FTRL with per-coordinate learning rates.

    Each example is a (features, values, label) tuple.
    """
    z, grad_sq_sum = np.zeros((2, *shape[::-1]), np.float32)

    def compute_weights(z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        denominator = (
            config.smoothing + np.sqrt(grad_sq_sum)
        ) / config.learning_rate + config.l2
        return -np.sign(z) * np.maximum(np.abs(z) - config.l1, 0) / denominator

    for _ in range(config.epochs):
        for features, values, label in examples:
            prev_sq_sum = grad_sq_sum[features]
            weights = compute_weights(z[features], prev_sq_sum)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            grad_sq_sum[features] = new_sq_sum = prev_sq_sum + gradient * gradient
            sigma = (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / config.learning_rate
            z[features] += gradient - sigma * weights
    return compute_weights(z, grad_sq_sum).T


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum a posteriori softmax temperature, or 1 if there are no labels.

    The log temperature has a standard normal prior. Without it, a perfectly classified sample would
    drive the temperature to zero, and estimates from small samples would be unstable.
    """
    if len(labels) == 0:
        return 1.0

    def negative_log_posterior(temperature: float) -> float:
        scaled = logits / temperature
        losses = (
            np.logaddexp.reduce(scaled, axis=1) - scaled[np.arange(len(labels)), labels]
        )
        return losses.sum() + np.log(temperature) ** 2 / 2

    return float(min(TEMPERATURES, key=negative_log_posterior))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _logits(vectors: SparseRows, weights: np.ndarray) -> np.ndarray:
    class_logits = np.array([vectors.dot(row) for row in weights], float)
    return class_logits.reshape(len(weights), len(vectors)).T


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every feature."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot at the end holds the total document count.
        counts = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            counts[FEATURES] += len(batch)
            for text_slice in text_slices(batch["text"], SLICE_BYTES):
                np.add.at(counts, ngram_counts(batch["text"][text_slice]).features, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": nonzero_indices, "docs": counts[nonzero_indices]}
        )

    ship_package(docs.sparkSession)
    frequencies = docs.select("text").mapInArrow(
        count_document_frequencies, "feature long, docs long"
    )
    frequencies = (
        frequencies.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    counts = np.zeros(FEATURES + 1)
    counts[frequencies["feature"].to_numpy()] = frequencies["docs"].to_numpy()
    return (1 + np.log((1 + counts[FEATURES]) / (1 + counts[:FEATURES]))).astype(
        np.float32
    )


def _sample_examples(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample distinct examples, adding the text hash (`draw`) and its rank per language (`place`).

    Only the lowest hashes of each language are ranked, about twice as many as its quota. The
    selected hashes are few enough to broadcast and are joined back to their texts.
    """
    examples = labelled.withColumn("draw", F.xxhash64("text"))
    hashes = write_scratch_table(examples.select("lang", "draw").distinct())
    language_counts = write_scratch_table(hashes.groupBy("lang").count())
    max_per_language = max(max_examples // max(language_counts.count(), 1), 1)
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= 2 * max_per_language + 20
    candidates = (
        join_skewed(hashes, language_counts, "lang").filter(is_candidate).drop("count")
    )
    sampled_keys = top_per_group(
        candidates, ["lang"], ["draw"], max_per_language
    ).orderBy("place", "draw", "lang")
    return examples.join(
        F.broadcast(sampled_keys.limit(max_examples)), ["lang", "draw"]
    ).distinct()


def _prediction_column(docs: DataFrame, model: LanguageIdentifier) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model = broadcast_model.value
        # The last column is the `und` fallback, selected only when every language is ruled out.
        scores = np.zeros((len(texts), len(model.languages) + 1))
        if model.languages:
            has_letter = np.array(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            scores[:, :-1] = np.where(
                has_letter[:, None], model.probabilities(texts), -1
            )
        labels = pa.array([*model.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )

    return map_texts(predict, "struct<lang_pred: string, score: double>", F.col("text"))
