from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwright.llm.language_model import score_texts
from lendwright.llm.queries import score_document_likelihoods
from tests.llm.corpus import fetch, make_df, split_words
from tests.support import assert_rows

FLAGGED_DOCS_SCHEMA = "doc_id long, text string, learn boolean"


def tokenize_with_eos(text: str | None) -> list[str | None]:
    return [*split_words(text), None]


class ReferenceTrigramModel:
    """Dictionary-based reference model that runs expectation-maximisation over every token."""

    def __init__(self, texts: list[str]):
        self.counts = sum(map(self.counts_of, texts), Counter())
        self.distinct = len(
            {token for text in texts for token in tokenize_with_eos(text)}
        )
        events = defaultdict(list)
        for text in texts:
            for bucket, estimates in self.events(
                text, self.counts - self.counts_of(text)
            ):
                events[bucket].append(estimates)
        self.weights = {
            bucket: self.fit(np.array(rows)) for bucket, rows in events.items()
        }

    @staticmethod
    def contexts(text: str):
        tokens = [0, 0, *tokenize_with_eos(text)]
        for pos in range(2, len(tokens)):
            yield tokens[pos], [
                tuple(tokens[pos - length : pos]) for length in range(3)
            ]

    def counts_of(self, text: str) -> Counter:
        pairs = [
            (context, token)
            for token, contexts in self.contexts(text)
            for context in contexts
        ]
        return Counter(pairs) + Counter((context,) for context, _ in pairs)

    def events(self, text: str, counts: Counter):
        for token, contexts in self.contexts(text):
            seen = [context for context in contexts if counts[(context,)]]
            estimates = [
                counts[context, token] / counts[(context,)] for context in seen
            ]
            bucket = len(seen), counts[(seen[-1],)].bit_length()
            yield bucket, [1 / (self.distinct + 1), *estimates]

    @staticmethod
    def fit(estimates: np.ndarray) -> np.ndarray:
        weights = np.ones(estimates.shape[1])
        for _ in range(500):
            weighted_probs = estimates * weights
            weights = 1 + (
                weighted_probs / weighted_probs.sum(axis=1, keepdims=True)
            ).sum(axis=0)
        return weights

    def score(self, text: str) -> float:
        events = self.events(text, self.counts)
        return sum(
            math.log10(np.average(p, weights=self.weights.get(b))) for b, p in events
        )


def generate_markov_text(rng: random.Random) -> str:
    """Generate text from a noisy second-order Markov chain."""
    words = [0, rng.randrange(12)]
    for _ in range(rng.randrange(40)):
        use_context = rng.random() < 0.7
        words.append(
            (words[-1] + 3 * words[-2]) % 12 if use_context else rng.randrange(30)
        )
    return " ".join(f"w{word}" for word in words)


def test_scores_match_reference_model(spark):
    rng = random.Random(11)
    rows = [
        (doc_id, generate_markov_text(rng), doc_id % 5 > 0) for doc_id in range(150)
    ]
    rows += [(150, None, True), (151, "", False), (152, "never W1 seen", False)]
    reference = ReferenceTrigramModel([text for _, text, is_train in rows if is_train])
    scored = score_texts(
        make_df(spark, rows, FLAGGED_DOCS_SCHEMA), F.col("learn"), block_bytes=3000
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert row.score == pytest.approx(reference.score(row.text), rel=0.01)


def test_text_probabilities_sum_to_one(spark):
    train_rows = [
        (0, text, True) for text in ["", "", "", "", "", "", "a", "a", "a", "a a"] * 3
    ]
    texts = [""]
    for text in texts:
        texts += [f"{text} a", f"{text} ?"] if len(text) < 22 else []
    docs = make_df(
        spark, train_rows + [(1, text, False) for text in texts], FLAGGED_DOCS_SCHEMA
    )
    scored = score_texts(docs, F.col("learn")).filter("NOT learn")
    assert 0.999 < scored.agg(F.sum(F.pow(10, "score"))).first()[0] <= 1 + 1e-9


def test_edge_cases_and_column_name_collisions(spark):
    rows = [
        (None, "A b", True),
        (None, "A b", True),
        (1, None, None),
        (2, "a z " * 10**5, False),
    ]
    docs = make_df(
        spark,
        [(*row, "x", 1) for row in rows],
        f"{FLAGGED_DOCS_SCHEMA}, score string, block int",
    )
    scored = score_texts(docs, F.col("learn"), order=2)
    assert scored.columns[:5] == ["doc_id", "text", "learn", "block", "n_tokens"]
    known_log_prob = math.log10(3 / 10)
    oov_log_prob = math.log10(1 / 10)
    long_text_score = round(100_001 * known_log_prob + 100_000 * oov_log_prob, 3)
    expected = [(None, 3, 3, 6, round(3 * known_log_prob, 3))] * 2
    expected += [
        (1, 1, 1, 6, round(known_log_prob, 3)),
        (2, 200_001, 100_001, 6, long_text_score),
    ]
    columns = "doc_id", "n_tokens", "n_known", "train_tokens", F.round("base_score", 3)
    assert_rows(scored, expected, *columns)


def test_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(make_df(spark, [(1, "a b")]), F.lit(False))
    assert_rows(untrained_scores, [(1, "a b", 3, 0, 0, 0.0, 0.0)])
    assert score_texts(make_df(spark, []), F.lit(True)).count() == 0


def test_job_has_exact_counts_and_beats_baseline_on_held_out_texts(spark, medium_dir):
    texts = dict(fetch(medium_dir, "SELECT doc_id, text FROM documents"))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for i in texts.keys() - held_out for token in tokenize_with_eos(texts[i])
    )
    total = counts.total()
    rows = score_document_likelihoods(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        token_counts = np.array(
            [counts[token] for token in tokenize_with_eos(texts[row.doc_id])]
        )
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        smoothed_probs = (token_counts + 1) / (total + len(counts) + 1)
        assert row.base_score == pytest.approx(np.log10(smoothed_probs).sum())
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
