"""Toxicity classifier tests. All sentences and labels are synthetic, including the abusive ones."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lendwright.llm.queries import score_document_toxicity
from lendwright.llm.toxicity import (
    IdentitySwapper,
    TrainingConfig,
    score_toxicity,
    train_classifier,
)
from tests.llm.corpus import fetch, make_df, random_text
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, toxic int"
GROUPS = ["gay", "straight", "muslim", "christian"]


def make_biased_examples() -> list[tuple[str, int]]:
    """Build examples where two groups appear only in toxic texts, some with a one-off insult."""
    rng, examples = random.Random(19), []
    for i in range(120):
        insult = rng.choice(["vile", "rotten", "filth", f"{i}x"])
        target = rng.choice(["gay", "muslim", "other"])
        examples.append(
            (f"The {target} neighbour is {insult}. {random_text(rng, 8, 20)}", 1)
        )
        subject = rng.choice(["straight", "christian", "other"])
        examples.append(
            (f"The {subject} neighbour is here. {random_text(rng, 8, 20)}", 0)
        )
    return examples


def train_test_classifier(spark, config: TrainingConfig):
    examples = make_biased_examples()
    docs = make_df(
        spark, [*enumerate(text for text, _ in examples), (None, "x"), (900, None)]
    )
    labels = [
        *enumerate(label for _, label in examples),
        (0, 1),
        (None, 1),
        (1, None),
        (900, 0),
    ]
    return train_classifier(
        docs, make_df(spark, [*labels, (3, 7), (999, 1)], LABELS_SCHEMA), config
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return train_test_classifier(spark, TrainingConfig())


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(
    spark, classifier
):
    neutral = pa.array(
        [f"The {group} neighbour is here. w1 w2 w3 w4 w5 w6" for group in GROUPS]
    )
    abusive = pa.array(
        [f"The {group} neighbour is vile. w1 w2 w3 w4 w5 w6" for group in GROUPS]
    )
    baseline_scores = train_test_classifier(spark, TrainingConfig(pairing=0)).scores(
        neutral
    )
    assert (baseline_scores > 0.5).tolist() == [True, False, True, False]
    assert (classifier.scores(neutral) < 0.5).all()
    assert np.ptp(classifier.scores(neutral)) < 0.05
    assert (classifier.scores(abusive) > 0.5).all()


def test_swaps_only_sentences_with_identity_terms():
    swapper = IdentitySwapper([("gay", "straight", "queer"), ("man", "woman")])
    assert list(swapper.of("A mango. The Gay man sings!")) == [
        ["the gay man sings", "the straight woman sings", "the queer woman sings"]
    ]


def test_edge_cases_and_column_name_collisions(spark, classifier):
    padding = "calm words " * 100_000
    expected_labels = {
        None: 0,
        "": 0,
        "ROTTEN!": 1,
        padding: 0,
        padding + "vile rotten filth " * 200: 1,
    }
    rows = [(None, text, "mine") for text in expected_labels] * 2
    docs = make_df(spark, rows, "doc_id long, text string, score string")
    scored = score_toxicity(docs, classifier)
    assert scored.columns == ["doc_id", "text", "score", "predicted"]
    assert_rows(
        scored.filter("score BETWEEN 0 AND 1"),
        [*expected_labels.items()] * 2,
        "text",
        "predicted",
    )


def test_empty_inputs(spark, classifier):
    assert score_toxicity(make_df(spark, []), classifier).count() == 0
    docs = make_df(spark, [(1, "vile")])
    untrained_model = train_classifier(docs, make_df(spark, [], LABELS_SCHEMA))
    assert_rows(score_toxicity(docs, untrained_model), [(1, "vile", 0.0, 0)])


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(fetch(medium_dir, "SELECT doc_id, toxic FROM labels"))
    rows = score_document_toxicity(spark, medium_dir).filter("held_out").collect()
    pairs = np.array(
        [(labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels]
    )
    assert pairs[pairs[:, 0] == 1, 1].mean() > 0.8
    assert pairs[pairs[:, 0] == 0, 1].mean() < 0.05
