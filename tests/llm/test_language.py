from __future__ import annotations

import random

import numpy as np
import pytest

from lendwright.llm.language import (
    TrainingConfig,
    fit_temperature,
    identify_language,
    filter_by_language,
    softmax,
    train_identifier,
)
from lendwright.llm.queries import predict_document_languages
from tests.llm.corpus import fetch, make_df
from tests.support import assert_rows

LABELLED_SCHEMA = "text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi tu ne", "bb": "sch ung ber ein zu", "cc": "да ли но ве жу"}


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def make_training_examples() -> list[tuple]:
    rng = random.Random(2)
    rows = [
        (generate_text(rng, language, 12), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    return [*rows, *[rows[0]] * 50, (None, "aa"), ("123", "dd"), ("kalo", None)]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(make_df(spark, make_training_examples(), LABELLED_SCHEMA))


def test_identifies_unseen_and_edge_case_texts(spark, identifier):
    rng = random.Random(3)
    long_mixed_text = (
        f"{generate_text(rng, 'aa', 3)} {'7 ' * 9} {generate_text(rng, 'cc', 100_000)}"
    )
    expected_languages = {
        generate_text(rng, "aa", 8): "aa",
        generate_text(rng, "bb", 8).upper(): "bb",
        "kalomi tunelo 4734663219866878 126.57.31.34": "aa",
        long_mixed_text: "cc",
        None: "und",
        "": "und",
        "12 + 7 = 19 😀": "und",
    }
    rows = [(None, text, "mine", 1) for text in expected_languages] * 2
    docs = make_df(spark, rows, "doc_id long, text string, score string, `a.b` int")
    result = identify_language(docs, identifier)
    assert result.columns == ["doc_id", "text", "a.b", "lang_pred", "score"]
    predictions = result.collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row.lang_pred == expected_languages[row.text]
        assert row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1


def test_filters_out_low_confidence_and_unselected_languages(spark, identifier):
    rows = [(1, "kalomi tunelo mika"), (2, "schungein berzuein"), (3, "qqq"), (4, None)]
    docs = make_df(spark, rows)
    assert_rows(filter_by_language(docs, identifier, min_score=0.7), rows[:2])
    assert_rows(filter_by_language(docs, identifier, ["bb"], min_score=0.7), rows[1:2])


def test_training_ignores_row_order_and_invalid_examples(spark, identifier):
    retrained = train_identifier(
        make_df(spark, make_training_examples()[::-1], LABELLED_SCHEMA).repartition(5)
    )
    assert retrained.languages == ["aa", "bb", "cc"]
    assert np.array_equal(retrained.weights, identifier.weights)


def test_l1_penalty_makes_model_sparse(spark, identifier):
    sparse_model = train_identifier(
        make_df(spark, make_training_examples(), LABELLED_SCHEMA),
        TrainingConfig(l1=0.5),
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(identifier.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(4)
    logits = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=row) for row in softmax(logits)])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_filter_keeps_unambiguous_texts_with_small_training_set(spark):
    rng = random.Random(24)
    rows = [
        (generate_text(rng, language, 20), language)
        for language in ["aa"] * 6 + ["bb", "cc"]
    ]
    docs = make_df(spark, rows, LABELLED_SCHEMA)
    assert_rows(filter_by_language(docs, train_identifier(docs), min_score=0.7), rows)


def test_empty_inputs(spark, identifier):
    assert identify_language(make_df(spark, []), identifier).count() == 0
    untrained_model = train_identifier(make_df(spark, [], LABELLED_SCHEMA))
    assert_rows(
        identify_language(make_df(spark, [(1, "kalo")]), untrained_model),
        [(1, "kalo", "und", 0.0)],
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(fetch(medium_dir, "SELECT doc_id, lang FROM documents"))
    rows = predict_document_languages(spark, medium_dir).collect()
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert len(rows) == len(labels)
    assert accuracy > 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.06)
