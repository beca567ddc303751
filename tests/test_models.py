"""Tests for model quality on holdout data and for the absence of data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from lendwright.models import recommendations, sql
from lendwright.models.categories import run_suggest_categories
from lendwright.models.forecast import run_forecast_category_loans
from lendwright.models.late_returns import run_predict_late_returns
from lendwright.models.recommendations import run_recommend_books
from lendwright.models.segments import run_segment_members
from tests.awkward_library import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows, collect_row_counts, fetch


@pytest.fixture
def without_later(data_dir_of):
    """Build the edge-case dataset without the loans or returns dated on or after a cutoff."""

    def apply_cutoff(table: str, cutoff: str) -> str:
        tables = generate_edge_case_tables(seed=1)
        return data_dir_of(
            **tables | {table: [r for r in tables[table] if (r[3] or "") < cutoff]}
        )

    return apply_cutoff


def test_late_return_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    predictions = pd.DataFrame(run_predict_late_returns(spark, medium_dir).collect())
    is_late = predictions[1]
    probability = predictions[2]
    auc = (probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert auc >= 0.62
    assert probability.mean() == pytest.approx(is_late.mean(), abs=0.05)


def test_holdout_returns_affect_labels_but_not_predictions(
    spark, awkward_dir, without_later
):
    full_df = run_predict_late_returns(spark, awkward_dir)
    labels_df = full_df.where("late_probability BETWEEN 0 AND 1").drop(
        "late_probability"
    )
    assert_matches_sql(labels_df, sql.LATE_LABELS_SQL, awkward_dir)
    cutoff_df = run_predict_late_returns(
        spark, without_later("return_status", "2025-04-01")
    )
    assert collect_row_counts(cutoff_df.drop("was_late")) == collect_row_counts(
        full_df.drop("was_late")
    )


def test_late_probability_defaults_to_half_without_training_data(spark, data_dir_of):
    data_dir = data_dir_of(issued_status=[("L1", None, None, "2025-04-01")])
    assert_rows(run_predict_late_returns(spark, data_dir), [("L1", True, 0.5)])


def split_borrowing_history(data_dir: str) -> tuple[dict, dict]:
    """Split each member's borrowed books into training (before March 2025) and holdout sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for member, isbn, issued_date in fetch(data_dir, sql.KNOWN_BORROWINGS_SQL):
        (train if issued_date < date(2025, 3, 1) else holdout)[member].add(isbn)
    return train, holdout


def validate_recommendations(result_df, history: dict) -> dict:
    rows_by_member = defaultdict(list)
    borrowed_isbns = set().union(*history.values())
    for row in sorted(result_df.collect()):
        rows_by_member[row["member_id"]].append(row)
    assert set(rows_by_member) <= set(history)
    for member, member_isbns in history.items():
        rows, candidates = rows_by_member[member], borrowed_isbns - member_isbns
        assert [row["place"] for row in rows] == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert len({row["isbn"] for row in rows} & candidates) == len(rows)
        assert all(np.diff([row["score"] for row in rows]) <= 0)
    return {
        member: {row["isbn"] for row in rows} for member, rows in rows_by_member.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    history, holdout = split_borrowing_history(medium_dir)
    recommended = validate_recommendations(
        run_recommend_books(spark, medium_dir), history
    )
    reader_counts = Counter(isbn for books in history.values() for isbn in books)
    popular_isbns = sorted(reader_counts, key=lambda isbn: (-reader_counts[isbn], isbn))
    hits = sum(bool(recommended[member] & holdout[member]) for member in history)
    baseline_hits = sum(
        not holdout[member].isdisjoint(
            [isbn for isbn in popular_isbns if isbn not in seen][:10]
        )
        for member, seen in history.items()
    )
    assert hits > 1.2 * baseline_hits


def test_recommendations_use_full_history_and_favor_cluster_over_popularity(
    spark, data_dir_of
):
    clusters = {name: [f"{name}{i}" for i in range(300)] for name in "AB"}
    history = {f"C{i}": clusters["A" if i < 3 else "B"] for i in range(9)}
    history["nearly all"] = clusters["A"][:-2]
    loans = [
        (None, member, None, "2024-01-01", isbn)
        for member in history
        for isbn in history[member]
    ]
    data_dir = data_dir_of(
        members=zip(history),
        books=zip([*clusters["A"], *clusters["B"]]),
        issued_status=loans,
    )
    result_df = run_recommend_books(spark, data_dir, count=2).where(
        "member_id = 'nearly all'"
    )
    assert_rows(result_df, [("A298",), ("A299",)], "isbn")


def test_candidate_pruning_preserves_top_recommendations(
    spark, data_dir_of, monkeypatch
):
    rng = np.random.default_rng(3)
    loans = defaultdict(Counter)
    for i in range(160):
        in_cluster = [f"K{i % 8}-{book}" for book in rng.integers(45, size=30)]
        loans[f"C{i}"].update(
            in_cluster + [f"K{cluster}-{rng.integers(45)}" for cluster in range(8)]
        )
    rows = [(member, isbn) for member in loans for isbn in loans[member].elements()]
    data_dir = data_dir_of(
        members=zip(loans),
        books=zip({isbn for _, isbn in rows}),
        issued_status=[
            (None, member, None, "2024-01-01", isbn) for member, isbn in rows
        ],
    )
    assign_clusters = recommendations._on_shelves
    rank_candidates = recommendations.top_per_group
    books, candidate_counts = {}, []

    def record_clusters(*args):
        clustered_df = assign_clusters(*args)
        books.update({book["isbn"]: book for book in clustered_df.collect()})
        return clustered_df

    def record_candidate_count(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return rank_candidates(candidates_df, *args)

    monkeypatch.setattr(recommendations, "_on_shelves", record_clusters)
    monkeypatch.setattr(recommendations, "top_per_group", record_candidate_count)
    monkeypatch.setattr(recommendations, "LOANS_PER_PIECE", 16, raising=False)
    result_df = run_recommend_books(spark, data_dir)
    expected = []
    for member, borrowed in loans.items():
        loans_per_cluster = Counter(
            books[isbn]["shelf"] for isbn in borrowed.elements()
        )
        candidates = []
        for book in (book for isbn, book in books.items() if isbn not in borrowed):
            affinity = max(
                loans_per_cluster[book["shelf"]] - recommendations.COINCIDENCE, 0
            )
            score = (
                affinity * book["share"]
                + recommendations.PRIOR_LOANS * book["popularity"]
            )
            candidates.append((-score, book["book"], book["isbn"]))
        top_ranked = enumerate(sorted(candidates)[:10], start=1)
        expected += [
            (member, rank, isbn, -neg_score)
            for rank, (neg_score, _, isbn) in top_ranked
        ]
    assert_rows(result_df, expected)
    assert max(candidate_counts) < 3 * len(expected)


def test_holdout_loans_do_not_affect_recommendations(spark, awkward_dir, without_later):
    full_df = run_recommend_books(spark, awkward_dir)
    validate_recommendations(full_df, split_borrowing_history(awkward_dir)[0])
    cutoff_df = run_recommend_books(spark, without_later("issued_status", "2025-03-01"))
    assert collect_row_counts(cutoff_df) == collect_row_counts(full_df)


def test_forecast_error_is_within_tolerance(spark, medium_dir):
    rows = run_forecast_category_loans(spark, medium_dir).collect()
    assert set(Counter(row["category"] for row in rows).values()) == {6}
    absolute_error = sum(
        abs(row["forecast_loans"] - row["actual_loans"]) for row in rows
    )
    assert absolute_error <= 0.25 * sum(row["actual_loans"] for row in rows)


def test_holdout_loans_do_not_affect_forecast(spark, awkward_dir, without_later):
    full_df = run_forecast_category_loans(spark, awkward_dir).where(
        "forecast_loans >= 0"
    )
    assert_matches_sql(
        full_df.drop("forecast_loans"), sql.ACTUAL_CATEGORY_LOANS_SQL, awkward_dir
    )
    cutoff_df = run_forecast_category_loans(
        spark, without_later("issued_status", "2025-03-01")
    )
    assert collect_row_counts(cutoff_df.drop("actual_loans")) == collect_row_counts(
        full_df.drop("actual_loans")
    )


def test_forecast_falls_back_to_mean_for_short_history(spark, data_dir_of):
    days = ["2025-01-05", "2025-02-05", "2025-02-06", "2025-02-07", "2025-03-31"]
    loans = [(f"L{n}", None, None, day, "K1") for n, day in enumerate(days)]
    data_dir = data_dir_of(books=[("K1", None, "Classic")], issued_status=loans)
    expected = [("Classic", "2025-03-01", 1, 2.0), ("Classic", "2025-04-01", 0, 2.0)]
    assert_rows(run_forecast_category_loans(spark, data_dir, months=2), expected)


def test_category_classifier_meets_holdout_accuracy_threshold(spark, medium_dir):
    rows = run_suggest_categories(spark, medium_dir).dropna(subset="category").collect()
    assert (
        np.mean([row["category"] == row["suggested_category"] for row in rows]) >= 0.65
    )


def test_categories_come_from_training_books_only(spark, data_dir_of):
    train_books = [("1", "comet", "Space"), ("2", "stew", "Food"), ("3", "pie", "Food")]
    test_books = [("8", "COMET", "Unseen"), ("9", None, "Unseen"), ("4", "comet", None)]
    expected = [("8", "Unseen", "Space"), ("9", "Unseen", "Food"), ("4", None, "Space")]
    assert_rows(
        run_suggest_categories(spark, data_dir_of(books=train_books + test_books)),
        expected,
    )
    untrained_df = run_suggest_categories(spark, data_dir_of(books=test_books))
    assert_rows(untrained_df, [(None,)] * 3, "suggested_category")


def test_segments_converge_with_low_within_cluster_variance(spark, medium_dir):
    result_df = run_segment_members(spark, medium_dir)
    assert_matches_sql(result_df.drop("segment"), sql.MEMBER_MEASURES_SQL, medium_dir)

    values = np.array([row[1:] for row in result_df.collect()], dtype=float)
    log_features = np.log1p(values[:, :3])
    segments = values[:, 3].astype(int) - 1
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert np.mean(squared_distances.argmin(1) == segments) >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (points**2).sum()


@pytest.mark.parametrize("different", [1, 3, 5])
def test_distinct_points_get_separate_segments_despite_duplicates(
    spark, data_dir_of, different
):
    days = ["2025-08-01"] * 40 + [f"2025-0{month}-01" for month in range(1, different)]
    data_dir = data_dir_of(
        members=[(f"C{n}",) for n in range(len(days))],
        issued_status=[(f"L{n}", f"C{n}", None, day) for n, day in enumerate(days)],
    )
    assignments = set(
        collect_row_counts(
            run_segment_members(spark, data_dir), "segment", "recency_days"
        )
    )
    assert sorted(segment for segment, _ in assignments) == list(
        range(1, different + 1)
    )
