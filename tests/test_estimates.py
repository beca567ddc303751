"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import pytest

from lendwright import Library
from lendwright.analytics import estimates, sql
from tests.support import fetch


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_close(result, expected: list[tuple]) -> None:
    """Assert that the grouping keys match and each count (last column) is within 5% or 2."""
    approx_counts = {row[:-1]: row[-1] for row in result.collect()}
    exact_counts = {row[:-1]: row[-1] for row in expected}
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_active_members(spark, data_dir):
    result = estimates.run_approx_active_members(spark, data_dir)
    assert_distinct_counts_close(result, fetch(data_dir, sql.EXACT_ACTIVE_MEMBERS_SQL))


def test_category_borrowers(spark, data_dir):
    result = estimates.run_approx_category_borrowers(spark, data_dir)
    assert_distinct_counts_close(
        result, fetch(data_dir, sql.EXACT_CATEGORY_BORROWERS_SQL)
    )


def test_loan_durations(spark, data_dir):
    durations = dict(fetch(data_dir, sql.LOAN_DURATIONS_SQL))
    result = estimates.run_approx_loan_durations(spark, data_dir).collect()
    assert {row[0]: row[1] for row in result} == {
        key: len(days) for key, days in durations.items()
    }
    for category, count, *quantiles in result:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            days = durations[category]
            assert estimate in days
            assert (
                sum(duration < estimate for duration in days) / count
                <= probability + 0.005
            )
            assert (
                sum(duration <= estimate for duration in days) / count
                >= probability - 0.005
            )


@pytest.mark.parametrize(
    "share", [0.001, 0.05], ids=["roomy sketch", "overfull sketch"]
)
def test_dominant_keys(spark, data_dir, share):
    counts = {row[:2]: row[2] for row in fetch(data_dir, sql.LOANS_PER_KEY_SQL)}
    threshold = share * Library.open(spark, data_dir).loans.count()
    result = estimates.run_approx_dominant_keys(spark, data_dir, share).collect()
    assert {row[:2] for row in result} >= {
        key for key, count in counts.items() if count >= threshold
    }
    for column, key, estimate in result:
        assert counts[column, key] >= threshold / 2
        assert abs(estimate - counts[column, key]) <= threshold / 2
