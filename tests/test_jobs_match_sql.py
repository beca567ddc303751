"""Tests that jobs match their reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lendwright.jobs import find_jobs
from tests.support import assert_matches_sql, pin_as_of_date, get_reference_sql

JOBS = {name: job for name, job in find_jobs().items() if get_reference_sql(job)}

SORTED_JOBS = {
    "available_books",
    "category_income",
    "largest_authors",
    "member_directory",
    "most_lent_books",
    "new_active_members",
    "newest_loans",
    "overdue_loans",
    "premium_book_popularity",
    "top_employees",
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each leaves cores idle on small tables."""
    # Disable auto-broadcast so the edge-case tables use shuffled, salted joins like large tables.
    sessions = {"awkward_dir": spark.newSession()}
    sessions["awkward_dir"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def compare(name: str, session: SparkSession, data_dir: str) -> None:
        result = pin_as_of_date(JOBS[name])(session, data_dir)
        assert_matches_sql(
            result, get_reference_sql(JOBS[name]), data_dir, name in SORTED_JOBS
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            compare, name, sessions.get(tables, spark), request.getfixturevalue(tables)
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_only_expected_modules_lack_reference_sql():
    modules_without_sql = {
        job.__module__ for name, job in find_jobs().items() if name not in JOBS
    }
    assert {module for module in modules_without_sql if ".models." not in module} == {
        "lendwright.analytics.estimates",
        "lendwright.analytics.networks",
        "lendwright.plans.routine",
        "lendwright.streaming.corrections",
    }


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in find_jobs() if f"| `{name}` |" not in readme] == []
