"""URL filter tests. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from lendwright.llm.queries import classify_page_urls
from lendwright.llm.sql import PAGE_VERDICTS_SQL
from lendwright.llm.url_filter import RuleTrie, classify_urls, build_url_rules
from tests.llm.corpus import assert_matches_sql, make_df
from tests.support import assert_rows

RULES_SCHEMA = "host string, path string, verdict string"


def random_urls(rng: random.Random, count: int) -> list[tuple[str, str]]:
    def sample_parts(choices: list[str], min_count: int) -> list[str]:
        return rng.choices(choices, k=rng.randint(min_count, 3))

    hosts = (".".join(sample_parts(["a", "b", "ab"], 1)) for _ in range(count))
    return [
        (host, "".join(sample_parts(["/", "/a", "/ab", "/.a"], 0))) for host in hosts
    ]


def brute_force_match(rules, host: str, path: str):
    matches = [
        (rule_host.count(".") + 1, len(path_prefix), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return max(matches, default=None)


@pytest.mark.parametrize("count", [3, 20, 200])
def test_trie_matches_brute_force(count):
    rng = random.Random(count)
    rules = [
        (*rule, rng.choice(["allow", "block"])) for rule in random_urls(rng, count)
    ]
    trie = RuleTrie(rules)
    for host, path in random_urls(rng, 2000):
        assert trie.longest_fit(host, path) == brute_force_match(rules, host, path)


def test_rules_split_across_tries_give_same_verdicts(spark):
    rng = random.Random(12)
    rules = [(*rule, rng.choice(["allow", "block"])) for rule in random_urls(rng, 40)]
    pages = random_urls(rng, 300)
    urls = make_df(
        spark, [(f"http://{host}{path}",) for host, path in pages], "url string"
    )
    classified = classify_urls(
        urls, make_df(spark, rules, RULES_SCHEMA), "block", trie_characters=1000
    )
    matches = [
        brute_force_match(rules, *page) or (0, 0, "block", None) for page in pages
    ]
    expected = [(*page, match[3], match[2]) for page, match in zip(pages, matches)]
    assert_rows(classified.drop("url"), expected)


def test_edge_cases_and_column_name_collisions(spark):
    long_path = "/x" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("site.test/no", "", "", None, "allow"),
        (
            "HTTP://WWW.Site.TEST/nope?to=a://b#c",
            "www.site.test",
            "/nope",
            "site.test/no",
            "block",
        ),
        ("a://site.test/No#/no", "site.test", "/No", "test/", "allow"),
        ("a://website.test/no", "website.test", "/no", "test/", "allow"),
        ("a://site.test?/no", "site.test", "", None, "allow"),
        ("a://É.test:80/", "É.test:80", "/", None, "allow"),
        (f"a://tie.test{long_path}", "tie.test", long_path, "tie.test", "block"),
    ] * 2
    pages = make_df(
        spark, [(row[0], "mine") for row in expected], "url string, verdict string"
    )
    rules = build_url_rules(
        spark, allow=["test/", "tie.test"], block=["Site.test/no", "tie.test"]
    )
    ignored_rules = make_df(
        spark,
        [(None, "/", "block"), ("", "", "block"), ("test", "", None)],
        RULES_SCHEMA,
    )
    assert_rows(classify_urls(pages, rules.union(ignored_rules)), expected)


def test_empty_inputs_and_unknown_verdicts(spark):
    page = make_df(spark, [("a://b/",)], "url string")
    assert classify_urls(page.limit(0), build_url_rules(spark, ["b"])).count() == 0
    assert_rows(
        classify_urls(page, build_url_rules(spark)),
        [("a://b/", "b", "/", None, "allow")],
    )
    with pytest.raises(ValueError, match="deny"):
        classify_urls(page, make_df(spark, [("b", None, "deny")], RULES_SCHEMA))


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        classify_page_urls(spark, medium_dir), PAGE_VERDICTS_SQL, medium_dir
    )
