from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lendwright.llm import jaccard
from lendwright.llm.arrays import mix64
from lendwright.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from lendwright.llm.prefixes import signatures
from lendwright.llm.queries import similar_document_groups
from lendwright.llm.sql import SIMILAR_DOCUMENT_GROUPS_SQL
from tests.llm.corpus import (
    assert_matches_sql,
    make_df,
    random_text,
    random_words,
    split_words,
)
from tests.support import assert_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text)
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def jaccard_similarity(left: frozenset, right: frozenset) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def brute_force_groups(rows, similarity: SimilarityConfig) -> list[tuple]:
    sets = {doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for left_id, right_id in combinations(sets, 2):
        if jaccard_similarity(sets[left_id], sets[right_id]) >= similarity.fraction:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(groups[doc_id]), len(groups[doc_id]))
        for doc_id in sets
    ]


def generate_near_duplicates(seed: int, count: int) -> list[tuple]:
    """Generate texts by mutating earlier ones, so that many pairs lie near any threshold."""
    rng = random.Random(seed)
    texts = [random_words(rng, length, 40) for length in (1, 2, 5, 9, 17, 34, 66, 130)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = random_words(
                rng, rng.randrange(3), 40
            )
        texts.append(words)
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def compute_signatures(
    sets: list[frozenset], threshold: Fraction, limits
) -> list[dict[int, int]]:
    counts = Counter(token for token_set in sets for token in sorted(token_set))
    token_ids = {token: token_id for token_id, token in enumerate(counts)}
    entries = [
        (i, token_ids[t], counts[t])
        for i, token_set in enumerate(sets)
        for t in token_set
    ]
    set_ids, tokens, frequencies = np.array(
        [entry for entry in entries if entry[2] > 1]
    ).T
    sizes = np.array([len(token_set) for token_set in sets])
    hashes = mix64(tokens.astype(np.uint64))
    signatures_by_set = defaultdict(dict)
    for i, signature, max_match_size in zip(
        *signatures(sizes, set_ids, hashes, frequencies, threshold, limits)
    ):
        signatures_by_set[i][signature] = max_match_size
    return [signatures_by_set[i] for i in range(len(sets))]


@pytest.mark.parametrize("threshold", ["1/5", "1/2", "4/5", "17/20", "1"])
@pytest.mark.parametrize("limits", [(), (1, 1), (3, 12), (2, 5, 9)])
def test_similar_sets_share_signature_within_size_bounds(threshold, limits):
    for seed in range(3):
        sets = [shingles(text, 2) for _, text in generate_near_duplicates(seed, 120)]
        signatures_by_set = compute_signatures(sets, Fraction(threshold), limits)
        for (left, left_sigs), (right, right_sigs) in combinations(
            zip(sets, signatures_by_set), 2
        ):
            if jaccard_similarity(left, right) >= Fraction(threshold):
                shared = left_sigs.keys() & right_sigs.keys()
                assert any(
                    left_sigs[key] >= len(right) and right_sigs[key] >= len(left)
                    for key in shared
                )


def test_token_combinations_generate_fewer_candidates_than_single_frequent_tokens():
    rng = random.Random(7)
    sets = [frozenset(rng.sample(range(2000), 60)) for _ in range(400)]

    def count_candidates(limits) -> int:
        signatures_by_set = compute_signatures(sets, Fraction(4, 5), limits)
        return sum(
            bool(left.keys() & right.keys())
            for left, right in combinations(signatures_by_set, 2)
        )

    assert count_candidates((1, 2)) < count_candidates(()) / 10


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85),
        SimilarityConfig(2, 0.7, class_limits=(2, 6), block_bytes=4000),
    ],
)
def test_groups_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(8, 400)
    groups_df = find_near_duplicate_groups(make_df(spark, rows), similarity)
    assert_rows(groups_df, brute_force_groups(rows, similarity))


def test_join_returns_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_NODES", 4)
    rows = generate_near_duplicates(9, 150)
    sets = {doc_id: shingles(text, 3) for doc_id, text in rows}
    canonical_ids = {
        s: min(i for i in sets if sets[i] == s) for s in sets.values() if s
    }
    edges_df, members_df = jaccard_join(
        make_df(spark, rows), SimilarityConfig(3, 0.75, class_limits=(3, 9))
    )
    pairs = combinations(sorted(canonical_ids, key=canonical_ids.get), 2)
    scored = [
        (canonical_ids[left], canonical_ids[right], jaccard_similarity(left, right))
        for left, right in pairs
    ]
    assert_rows(
        edges_df, [(a, b, float(score)) for a, b, score in scored if score >= 0.75]
    )
    assert_rows(
        members_df,
        [(doc_id, canonical_ids.get(s, doc_id)) for doc_id, s in sets.items()],
    )


@pytest.mark.parametrize("with_original", [True, False])
def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch, with_original):
    rng = random.Random(23)
    verified_counts = []
    verify = jaccard._ShingleIndex.verify
    original = random_words(rng, 150)

    def make_variant() -> str:
        """Return a near duplicate of the original that rarely matches another variant."""
        positions = rng.sample(range(150), 3)
        return " ".join(
            random_text(rng, 1) if i in positions else w for i, w in enumerate(original)
        )

    def verify_spy(index, candidates):
        verified_counts.append(candidates.distinct().count())
        return verify(index, candidates)

    monkeypatch.setattr(jaccard._ShingleIndex, "verify", verify_spy)
    rows = list(
        enumerate(
            [make_variant() for _ in range(400)] + [" ".join(original)] * with_original
        )
    )
    assert_rows(
        find_near_duplicate_groups(make_df(spark, rows)),
        brute_force_groups(rows, SimilarityConfig()),
    )
    assert sum(verified_counts) < 10 * len(rows)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(10)
    long_text = random_text(rng, 100_000)
    nine_words = "a b c d e f g h i"
    return [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \n"),
            (5, "Two WORDS"),
            (6, "two\twords"),
        ],
        *[
            (7, "É"),
            (8, "é"),
            (None, "two words"),
            (9, "same"),
            (9, "same"),
            (None, "alone"),
        ],
        *[(10, nine_words), (11, nine_words[:-2]), (12, nine_words[4:])],
        *[
            (13, long_text),
            (14, f"other start {long_text}"),
            (15, long_text[:400_000] + random_text(rng, 50_000)),
        ],
    ]


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    groups_df = find_near_duplicate_groups(make_df(spark, make_edge_case_rows()))
    singletons = [(doc_id, doc_id) for doc_id in (1, 2, 3, 4, 7, 8, 12, 15, None)]
    duplicates = [
        (5, 5),
        (6, 5),
        (None, 5),
        (9, 9),
        (9, 9),
        (10, 10),
        (11, 10),
        (13, 13),
        (14, 13),
    ]
    assert_rows(groups_df, singletons + duplicates, "doc_id", "component_id")


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    schema = "doc_id long, text string, block string, `a.b` array<int>"
    rows = [(*row, "mine", [1]) for row in make_edge_case_rows()]
    deduplicated_df = drop_near_duplicates(make_df(spark, rows, schema))
    assert deduplicated_df.columns == ["doc_id", "text", "block", "a.b"]
    assert_rows(
        deduplicated_df,
        [row for i, row in enumerate(rows) if i not in (5, 8, 10, 13, 16)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, medium_dir):
    groups_df = similar_document_groups(spark, medium_dir)
    assert_matches_sql(groups_df, SIMILAR_DOCUMENT_GROUPS_SQL, medium_dir)
