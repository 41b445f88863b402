import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import collect_rows
from tests.llm.corpus import (
    reference_components,
    documents,
    make_prose,
    with_conflicting_columns,
    words,
)
from zoneflow.llm import jaccard
from zoneflow.llm.shingle_sets import choose_min_prefix_matches


def make_shingles(text: str | None, n: int) -> set:
    # Encode first so that lowercasing and whitespace splitting are ASCII-only.
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def brute_force_jaccard(
    texts: dict, n: int = 5, percent: int = 75
) -> tuple[dict, list]:
    shingles = {doc_id: make_shingles(text, n) for doc_id, text in texts.items()}
    pairs = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    }
    return pairs, sorted(
        (doc_id, len(shingles[doc_id]), min_id)
        for doc_id, min_id in reference_components(shingles, pairs).items()
    )


def make_near_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate texts by successive random edits so that many pairs are near the threshold. Some share a passage."""
    rng = random.Random(seed)
    shared_passage = words(99, 40)
    texts = []
    for cluster in range(14):
        variants = [
            words(100 * seed + cluster, rng.choice([3, 8, 20, 60, 200]))
            + shared_passage * (cluster % 2)
        ]
        for _ in range(rng.randint(1, 24)):
            tokens = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + len(tokens) // 40)):
                index = rng.randrange(len(tokens) + 1)
                tokens[index : index + rng.randint(0, 2)] = words(
                    rng.randrange(10**6), rng.randint(0, 2)
                )
            variants.append(tokens)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("seed", "n", "percent"), [(1, 5, 75), (2, 2, 90), (3, 3, 50)])
def test_groups_match_brute_force(spark, seed, n, percent):
    texts = make_near_duplicate_texts(seed)
    groups_df = jaccard.find_near_duplicate_groups(
        documents(spark, texts.items()), n, percent, chunk_bytes=10_000
    )
    assert sorted(collect_rows(groups_df)) == brute_force_jaccard(texts, n, percent)[1]


def test_pairs_match_brute_force_when_skewed_shingles_are_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PORTION", 3)
    texts = make_near_duplicate_texts(4) | make_near_duplicate_texts(5)
    canonical_ids = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    pairs_df, members_df = jaccard.find_similar_pairs(
        documents(spark, texts.items()), chunk_bytes=10_000
    )
    expected, _ = brute_force_jaccard(
        {doc_id: text for text, doc_id in canonical_ids.items()}
    )
    assert len(expected) > 100
    assert sorted(collect_rows(pairs_df)) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert dict(collect_rows(members_df, "doc_id", "original")) == {
        doc_id: canonical_ids[text] for doc_id, text in texts.items()
    }


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    base_words = words(5, 150)
    candidate_counts = []
    original_verify = jaccard._PrefixJoin.verify
    texts = [
        " ".join([*base_words[: i % 150], f"own{i}", *base_words[i % 150 + 1 :]])
        for i in range(1500)
    ]

    def verify_spy(prefix_join, candidates_df):
        candidate_counts.append(candidates_df.select("a.id", "b.id").distinct().count())
        return original_verify(prefix_join, candidates_df)

    monkeypatch.setattr(jaccard._PrefixJoin, "verify", verify_spy)
    groups_df = jaccard.find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert set(collect_rows(groups_df, "component_id")) == {(0,)}
    assert sum(candidate_counts) < 5 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = make_prose(7, 60_000)
    texts = {
        1: None,
        2: None,
        3: "",
        4: " \n",
        5: "Few  Words",
        6: "few\twords\v",
        7: "few words more",
        8: "É b c",
        9: "é b c",
        10: "a b",
        11: "a b",
        12: "x x x x x x x x",
        13: "X x x x x",
        14: "x x x x",
        # Sharing three of four shingles is exactly at the threshold; three of five is below it.
        15: "a b c d e f g",
        16: "a b c d e f g h",
        17: "z y a b c d e f g",
        # These share a long prefix and would be indistinguishable if truncated.
        18: long_text,
        19: long_text + " end",
        20: long_text + " " + make_prose(8, 30_000),
    }
    rows = [
        *texts.items(),
        (5, texts[5]),
        (None, texts[5]),
        (21, "two texts"),
        (21, "for one id"),
    ]
    groups_df = jaccard.find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = brute_force_jaccard(texts)[1]
    assert sorted(collect_rows(groups_df)) == [*expected, (21, 1, 21)]
    assert {doc_id: min_id for doc_id, _, min_id in expected if min_id != doc_id} == {
        6: 5,
        13: 12,
        16: 15,
        19: 18,
    }


def test_prefix_extends_over_rare_shingles_and_stops_at_frequent_ones():
    assert choose_min_prefix_matches(np.array([2] * 100), 75) > 5
    assert choose_min_prefix_matches(np.array([2] * 28 + [9000] * 72), 75) == 3
    assert choose_min_prefix_matches(np.array([2] * 26 + [9000] * 74), 75) == 1
    assert choose_min_prefix_matches(np.array([5]), 1) == 1


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_near_duplicate_groups(documents(spark, []), percent=0)
