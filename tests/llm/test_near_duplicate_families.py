"""Near duplicates in one large family of made-up texts: many lie close to the similarity limit."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplytics.llm import near_duplicates

SIZE = 150


def family() -> dict[int, str]:
    """Texts made from one template by replacing, adding and dropping words, and by cutting both ends."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    template = rng.choices(vocabulary, k=110)
    texts = {}
    for i in range(SIZE):
        words = template[rng.choice((0, 0, 4, 9)):len(template) - rng.choice((0, 0, 5, 12))]
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(words))
            words[at:at + rng.choice((0, 1, 1, 2))] = rng.choices(vocabulary, k=rng.choice((0, 1, 1)))
        texts[i] = " ".join(words)
    return texts


def brute_force(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("bands_find_links", [True, False])
def test_no_link_of_a_family_is_lost(spark, monkeypatch, bands_find_links):
    """Without the links found by min-hash bands, the token-group matrix alone must find them all."""
    compare, calls = near_duplicates.similar_pairs, []

    def later_pairs_only(pairs, docs, percent):
        calls.append(1)
        return compare(pairs if bands_find_links or len(calls) > 1 else pairs.limit(0), docs, percent)

    monkeypatch.setattr(near_duplicates, "similar_pairs", later_pairs_only)
    texts = family()
    want = brute_force(texts)
    assert 1 < len(set(want.values())) < SIZE
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == want


def meeting_rows(spark, docs: int, tokens: int):
    """Made-up documents, each a group of its own, that all hold the same tokens."""
    return spark.range(docs).selectExpr("id AS doc_id", "id AS group", "100L AS n", "5L AS needed", "125L AS reach", "true AS core", "true AS seek",
                                        f"explode(sequence(1L, {tokens}L)) AS token")


def test_documents_meet_once_however_many_tokens_they_share(spark):
    guests, hosts = near_duplicates.meeting_places(meeting_rows(spark, 40, 30))
    assert guests.count() == hosts.count() == 40


def test_crowded_places_lose_no_meeting(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEETING_SHINGLES", 5000)
    guests, hosts = near_duplicates.meeting_places(meeting_rows(spark, 40, 30))
    assert guests.select("seat").distinct().count() > 1
    assert guests.join(hosts, "seat").select("doc_id", "group").distinct().count() == 40 * 40


def test_shared_tokens_are_counted_over_several_products(monkeypatch):
    monkeypatch.setattr(near_duplicates, "MATRIX_TOKENS", 3)
    docs, groups = [np.array([9, 1, 4, 7, 8]), np.array([2])], [np.array([1, 4, 5, 9, 8]), np.array([3]), np.array([7, 2])]
    assert near_duplicates.shared_tokens(docs, groups).tolist() == [[4, 0, 1], [0, 0, 1]]
