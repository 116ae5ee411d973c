"""The recurrent language model: exact counts, probabilities that add up, gradients, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from shoplytics.llm import language_model
from shoplytics.llm.language_model import HIDDEN, WORDS, ENDINGS, SCORE_LANES, Network, Vocabulary, even_lanes, first_weights, in_lanes, score_documents, windows

SCHEMA = "doc_id long, text string, word string, n string"   # clashing extra names


def made_up_texts() -> dict[int, str | None]:
    """A made-up language in which every word of the first half is followed by its partner, and odd texts."""
    rng = random.Random(6)
    pairs = [(f"a{i}", f"b{i}") for i in range(6)]
    texts = {i: " ".join(w for _ in range(60) for w in rng.choice(pairs)) for i in range(80)}
    return texts | {100: None, 101: "", 102: " \n", 103: "A0\tB0 never-seen \x1c Ünseen", 104: "b3 " * 3000}


def test_counts_are_exact_and_context_helps(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", WORDS + 1)
    texts = made_up_texts()
    extra = {200: " ".join(f"rare{i}" for i in range(WORDS + 200))}   # more words than a task is told of
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in (texts | extra).items()], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in score_documents(docs, docs.where("doc_id % 4 != 3 and doc_id != 104")).collect()}
    split = lambda t: [bytes(w) for w in (t or "").encode().lower().split()] + [b""]
    counts = Counter(w for i, t in (texts | extra).items() if i % 4 != 3 and i != 104 for w in split(t))
    total = sum(counts.values())
    for i, text in (texts | extra).items():
        words = split(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0
    held = [i for i in texts if i % 4 == 3 and i < 100]
    assert sum(got[i]["score"] for i in held) > sum(got[i]["base_score"] for i in held)


def small_network() -> tuple[Network, np.ndarray]:
    known = Vocabulary([b"", b"x", b"y"], np.array([5, 3, 2]), np.full(ENDINGS, 4), np.full(ENDINGS, 2), 74, 35)
    return Network(first_weights(known)), np.random.default_rng(1).integers(0, WORDS + ENDINGS, (4, 3))


def test_unit_probabilities_add_up_to_one():
    network, _ = small_network()
    state = np.random.default_rng(2).normal(size=(1, HIDDEN)).astype(np.float32)
    logs, _, _ = network.predict(np.repeat(state, WORDS + ENDINGS, 0), np.arange(WORDS + ENDINGS))
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_gradients_match_differences():
    """With momentum off, one step's first moment is a tenth of the slope."""
    network, units = small_network()
    goes_on, state, real = np.ones((4, 3, 1), np.float32), np.zeros((3, HIDDEN), np.float32), np.ones((4, 3), bool)
    goes_on[2, 1] = 0

    def loss(weights: dict) -> float:
        weights = Network({k: v.astype(float) for k, v in weights.items()})
        states, _ = weights.read(units, goes_on, state)
        return -weights.predict(states.reshape(-1, HIDDEN).astype(float), units.ravel())[0].mean()

    before = {k: v.copy() for k, v in network.w.items()}
    network.learn(units, units, goes_on, real, state, 0.01)
    for name in before:
        place = np.unravel_index(np.abs(network.first[name]).argmax(), before[name].shape)
        sides = []
        for by in (0.01, -0.01):
            changed = {k: v.copy() for k, v in before.items()}
            changed[name][place] += by
            sides.append(loss(changed))
        assert 10 * network.first[name][place] == pytest.approx((sides[0] - sides[1]) / 0.02, rel=0.02)


def test_documents_stay_whole_in_lanes():
    documents = [np.full(n, i) for i, n in enumerate((5, 70, 1, 40))]
    units, owner = in_lanes(documents, 2)
    assert [int((owner == i).sum()) for i in range(4)] == [5, 70, 1, 40] and (units[owner < 4] == owner[owner < 4]).all()


def test_one_long_document_does_not_stretch_the_lanes_of_all():
    documents = [np.full(n, i) for i, n in enumerate([40_000, *[50] * 2000])]
    total = sum(map(len, documents))
    units, owner = in_lanes(documents, even_lanes(documents, SCORE_LANES))
    assert units.size < 2 * total
    units, owner = in_lanes(documents, 64)   # lanes that have ended are not read on
    read = [owners for *_, owners in windows(units, owner, len(documents))]
    assert sum(int((owners < len(documents)).sum()) for owners in read) == total and sum(owners.size for owners in read) < 1.1 * total


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert score_documents(nothing, nothing).count() == 0
    some = spark.createDataFrame([(1, "one two", "x", "x")], SCHEMA)
    row = score_documents(some, nothing).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0) and row["score"] < 0
