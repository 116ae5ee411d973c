"""Vector codes against a brute-force version in whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoplytics.llm import vector_codes
from shoplytics.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<double>, code string, label int"   # a clashing extra name


def brute_force(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codebooks, codes and errors with plain loops."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in sorted(vectors.items())}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda part, p: min((far(part, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        chosen = {i: [best(v[p], p)[1] for p in range(parts)] for i, v in cut.items()}
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if chosen[i][p] == k]
                if own:
                    books[p][k] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: [best(v[p], p) for p in range(parts)] for i, v in cut.items()}
    return books, {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("entries", [5, 256])
def test_codes_match_brute_force(spark, monkeypatch, entries):
    monkeypatch.setattr(vector_codes, "ENTRIES", entries)
    monkeypatch.setattr(vector_codes, "BATCH_ROWS", 16)
    x = np.random.default_rng(4).normal(size=(90, 8)).round(2)
    x[30:50] = x[30]   # ties and repeated rows
    good = {i * 3: v.tolist() for i, v in enumerate(x)}
    odd = [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (1003, []), (1004, [1.0] * 4), (1005, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, "x", None) for i, v in [*good.items(), *odd]], SCHEMA).repartition(3)
    coded, codebooks = compress_vectors(table, rounds=4)
    books, expected = brute_force(good, 4, entries, 4)
    assert codebooks.tolist() == books
    assert {r["id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == expected


def test_empty_tables_and_bad_widths(spark):
    coded, codebooks = compress_vectors(spark.createDataFrame([(1, None, "x", 1)], SCHEMA))
    assert coded.count() == 0 and codebooks.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 6, "x", 1)], SCHEMA))
    with pytest.raises(ValueError, match="must not exceed"):
        compress_vectors(spark.createDataFrame([(1, [1e300] * 4, "x", 1)], SCHEMA))
