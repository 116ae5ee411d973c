"""Large batches reach Python functions in small slices."""

from __future__ import annotations

import tracemalloc

import numpy as np

from shoplytics.llm import near_duplicates
from shoplytics.llm.columns import with_columns
from shoplytics.llm.language import Encoder
from shoplytics.llm.slices import SLICE_ROWS, map_slices


def test_slices_are_small_and_complete(spark):
    rows = spark.range(0, 2 * SLICE_ROWS + 5, 1, 1).selectExpr("id", "if(id = 3, null, 'x') AS text")
    sizes = lambda parts: (part.assign(n=len(part), missing=part["text"].isna().astype(int))[["id", "n", "missing"]] for part in parts)
    got = map_slices(rows, sizes, "id long, n long, missing long").collect()
    assert [r["id"] for r in got] == list(range(2 * SLICE_ROWS + 5))
    assert max(r["n"] for r in got) == SLICE_ROWS and [r["id"] for r in got if r["missing"]] == [3]


def test_similar_texts_are_compared_in_slices(spark, monkeypatch):
    """Made-up texts, more pairs than a slice holds: never more texts at once than a slice has."""
    seen = spark.sparkContext.accumulator(0)
    sets = near_duplicates.shingle_sets

    def watched(texts):
        if len(texts) > 2 * SLICE_ROWS:
            seen.add(1)
        return sets(texts)

    monkeypatch.setattr(near_duplicates, "shingle_sets", watched)
    docs = spark.range(0, 5 * SLICE_ROWS, 1, 1).selectExpr("id AS doc_id", "concat('a b c d e f ', id div 2) AS text")
    pairs = docs.where("doc_id % 2 = 0").selectExpr("doc_id AS a", "doc_id + 1 AS b")
    assert near_duplicates.similar_pairs(pairs, docs, 80).count() == 5 * SLICE_ROWS // 2
    assert seen.value == 0


def test_new_columns_are_computed_in_slices(spark):
    docs = spark.range(0, 2 * SLICE_ROWS + 5, 1, 1).selectExpr("id", "'x' AS text")
    got = with_columns(docs, lambda texts: {"held": [len(texts)] * len(texts)}, "held int").collect()
    assert [r["id"] for r in got] == list(range(2 * SLICE_ROWS + 5))
    assert max(r["held"] for r in got) == SLICE_ROWS


def test_bundling_many_ngrams_takes_little_memory():
    """Fifty thousand n-grams of made-up letters: their vectors are kept in bytes and weighted a few at a time."""
    encoder, letters = Encoder(), np.arange(97, 134)
    grams = (letters[:, None, None] + (letters[:, None] << 21) + (letters << 42)).ravel()[:50_000]
    tracemalloc.start()
    try:
        total = encoder.bundle(grams, np.ones(len(grams)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total.tolist() == encoder.vectors[:len(grams)].sum(0, dtype=int).tolist()
    assert peak < 100 << 20
