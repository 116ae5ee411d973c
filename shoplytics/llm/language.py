"""Language of a text by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram vector binds the
vectors of its letters, each permuted by its place; a text's vector bundles
(adds) those of all its n-grams.  A language's prototype bundles its texts, and
a text gets the language whose prototype has the largest cosine with it.

Texts that are null or have no letters get the language ``und`` and score 0; so
does every text when no labelled text exists.  Equal cosines go to the first
language by name.  Labels, sources and ids take no part in a prediction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoplytics.llm.columns import with_columns
from shoplytics.llm.slices import map_slices

DIMENSIONS = 512
NGRAM = 3
NO_LANGUAGE = "und"
LETTERS = re.compile(r"[^\W\d_]+")
CACHED_NGRAMS = 50_000   # n-gram vectors kept per worker
BUNDLED_NGRAMS = 4_096   # n-gram vectors weighted and added at once


def letters_only(run: str) -> str:
    """``run`` without number signs such as superscripts, fractions and Roman numerals, which count as word characters."""
    return run if run.isalpha() else "".join(filter(str.isalpha, run))


class Encoder:
    """Text vectors; letter vectors follow from the letter's code, so all workers agree."""

    def __init__(self, dimensions: int = DIMENSIONS, ngram: int = NGRAM) -> None:
        self.dimensions, self.ngram = dimensions, ngram
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.vectors = np.empty((1024, dimensions), np.int8)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).integers(0, 2, self.dimensions, np.int8) * 2 - 1
        return self.letters[code]

    def _row(self, gram: int) -> int:
        if gram not in self.rows:
            if len(self.rows) == len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.empty_like(self.vectors)])
            vector = np.ones(self.dimensions, np.int8)
            for place in range(self.ngram):
                vector *= np.roll(self._letter(gram >> 21 * place & 0x1FFFFF), place)
            self.vectors[len(self.rows)] = vector
            self.rows[gram] = len(self.rows)
        return self.rows[gram]

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams of the lower-cased words, blanks between them, and their counts."""
        words = [*filter(None, map(letters_only, LETTERS.findall((text or "").lower())))]
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        grams = sum(codes[place:len(codes) - self.ngram + 1 + place] << 21 * place for place in range(self.ngram))
        return np.unique(grams, return_counts=True)

    def bundle(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.zeros(self.dimensions, np.float32)
        for i in range(0, len(grams), BUNDLED_NGRAMS):
            part = grams[i:i + BUNDLED_NGRAMS].tolist()
            if len(self.rows) + len(part) > 2 * CACHED_NGRAMS:
                self.rows.clear()
            rows = [self._row(g) for g in part]
            total += counts[i:i + BUNDLED_NGRAMS].astype(np.float32) @ self.vectors[rows].astype(np.float32)
        return total


@lru_cache(maxsize=1)
def task_encoder() -> Encoder:
    """One encoder per worker process."""
    return Encoder()


def language_prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Unit prototypes of all languages in ``labelled`` (text, lang), less what they have in common.

    The driver gets one vector per language.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for text, lang in zip(batch["text"], batch["lang"]):
                grams, counts = encoder.counts(text)
                if len(grams):
                    found.setdefault(lang, []).append((grams, counts / np.linalg.norm(counts)))
            for lang, parts in found.items():   # bundling is a sum, so equal n-grams are added first
                grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                vector = encoder.bundle(grams, np.bincount(place, np.concatenate([w for _, w in parts])))
                sums[lang] = sums.get(lang, 0) + vector.astype(float)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(len(vector)), "value": vector})

    parts = map_slices(labelled.select("text", "lang").where("lang is not null"), add, "lang string, place int, value double")
    sums = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    if sums.empty:
        return [], np.zeros((0, DIMENSIONS))
    table = sums.pivot(index="lang", columns="place", values="value").sort_index()
    vectors = table.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if len(vectors) > 1:
        vectors = vectors - vectors.mean(0)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return list(table.index), vectors.astype(np.float32)


def predict_language(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with the chosen prototype (negative: 0)."""
    def predict(texts: list[str | None]) -> dict[str, list]:
        encoder, found = task_encoder(), []
        for text in texts:
            grams, counts = encoder.counts(text)
            if not len(grams) or not languages:
                found.append((NO_LANGUAGE, 0.0))
                continue
            vector = encoder.bundle(grams, counts)
            cosines = prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-12)
            best = int(cosines.argmax())
            found.append((languages[best], min(1.0, max(0.0, float(cosines[best])))))
        return {"lang_pred": [x for x, _ in found], "score": [x for _, x in found]}

    return with_columns(docs, predict, "lang_pred string, score double")
