"""Text quality from document labels by attention over passages.

A text is a bag of passages (its lines; long lines in parts).  A small network
encodes every passage, a gated attention weighs the passages against each other,
and the weighted mean gives the score, so a document label teaches which passages
matter.  The network learns from a bounded sample of labelled documents; every
text is then scored whole.

A null or empty text is one empty passage and gets a score like any other.
Without labelled texts, or with one label alone, the score is that share (0.5 with none).
Labels, languages, sources and ids take no part in a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoplytics.llm.columns import with_columns

PASSAGE_WORDS = 120
FEATURES = 256 + 5
TRAINING_DOCUMENTS = 4000   # labelled documents that the network learns from, at most
HIDDEN, GATES = 32, 16


def passages(text: str | None) -> np.ndarray:
    """One feature row per passage: its byte profile, length, repeated words and word length."""
    rows = []
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        words = line.split()
        for i in range(0, len(words), PASSAGE_WORDS):
            part = words[i:i + PASSAGE_WORDS]
            data = b" ".join(part)
            row = np.zeros(FEATURES, np.float32)
            row[:256] = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data))
            row[256:] = (len(set(part)) / len(part), sum(map(bytes.__eq__, part, part[1:])) / len(part),
                         len(part) / PASSAGE_WORDS, len(data) / len(part) / 10, 1)
            rows.append(row)
    return np.stack(rows) if rows else np.zeros((1, FEATURES), np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionScorer:
    """Weights of the network; ``constant`` replaces it when there was nothing to learn."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    constant: float | None = None

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores of the bags that begin at rows ``starts``, and what the gradient needs."""
        w = self.weights
        code = np.tanh(x @ w["code"])
        view, gate = np.tanh(code @ w["view"]), sigmoid(code @ w["gate"])
        sizes = np.diff(np.append(starts, len(x)))
        bag = np.repeat(np.arange(len(starts)), sizes)
        logit = (view * gate) @ w["attend"]
        share = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
        share /= np.add.reduceat(share, starts)[bag]
        mean = np.add.reduceat(share[:, None] * code, starts)
        return sigmoid(mean @ w["out"] + w["bias"][0]), mean, share, code, view, gate, bag

    def score(self, text: str | None) -> float:
        if self.constant is not None:
            return self.constant
        return float(self.forward(passages(text), np.zeros(1, int))[0][0])


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 64, rate: float = 0.003, seed: int = 7) -> AttentionScorer:
    """Minimise the log loss over the documents with Adam."""
    if len(set(labels.tolist())) < 2:
        return AttentionScorer(constant=float(labels.mean()) if len(labels) else 0.5)
    rng = np.random.default_rng(seed)
    shapes = {"code": (FEATURES, HIDDEN), "view": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "out": (HIDDEN,), "bias": (1,)}
    w = {k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
    model, first, second, step = AttentionScorer(w), {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            x = np.concatenate([bags[j] for j in chosen])
            starts = np.cumsum([0, *(len(bags[j]) for j in chosen[:-1])])
            p, mean, share, code, view, gate, bag = model.forward(x, starts)
            loss = (p - labels[chosen]) / len(chosen)
            d_mean = loss[:, None] * w["out"]
            pull = (d_mean[bag] * code).sum(1)
            d_logit = share * (pull - np.add.reduceat(share * pull, starts)[bag])
            d_both = d_logit[:, None] * w["attend"]
            d_view, d_gate = d_both * gate * (1 - view ** 2), d_both * view * gate * (1 - gate)
            d_code = (share[:, None] * d_mean[bag] + d_view @ w["view"].T + d_gate @ w["gate"].T) * (1 - code ** 2)
            slopes = {"code": x.T @ d_code, "view": code.T @ d_view, "gate": code.T @ d_gate,
                      "attend": (view * gate).T @ d_logit, "out": mean.T @ loss, "bias": loss.sum(keepdims=True)}
            step += 1
            for k, g in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                w[k] -= (rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionScorer:
    """Learn from the ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) name; beyond ``most`` documents, from
    those with the smallest id hashes.  They are chosen by id alone, so no other text leaves its place."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "bag": [passages(t).astype(np.float16).tobytes() for t in batch["text"]]})

    chosen = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality")) \
        .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").mapInPandas(encode, "doc_id long, quality int, bag binary").collect()
    rows.sort(key=lambda r: r["doc_id"])   # the same network whatever the order of the tasks
    bags = [np.frombuffer(r["bag"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows]
    return fit(bags, np.array([r["quality"] for r in rows], np.float32))


def score_quality(docs: DataFrame, model: AttentionScorer, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted``, 1 from ``threshold`` on."""
    def score(texts: list[str | None]) -> dict[str, list]:
        scores = [model.score(text) for text in texts]
        return {"score": scores, "predicted": [int(x >= threshold) for x in scores]}

    return with_columns(docs, score, "score double, predicted int")
