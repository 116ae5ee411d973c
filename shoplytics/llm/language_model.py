"""Log-likelihood of whole documents under a gated recurrent language model.

Tokens are words (runs of bytes other than ASCII white space, A to Z lower-cased) and
one end per document.  The network reads a document from its first to its last token;
its state is carried from window to window, and gradients go back one window.

The output is factored: a class is predicted first, then the word within its class.
The ``CLASSES * CLASS_WORDS`` most frequent words have classes of their own.  Every
other word belongs to the class of its ending, within which it has the probability
(count + 1) / (tokens + words + 1); one share is left for words never seen.  These
counts cover all training documents: the most frequent words go to every task, the
others are joined to the documents that hold them.

Every training document is learned from once.  Each task trains a copy of the network
on its share, and the copies are averaged, weighted by their tokens; this happens three
times, with growing shares.

A null or empty text has its end only.  Without training documents a token's
probability is that of an untrained network.  An empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoplytics.session import run_dir

END = b""
HIDDEN, WINDOW = 16, 32
TRAIN_LANES, SCORE_LANES = 64, 512   # documents read side by side
CLASSES, CLASS_WORDS, ENDINGS = 16, 32, 16
LARGEST_WEIGHT = 4
WORDS = CLASSES * CLASS_WORDS
KNOWN_WORDS = 1 << 16                 # words whose counts go to every task
SHARES = (1, 4, 16)                   # sixteenths of the documents learned from after each round
RATES = (0.01, 0.007, 0.004)
SEGMENTS = 16                         # parts in which the copies of the network are added up
HELD_WORDS = 1_000_000                # words a task counts before it passes them on


def words_of(data: bytes | None) -> list[bytes]:
    return (data or b"").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all ``texts``; the end is the empty word."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for data in batch["text"]:
                held.update(words_of(data))
                held[END] += 1
                if len(held) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    return texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Codes(dict):
    """Numbers of the frequent words; any other word gets one for its ending behind them."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + word[-1] % ENDINGS


@dataclass
class Vocabulary:
    """Frequent words with their counts, and what is needed of all others."""

    words: list[bytes]
    counts: np.ndarray      # by code
    ending_tokens: np.ndarray   # tokens and distinct words of each ending, without the network's own words
    ending_words: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        self.counts = np.pad(self.counts, (0, ENDINGS))
        others = [word[-1] % ENDINGS for word in self.words[WORDS:]]
        own = np.arange(len(self.words) - len(others))
        self.unit = np.concatenate([own, WORDS + np.array([*others, *range(ENDINGS)])]).astype(np.int16)   # a word of the network, or an ending
        self.log_share = np.log10(self.ending_tokens + self.ending_words + 1.0)

    def codes(self) -> Codes:
        return Codes(zip(self.words, range(len(self.words))))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The driver gets ``KNOWN_WORDS`` words at most."""
    top = counts.orderBy(F.col("word") != F.lit(END), F.desc("n"), "word").limit(KNOWN_WORDS).collect()
    words, known = [bytes(row["word"]) for row in top], np.array([row["n"] for row in top], np.int64)
    last = F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int") % ENDINGS
    tokens, distinct = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for row in counts.groupBy(F.coalesce(last, F.lit(0)).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[row["ending"]], distinct[row["ending"]] = row["n"], row["words"]
    total, everything = int(tokens.sum()), int(distinct.sum())
    for word, n in zip(words[:WORDS], known):
        tokens[word[-1] % ENDINGS if word else 0] -= n
        distinct[word[-1] % ENDINGS if word else 0] -= 1
    if not words:   # documents still end
        words, known = [END], np.zeros(1, np.int64)
    return Vocabulary(words, known, tokens, distinct, total, everything)


def first_weights(known: Vocabulary, seed: int = 3) -> dict[str, np.ndarray]:
    """Random weights whose biases already give every class and word its share of the training tokens."""
    rng = np.random.default_rng(seed)
    own = np.full(WORDS, 1e-3)
    own[:len(known.words)] = np.maximum(known.counts[:min(WORDS, len(known.words))], 1e-3)
    mass = np.concatenate([own.reshape(CLASSES, -1).sum(1), known.ending_tokens]) + 1
    shapes = {"input": (WORDS + ENDINGS, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "class": (HIDDEN, CLASSES + ENDINGS), "word": (CLASSES, HIDDEN, CLASS_WORDS)}
    weights = {name: (rng.normal(size=shape) * 0.1).astype(np.float32) for name, shape in shapes.items()}
    within = own.reshape(CLASSES, -1)
    for name, share in (("class_bias", mass), ("word_bias", within)):   # as many below as above zero
        logs = np.log(share)
        weights[name] = np.clip(logs - (logs.max(-1, keepdims=True) - LARGEST_WEIGHT), -LARGEST_WEIGHT, LARGEST_WEIGHT).astype(np.float32)
    return weights


def views(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The parts of ``flat`` by name, in the shapes of ``like``."""
    parts = np.split(flat, np.cumsum([v.size for v in like.values()])[:-1])
    return {name: part.reshape(v.shape) for (name, v), part in zip(like.items(), parts)}


class Network:
    """A gated recurrent unit with a class-factored softmax over ``units`` (words of the network, then endings).

    Weights stay within ``LARGEST_WEIGHT`` and states within one, so exponentials never overflow.
    """

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.flat = np.concatenate([v.ravel() for v in weights.values()])
        self.flat_first, self.flat_second = np.zeros_like(self.flat), np.zeros_like(self.flat)
        self.w, self.first, self.second = (views(flat, weights) for flat in (self.flat, self.flat_first, self.flat_second))
        self.steps = 0

    def read(self, inputs: np.ndarray, goes_on: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """States from which each token of a window is predicted, and what the gradient needs of each step.

        The latter have the lanes in their last axis, so that each step works on unbroken memory."""
        turn, (steps, lanes) = self.w["state"].T.copy(), inputs.shape
        fed = self.w["input"][inputs].transpose(0, 2, 1).copy()
        states, before, new = (np.empty((steps, HIDDEN, lanes), turn.dtype) for _ in range(3))
        pulled, gates = np.empty((steps, 3 * HIDDEN, lanes), turn.dtype), np.empty((steps, 2 * HIDDEN, lanes), turn.dtype)
        state = state.T
        for x, goes, last, now, pull, gate, to in zip(fed, goes_on.transpose(0, 2, 1), before, new, pulled, gates, states):
            np.matmul(turn, np.multiply(state, goes, out=last), out=pull)
            np.tanh(np.add(x[:2 * HIDDEN], pull[:2 * HIDDEN], out=gate), out=gate)
            gate += 1
            gate *= 0.5
            np.multiply(gate[HIDDEN:], pull[2 * HIDDEN:], out=now)
            now += x[2 * HIDDEN:]
            np.tanh(now, out=now)
            state = np.subtract(last, now, out=to)
            state *= gate[:HIDDEN]
            state += now
        return states.transpose(0, 2, 1), (before, pulled[:, 2 * HIDDEN:], gates[:, :HIDDEN], gates[:, HIDDEN:], new)

    def predict(self, states: np.ndarray, units: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, list]]:
        """Log-probability of each unit; with ``weight``, also the weighted slopes of the class scores, the rows in the order
        of their classes and, per class, its part of that order and the slopes of its word scores."""
        of = np.where(units < WORDS, units // CLASS_WORDS, units - (WORDS - CLASSES)).astype(np.uint8)

        def share(scores: np.ndarray, true: np.ndarray, weight: np.ndarray | None) -> np.ndarray:
            np.exp(scores, out=scores)
            total, rows = scores @ np.ones(scores.shape[1], scores.dtype), np.arange(len(scores))
            logs = np.log(scores[rows, true] / total)
            if weight is not None:
                scores *= (weight / total)[:, None]
                scores[rows, true] -= weight
            return logs

        classes = states @ self.w["class"]
        classes += self.w["class_bias"]
        logs, parts = share(classes, of, weight), []
        order = np.argsort(of, kind="stable")
        edges = np.searchsorted(of[order], np.arange(CLASSES + 1)).tolist()
        order = order[:edges[-1]]
        states, true, within = states[order], units[order] % CLASS_WORDS, np.empty(len(order), logs.dtype)
        weight = None if weight is None else weight[order]
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                words = states[a:b] @ self.w["word"][k]
                words += self.w["word_bias"][k]
                within[a:b] = share(words, true[a:b], None if weight is None else weight[a:b])
                parts.append((k, slice(a, b), words))
        logs[order] += within
        return logs, classes, (order, parts)

    def learn(self, inputs: np.ndarray, units: np.ndarray, goes_on: np.ndarray, real: np.ndarray, state: np.ndarray, rate: float,
              lanes: int | None = None) -> np.ndarray:
        """One step of Adam on a window; returns the state behind it.  ``lanes`` counts those that have ended, too."""
        states, (before, old, keep, reset, new) = self.read(inputs, goes_on, state)
        flat, size = states.reshape(-1, HIDDEN), len(real) * (lanes or real.shape[1])
        _, classes, (order, parts) = self.predict(flat, units.ravel(), (real.ravel() / np.float32(size)).astype(np.float32))
        slope_of = np.zeros_like(self.flat)
        slopes = views(slope_of, self.w)
        slopes["class"][:], slopes["class_bias"][:] = flat.T @ classes, classes.sum(0)
        back, ordered = classes @ self.w["class"].T, flat[order]
        more = np.empty_like(ordered)
        for k, part, words in parts:
            slopes["word"][k], slopes["word_bias"][k] = ordered[part].T @ words, words.sum(0)
            np.matmul(words, self.w["word"][k].T, out=more[part])
        back[order] += more
        # How the two gates and the new state change what a step passes on; the loop only adds up over time.
        fresh = (1 - keep) * (1 - new * new)
        slope = np.stack([(before - new) * (2 * keep * (1 - keep)), fresh * old * (2 * reset * (1 - reset)), fresh], 1)
        bent = slope.copy()
        bent[:, 2] *= reset
        pulls = back.reshape(states.shape).transpose(0, 2, 1).copy()
        turn, carried = self.w["state"], np.zeros_like(pulls[0])
        for pull, through, kept, goes in zip(pulls[::-1], bent[::-1], keep[::-1], goes_on.transpose(0, 2, 1)[::-1]):
            pull += carried
            through *= pull
            np.matmul(turn, through.reshape(3 * HIDDEN, -1), out=carried)
            carried += pull * kept
            carried *= goes
        slope *= pulls[:, None]
        shape = (len(slope), 3 * HIDDEN, -1)
        np.matmul(before, bent.reshape(shape).transpose(0, 2, 1)).sum(0, out=slopes["state"])
        fed = slope.reshape(shape).transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
        order = np.argsort(inputs.ravel().astype(np.uint16), kind="stable")
        found, starts = np.unique(inputs.ravel()[order], return_index=True)
        slopes["input"][found] = np.add.reduceat(fed[order], starts)
        self.steps += 1
        self.flat_first += 0.1 * (slope_of - self.flat_first)
        self.flat_second += 0.01 * (slope_of * slope_of - self.flat_second)
        self.flat -= rate / (1 - 0.9 ** self.steps) * self.flat_first / (np.sqrt(self.flat_second / (1 - 0.99 ** self.steps)) + 1e-6)
        np.clip(self.flat, -LARGEST_WEIGHT, LARGEST_WEIGHT, out=self.flat)
        return states[-1]


def in_lanes(documents: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Units of whole documents one behind another in ``lanes`` columns of similar length, the longest first, and the
    document of each place."""
    lanes = max(1, min(lanes, len(documents)))
    held: list[list[int]] = [[] for _ in range(lanes)]
    load = [(0, lane) for lane in range(lanes)]
    for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
        size, lane = load[0]
        held[lane].append(i)
        heapq.heapreplace(load, (size + len(documents[i]), lane))
    height = -(-max(size for size, _ in load) // WINDOW) * WINDOW
    units, owner = np.zeros((height, lanes), np.int16), np.full((height, lanes), len(documents), np.int32)
    for lane, (_, of) in enumerate(sorted(load, reverse=True)):
        own = held[of]
        if own:
            column = np.concatenate([documents[i] for i in own])
            units[:len(column), lane] = column
            owner[:len(column), lane] = np.repeat(own, [len(documents[i]) for i in own])
    return units, owner


def even_lanes(documents: list[np.ndarray], most: int) -> int:
    """So many lanes that none is much longer than the others, however long a single document is."""
    sizes = [*map(len, documents)]
    return min(most, sum(sizes) // max(sizes))


def windows(units: np.ndarray, owner: np.ndarray, documents: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Previous units, units, whether a document goes on (0 where one begins), and owners, window by window.

    Lanes that have ended are left out; as the longest come first, the others keep their places."""
    for at in range(0, len(units), WINDOW):
        lanes = int(np.count_nonzero(owner[at] < documents))
        now, owners = units[at:at + WINDOW, :lanes], owner[at:at + WINDOW, :lanes]
        fed, before = np.zeros_like(now), np.full_like(owners, -1)
        fed[1:], before[1:] = now[:-1], owners[:-1]
        if at:
            fed[0], before[0] = units[at - 1, :lanes], owner[at - 1, :lanes]
        goes_on = owners == before
        fed[~goes_on] = 0   # the end is the first word of the vocabulary and stands before every document
        yield fed, now, goes_on.astype(np.float32)[:, :, None], owners


def train(texts: DataFrame, known: Vocabulary) -> dict[str, np.ndarray]:
    """Weights learned from every document of ``texts`` (doc_id, text)."""
    weights, share, low = first_weights(known), F.pmod(F.xxhash64("doc_id"), F.lit(SHARES[-1])), 0
    schema = "segment int, weights binary, tokens long"

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part) for part in parts["weights"])
        return pd.DataFrame({"segment": parts["segment"][:1], "weights": [total.tobytes()], "tokens": [parts["tokens"].sum()]})

    for high, rate in zip(SHARES, RATES):
        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            network, codes, seen = Network(weights), known.codes(), 0
            for batch in batches:
                documents = [known.unit[[*map(codes.__getitem__, words_of(data)), 0]] for data in batch["text"]]
                if documents:
                    units, owner = in_lanes(documents, TRAIN_LANES)
                    state = np.zeros((units.shape[1], HIDDEN), np.float32)
                    for fed, now, goes_on, owners in windows(units, owner, len(documents)):
                        state = network.learn(fed, now, goes_on, owners < len(documents), state[:now.shape[1]], rate, units.shape[1])
                    seen += sum(map(len, documents))
            if seen:
                parts = np.array_split(network.flat.astype(float) * seen, SEGMENTS)
                yield pd.DataFrame({"segment": np.arange(SEGMENTS), "weights": [part.tobytes() for part in parts], "tokens": seen})

        rows = texts.where((share >= low) & (share < high)).select(F.col("text").cast("binary").alias("text")) \
            .mapInPandas(learn, schema).groupBy("segment").applyInPandas(add, schema).orderBy("segment").collect()
        if rows:
            weights = views(np.concatenate([np.frombuffer(r["weights"]) / r["tokens"] for r in rows]).astype(np.float32), weights)
        low = high
    return weights


def score_documents(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """Per document of ``docs`` its tokens, those known from ``learned``, the tokens learned from, and the base-10
    log-probability of its text by word counts alone (``base_score``) and by the network (``score``)."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    counts = stored(word_counts(learned), "counts")
    known = vocabulary(counts)
    weights, base = train(learned, known), float(np.log10(known.tokens + known.distinct + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, codes, log_counts = Network(weights), known.codes(), np.log10(known.counts + 1.0)
        for batch in batches:
            rows, documents = [], []
            for data in batch["text"]:
                words = words_of(data)
                coded = np.array([*map(codes.__getitem__, words), 0])
                logs, unit = log_counts[coded], known.unit[coded]
                rest = unit >= WORDS
                other = [words[i] for i in np.flatnonzero(coded >= len(known.words))]
                rows.append((len(coded), np.count_nonzero(known.counts[coded]), logs.sum() - base * len(coded),
                             logs[rest].sum() - known.log_share[unit[rest] - WORDS].sum(), other))
                documents.append(unit)
            if rows:
                found = np.zeros(len(rows) + 1)
                units, owner = in_lanes(documents, even_lanes(documents, SCORE_LANES))
                state = np.zeros((units.shape[1], HIDDEN), np.float32)
                for fed, now, goes_on, owners in windows(units, owner, len(documents)):
                    states, _ = network.read(fed, goes_on, state[:now.shape[1]])
                    state = states[-1]
                    found += np.bincount(owners.ravel(), network.predict(states.reshape(-1, HIDDEN), now.ravel())[0], len(found))
                out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "others"])
                yield out.assign(doc_id=batch["doc_id"], score=out["score"] + found[:-1] / np.log(10))

    scored = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInPandas(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, others array<binary>"), "scored")
    others = scored.select("doc_id", F.explode("others").alias("word")).join(counts, "word") \
        .groupBy("doc_id").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("also"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(others, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("also", F.lit(0))).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
