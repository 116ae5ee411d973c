"""Remove every byte that lies in a long string which also starts anywhere else.

Matches of at least ``length`` bytes are found with suffix arrays:

1. Each start of a long string is assigned to an anchor, the smallest hash of a
   shorter string inside it.  Equal strings have equal anchors, so a start whose
   anchor occurs once in all documents cannot repeat.  Neighbouring starts with one
   anchor form a run; runs that are equal as a whole are settled at once.
2. The text of the other runs is dealt out by anchor.  Each task keeps a logarithmic
   family of suffix arrays: every new batch gets its own, is merge-scanned against
   the existing levels for long matches, and levels of equal size are merged.
   Suffixes are ordered by a 64-bit fingerprint of their first ``length`` bytes,
   which is all that a match of that length needs.
3. An anchor with very many different runs is not dealt to one task: its suffixes
   are counted by fingerprint instead, which adds up before the shuffle.

Texts are taken as UTF-8, null as empty; no string crosses a document.  A text
shorter than ``length`` has nothing to remove.  An empty table gives no rows.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoplytics.llm.keys import keep_keys
from shoplytics.llm.shingles import BASE, UNBASE, mixed, powers
from shoplytics.session import run_dir

LENGTH = 400
ANCHOR_BYTES = 160     # strings whose hashes compete to be the anchor
HOT_RUNS = 5000        # different runs of one anchor beyond which suffixes are counted instead
RANGES = "doc_id long, first long, last long"
_VALUES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64)


class Hashes:
    """Hashes of any substring of ``data`` in constant time each."""

    def __init__(self, data: bytes) -> None:
        raw = np.frombuffer(data, np.uint8)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[raw] * powers(BASE, len(raw)))])
        self.shift = powers(UNBASE, len(raw) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def all_of(self, n: int) -> np.ndarray:
        """Hashes of all substrings of ``n`` bytes."""
        return mixed((self.sums[n:] - self.sums[:-n]) * self.shift[:len(self.sums) - n])


def sliding_min(x: np.ndarray, n: int) -> np.ndarray:
    """Minimum of every ``n`` neighbours, by doubling spans."""
    span = 1
    while 2 * span <= n:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (n - span)], x[n - span:]) if n > span else x


def anchor_runs(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``(anchor hash, whole hash, first start, last start)`` of every run of starts."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    hashes = Hashes(data)
    small = hashes.all_of(ANCHOR_BYTES)
    ranked = small >> np.uint64(32) << np.uint64(32) | np.arange(len(small), dtype=np.uint64)
    anchors = (sliding_min(ranked, length - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    at = anchors[first]
    whole = mixed(hashes.of(first, last + length) + (at - first).astype(np.uint64))
    return small[at].view(np.int64), whole.view(np.int64), first, last


class SuffixFamily:
    """Suffix arrays of doubling size; ``repeated`` marks every suffix that matched another."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []   # sorted fingerprints and their numbers
        self.matched: list[np.ndarray] = []
        self.size = 0

    def add(self, fingerprints: np.ndarray) -> None:
        order = np.argsort(fingerprints, kind="stable")
        keys, numbers = fingerprints[order], order + self.size
        self.size += len(keys)
        same = keys[1:] == keys[:-1]
        self.matched += [numbers[1:][same], numbers[:-1][same]]
        for old_keys, old_numbers in self.levels:   # scan the new array against each level
            self.matched.append(numbers[self._holds(old_keys, keys)])
            self.matched.append(old_numbers[self._holds(keys, old_keys)])
        self.levels.append((keys, numbers))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            keys, numbers = np.concatenate([b, a]), np.concatenate([y, x])
            order = np.argsort(keys, kind="stable")
            self.levels.append((keys[order], numbers[order]))

    @staticmethod
    def _holds(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(held, keys)
        return held[np.minimum(at, len(held) - 1)] == keys if len(held) else np.zeros(len(keys), bool)

    def repeated(self) -> np.ndarray:
        marks = np.zeros(self.size, bool)
        for numbers in self.matched:
            marks[numbers] = True
        return marks


def matching_starts(slices: DataFrame, length: int) -> DataFrame:
    """Ranges of starts whose string occurs again, for slices dealt out by anchor."""
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        family, docs, starts = SuffixFamily(), [], []
        for batch in batches:
            found = [Hashes(data).all_of(length) for data in batch["data"]]
            sizes = [len(f) for f in found]
            docs.append(np.repeat(batch["doc_id"].to_numpy(), sizes))
            starts.append(np.concatenate([np.arange(n) + first for first, n in zip(batch["first"], sizes)]))
            family.add(np.concatenate(found))
        if docs:
            marks = family.repeated()
            doc, start = np.concatenate(docs)[marks], np.concatenate(starts)[marks]
            head = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
            if len(head):
                yield pd.DataFrame({"doc_id": doc[head], "first": start[head], "last": start[np.append(head[1:], len(start)) - 1]})

    return slices.repartition("anchor").mapInPandas(match, RANGES)


def counted_starts(slices: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many runs for one task."""
    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i:i + 1000]
                yield part[["doc_id", "first"]].assign(hashes=[Hashes(data).all_of(length).view(np.int64) for data in part["data"]])

    starts = slices.mapInPandas(fingerprints, "doc_id long, first long, hashes array<long>") \
        .select("doc_id", "first", F.posexplode("hashes").alias("at", "hash"))
    repeated = starts.groupBy("hash").count().where("count > 1").select("hash")
    place = (F.col("first") + F.col("at")).alias("first")
    return starts.join(repeated, "hash", "left_semi").select("doc_id", place, place.alias("last"))


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ranges ``first`` to ``last`` of starts whose ``length`` bytes also start elsewhere."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeated-text")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(doc_id, *anchor_runs(text.encode("utf-8", "replace"), length))
                     for doc_id, text in zip(batch["doc_id"], batch["text"])]
            columns = [np.concatenate([p[i] for p in parts]) for i in range(1, 5)] if parts else [[]] * 4
            ids = np.repeat([p[0] for p in parts], [len(p[1]) for p in parts])
            yield pd.DataFrame(dict(zip(("doc_id", "anchor", "whole", "first", "last"), [ids, *columns])))

    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.octet_length("text") >= length)
    runs = stored(texts.mapInPandas(find_runs, "doc_id long, anchor long, whole long, first long, last long"), "runs")
    shared = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    runs = stored(keep_keys(runs, shared, "anchor"), "shared-runs")
    kinds = runs.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first")).alias("head"))
    per_anchor = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    judged = stored(runs.join(kinds.join(per_anchor, "anchor"), ["anchor", "whole"])
                    .withColumn("open", (F.col("kinds") > 1) & (F.struct("doc_id", "first") == F.col("head"))), "judged")
    settled = judged.where("copies > 1").select("doc_id", "first", "last")

    wanted = judged.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last", "kinds")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["runs"]):
                data = text.encode("utf-8", "replace")
                yield pd.DataFrame([(r["anchor"], r["kinds"], doc_id, r["first"], data[r["first"]:r["last"] + length]) for r in found],
                                   columns=["anchor", "kinds", "doc_id", "first", "data"])

    near = keep_keys(texts, wanted.select("doc_id"), "doc_id").join(wanted, "doc_id")
    slices = stored(near.mapInPandas(cut, "anchor long, kinds long, doc_id long, first long, data binary"), "slices")
    return settled.unionByName(matching_starts(slices.where(F.col("kinds") <= HOT_RUNS), length)) \
        .unionByName(counted_starts(slices.where(F.col("kinds") > HOT_RUNS), length))


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: ``kept`` bytes, ``n_bytes``, and ``spans``, the removed runs of bytes as (start, end)."""
    ranges = repeated_starts(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["ranges"]):
                data, spans = (text or "").encode("utf-8", "replace"), []
                for first, last in sorted((r["first"], r["last"]) for r in found) if found is not None else ():
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], last + length)
                    else:
                        spans.append([first, last + length])
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                rows.append((doc_id, len(data), spans, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").join(ranges, "doc_id", "left") \
        .mapInPandas(remove, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")
