"""Pack documents into fixed-length training sequences by length patterns.

Few-document patterns (two or three lengths that fill a sequence exactly) are
enumerated, their repeat counts are fitted to the histogram of lengths by
non-negative least squares, and what rounding leaves over is packed best fit
first.  Patterns that repeat rarely can waste lengths that fit elsewhere, so plans with
and without them are compared, down to best fit alone, and the one with the fewest
sequences is used.  Only the histogram, one row per length, is seen by the driver.

A document longer than a sequence is cut into full pieces behind a shorter first
one; no other document is cut.  A null or empty text is a document of its end id.
An empty table gives no rows.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from shoplytics.llm.tokens import text_encoder
from shoplytics.session import run_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
FIT_STEPS = 300        # steps of the least-squares fit
LEAST_REPEATS = (1, 2, 8, math.inf)   # patterns repeated less often leave their lengths to best fit; the tightest plan counts
RANKED_TOGETHER = 50_000   # pieces of one length that a task numbers, about


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token lengths and checksums of each document's pieces of at most ``capacity`` ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = encoder.encode(text) + end
                n = len(data) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(data[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def fit_patterns(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of two or three lengths and their whole repeat counts, never using more than there is."""
    present = np.flatnonzero(counts)
    pairs = np.array([(a, capacity - a, 0) for a in present if a >= capacity - a > 0 and counts[capacity - a]], int)
    a, b = np.meshgrid(present, present, indexing="ij")
    c = capacity - a - b
    keep = (a >= b) & (b >= c) & (c > 0)
    keep[keep] = counts[c[keep]] > 0
    patterns = np.concatenate([pairs.reshape(-1, 3), np.stack([a[keep], b[keep], c[keep]], 1)])
    if not len(patterns):
        return []
    # Least squares kept positive by multiplicative steps; slot 0 stands for "no third document".
    target = counts.astype(float)
    target[0] = 0
    gain = target[patterns].sum(1)
    x = np.full(len(patterns), target.sum() / 3 / len(patterns))
    for _ in range(FIT_STEPS):
        made = np.bincount(patterns.ravel(), np.repeat(x, 3), len(counts))
        made[0] = 0
        x *= gain / np.maximum(made[patterns].sum(1), 1e-12)
    left, carry, fitted = counts.copy(), 0.0, []
    for pattern, wish in zip(patterns.tolist(), x.tolist()):
        carry += wish
        lengths = tuple(p for p in pattern if p)
        n = min([int(carry), *(int(left[p]) // lengths.count(p) for p in set(lengths))])
        carry = min(carry - n, 1.0)   # fractions pass on to the next pattern, lost chances don't
        if n > 0:
            fitted.append((lengths, n))
            for p in lengths:
                left[p] -= n
    return fitted


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram: equal lengths and equal bins move together."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            space = min((s for s in room if s >= length), default=None)
            if space is None:
                each = capacity // length
                full, rest = divmod(left, each)
                for n, bins in ((each, full), (rest, 1)):
                    if n and bins:
                        room.setdefault(capacity - n * length, []).append(((length,) * n, bins))
                break
            held, bins = room[space].pop()
            n = min(left, bins)
            if bins > n:
                room[space].append((held, bins - n))
            if not room[space]:
                del room[space]
            room.setdefault(space - length, []).append(((*held, length), n))
            left -= n
    return [group for groups in room.values() for group in groups]


def packing_plan(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """For each length, runs of its documents by rank and where each run goes.

    Row: documents ``first`` up to the next row's ``first`` of ``length`` lie at
    ``offset`` of the sequences numbered from ``sequence`` on.
    """
    patterns, plans = fit_patterns(counts, capacity), []
    for least in LEAST_REPEATS:
        fitted, left = [(lengths, n) for lengths, n in patterns if n >= least], counts.copy()
        for lengths, n in fitted:
            for p in lengths:
                left[p] -= n
        plans.append(fitted + best_fit(left, capacity))
    used, sequence, runs = np.zeros_like(counts), 0, []
    for lengths, n in min(plans, key=lambda plan: sum(n for _, n in plan)):
        offset = 0
        for p in lengths:
            runs.append((p, int(used[p]), sequence, offset))
            used[p] += n
            offset += p
        sequence += n
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every piece with its sequence and its offset there; offsets of a sequence leave no gap."""
    spark = docs.sparkSession
    table = f"{run_dir(spark, 'packing')}/pieces"
    document_pieces(docs, tokenizer, capacity, end_id).write.parquet(table)
    pieces = spark.read.schema(PIECES).parquet(table)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = packing_plan(counts, capacity)
    span = int(counts.max(initial=0)) + 1
    starts = (plan["length"] * span + plan["first"]).to_numpy()
    first, sequence, offset = (plan[c].to_numpy() for c in ("first", "sequence", "offset"))

    # Number the pieces of each length: counts per share of a length, then ranks within the share.
    shares = int(counts.max(initial=0)) // RANKED_TOGETHER + 1
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(shares)))
    before = shared.groupBy("length", "share").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(
            Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece"))
    ranked = shared.withColumn("rank", rank - 1).join(before.drop("n"), ["length", "share"]) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("rank").to_numpy()
            run = np.searchsorted(starts, batch["length"].to_numpy() * span + rank, "right") - 1
            yield batch.assign(sequence_id=sequence[run] + rank - first[run], offset=offset[run])

    return ranked.mapInPandas(place, f"{PIECES}, sequence_id long, offset long")
