"""Exact top-k inner products by a bit-sliced index.

Vectors are turned into whole numbers.  The index keeps, for blocks of rows, a
few high bits of every component as bitmaps over the rows.  A query adds the
slices, weighted by its own components, with bitmap arithmetic; the sum is again
a set of slices.  Reading them from the most significant one down gives the k-th
largest approximate score, and every row that could still reach the top within
the known rounding error is scored exactly.

Vectors that are null, empty or hold a null or non-finite component take no
part; vectors of different lengths are never compared.  Ties go to the smaller
id.  Scores are 64-bit sums.  Columns other than the id and the vector are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK_ROWS = 8192      # rows indexed together
QUERY_ROWS = 256       # queries that visit a block together
SLICES = 6             # high bits kept of each component, and of a query's weights
INDEX = "block long, width int, ids binary, vectors binary, slices binary, low binary, shift int, rest double, reach double"


def whole_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` with every component x as floor(scale * x)."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    doubles = F.col(vector_column).cast("array<double>")
    return table.where((F.size(vector_column) > 0) & F.forall(doubles, usable)) \
        .select(F.col(id_column).cast("long").alias("id"), F.transform(doubles, lambda x: F.floor(x * scale)).alias("vector"))


def _grouped(vectors: DataFrame, name: str, rows: int, n: int) -> DataFrame:
    return vectors.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n // rows + 1)).cast("long")) \
        .withColumn("width", F.size("vector"))


def build_index(vectors: DataFrame, n_rows: int) -> DataFrame:
    """One row per block of about ``BLOCK_ROWS`` of the ``n_rows`` vectors."""
    def slice_block(block: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(block["vector"].to_list()).astype(np.int64)
        low = x.min(0)
        shift = max(0, int((x - low).max()).bit_length() - SLICES)
        high = (x - low) >> shift
        near = low + (high << shift) + (1 << shift) // 2
        bits = (high.T[:, None, :] >> np.arange(SLICES)[None, :, None] & 1).astype(np.uint8)
        packed = np.packbits(np.pad(bits, ((0, 0), (0, 0), (0, -len(x) % 64))), axis=2, bitorder="little")
        reach = np.linalg.norm((near - low).astype(float), axis=1).max()
        return pd.DataFrame([(block["block"][0], x.shape[1], block["id"].to_numpy(np.int64).tobytes(), x.tobytes(), packed.tobytes(),
                              low.tobytes(), shift, float(np.linalg.norm((x - near).astype(float), axis=1).max()), float(reach))],
                            columns=[f.split()[0] for f in INDEX.split(", ")])

    return _grouped(vectors, "block", BLOCK_ROWS, n_rows).groupBy("block", "width").applyInPandas(slice_block, INDEX)


def add_slices(levels: list[np.ndarray]) -> list[np.ndarray]:
    """Sum bitmaps of weight 2**level: three of a level become one there and a carry above."""
    total, carries, level = [], [], 0
    while level < len(levels) or carries:
        rows = np.concatenate([*([levels[level]] if level < len(levels) else []), *carries])
        carries = []
        while len(rows) > 1:
            n = max(1, len(rows) // 3)
            a, b = rows[:n], rows[n:2 * n]
            c = rows[2 * n:3 * n] if len(rows) > 2 else np.zeros_like(a)
            half = a ^ b
            carries.append((a & b) | (half & c))
            rows = np.concatenate([half ^ c, rows[3 * n:]])
        total.append(rows[0] if len(rows) else None)
        level += 1
    width = next(t for t in total if t is not None)
    return [np.zeros_like(width) if t is None else t for t in total]


def kth_largest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest sum among ``rows``, from the most significant slice down."""
    value = 0
    for level in range(len(total) - 1, -1, -1):
        with_bit = rows & total[level]
        n = int(np.bitwise_count(with_bit).sum())
        if n >= k:
            rows, value = with_bit, value | 1 << level
        else:
            rows, k = rows & ~total[level], k - n
    return value


def at_least(total: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """The rows whose sum is ``value`` or more."""
    if value <= 0:
        return rows
    if value >> len(total):
        return np.zeros_like(rows)
    above = np.zeros_like(rows)
    for level in range(len(total) - 1, -1, -1):
        if value >> level & 1:
            rows = rows & total[level]
        else:
            above |= rows & total[level]
            rows = rows & ~total[level]
    return above | rows


class Block:
    """A block of the index, ready to answer queries."""

    def __init__(self, row) -> None:
        self.ids = np.frombuffer(row.ids, np.int64)
        self.vectors = np.frombuffer(row.vectors, np.int64).reshape(len(self.ids), row.width)
        self.exact = self.vectors.astype(float) if np.abs(self.vectors).max(initial=0) < 1 << 20 else None
        slices = np.frombuffer(row.slices, np.uint64).reshape(row.width, SLICES, -1)
        self.slices = np.concatenate([slices, ~slices])   # complements serve negative weights
        self.low, self.shift, self.rest, self.reach = np.frombuffer(row.low, np.int64), row.shift, row.rest, row.reach
        self.rows = np.packbits(np.arange(slices.shape[2] * 64) < len(self.ids), bitorder="little").view(np.uint64)

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Places of all rows that may be among the k best."""
        size = np.abs(query)
        cut = max(0, int(size.max()).bit_length() - SLICES)
        weight = size >> cut
        if not weight.any() or k >= len(self.ids):
            return np.arange(len(self.ids))
        error = np.linalg.norm(query.astype(float)) * self.rest + np.linalg.norm((size - (weight << cut)).astype(float)) * self.reach
        which = np.arange(len(query)) + len(query) * (query < 0)
        levels = []
        for level in range(2 * SLICES - 1):
            part = [self.slices[which[weight >> level - i & 1 == 1], i] for i in range(SLICES) if 0 <= level - i < SLICES]
            levels.append(np.concatenate(part))
        total = add_slices(levels)
        least = kth_largest(total, self.rows, k) - int(2 * error / 2.0 ** (cut + self.shift)) - 2
        return np.flatnonzero(np.unpackbits(at_least(total, self.rows, least).view(np.uint8), bitorder="little"))

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """``(query_id, id, score)`` of the k best rows other than the query's own."""
        found = self.candidates(query, k + 1)
        if self.exact is not None and np.abs(query).max() * float(len(query)) < 1 << 32:
            scores = (self.exact[found] @ query.astype(float)).astype(np.int64)
        else:
            scores = self.vectors[found] @ query
        ids = self.ids[found]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        return [(query_id, int(ids[i]), int(scores[i])) for i in order]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``vectors`` (see ``whole_vectors``) for every row that ``is_query`` selects.

    Blocks of queries meet blocks of the index; each meeting returns k rows a query.
    The join is always a merge: Spark sizes the queries as they are before each block
    of the index gets its copy, so it would send all copies through the driver.
    """
    queries = vectors.where(is_query)
    n_rows, n_queries = vectors.count(), queries.count()
    index = build_index(vectors, n_rows)
    groups = _grouped(queries, "part", QUERY_ROWS, n_queries).groupBy("part", "width") \
        .agg(F.collect_list("id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("queries")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_rows // BLOCK_ROWS)).cast("array<long>")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block, queries = Block(row), np.asarray(row.queries, np.int64).reshape(-1, row.width)
                found = [hit for i, q in zip(row.query_ids, queries) for hit in block.best(int(i), q, k)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return index.join(groups.hint("merge"), ["block", "width"]).mapInPandas(search, "query_id long, vec_id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
