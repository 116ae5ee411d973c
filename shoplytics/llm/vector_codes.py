"""Compress vectors to one byte per part, with exact whole-number distances.

Vectors are cut into equal parts.  Each part position has a codebook of up to
``ENTRIES`` entries, and a part is stored as the number of its nearest entry.

Distances come from value dictionaries.  In every dimension the components of a
batch take few distinct whole numbers, so the squared differences of each of them
to all entries are tabulated once; the distances of a part are then gathered from
those tables by dictionary code and added.

Codebooks start as the parts of the vectors with the smallest ids.  A round deals
every part to its nearest entry (ties: the lower number) and replaces an entry by
the mean of its parts, rounded down; an entry without parts stays.  Tasks send only
the sums of each entry, and the driver holds nothing but the codebooks.

Null vectors and those with a null or non-finite component take no part, nor do
vectors of another length than the one with the smallest id.  An empty table gives
no rows and empty codebooks.  Scaled components beyond ``LARGEST`` in size raise a
``ValueError``, as their distances would not fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from shoplytics.llm.vector_search import whole_vectors
from shoplytics.session import run_dir

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BATCH_ROWS = 1024      # parts whose distances to all entries are held together
LARGEST = 1 << 27


def part_distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``part`` to every entry."""
    total = np.zeros((len(part), len(entries)), np.int64)
    for values, book in zip(part.T, entries.T):
        known, codes = np.unique(values, return_inverse=True)
        total += ((known[:, None] - book) ** 2)[codes]
    return total


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray]]:
    """For blocks of rows and each part position: the nearest entry and its squared distance."""
    size = codebooks.shape[2]
    for start in range(0, len(vectors), BATCH_ROWS):
        rows = slice(start, min(start + BATCH_ROWS, len(vectors)))
        for part, entries in enumerate(codebooks):
            distances = part_distances(vectors[rows, part * size:(part + 1) * size], entries)
            best = distances.argmin(1)
            yield rows, part, best, distances[np.arange(len(best)), best]


def next_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean of the parts nearest to it."""
    parts, entries, size = codebooks.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((parts, entries, size + 1), np.int64)   # the last column counts
        for batch in batches:
            rows = np.stack(batch["vector"].to_list()) if len(batch) else np.empty((0, parts * size), np.int64)
            for block, part, best, _ in nearest_entries(rows, codebooks):
                np.add.at(sums[part], (best, slice(size)), rows[block, part * size:(part + 1) * size])
                sums[part, :, size] += np.bincount(best, minlength=entries)
        used = np.flatnonzero(sums)
        yield pd.DataFrame({"slot": used, "total": sums.ravel()[used]})

    sums = np.zeros(parts * entries * (size + 1), np.int64)
    for row in vectors.select("vector").mapInPandas(add, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect():
        sums[row["slot"]] = row["total"]
    sums = sums.reshape(parts, entries, size + 1)
    counts = sums[:, :, size:]
    return np.where(counts > 0, sums[:, :, :size] // np.maximum(counts, 1), codebooks)


def compress_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     parts: int = PARTS, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``code`` (a byte per part) and ``error`` (squared distance to the coded vector) of every vector,
    and the codebooks by part, entry and place."""
    spark = table.sparkSession
    folder = f"{run_dir(spark, 'vector-codes')}/vectors"
    whole_vectors(table, id_column, vector_column, scale).write.parquet(folder)
    vectors = spark.read.schema("id long, vector array<long>").parquet(folder)
    first = vectors.orderBy("id").first()
    width = len(first["vector"]) if first else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    vectors = vectors.where(F.size("vector") == width)
    if vectors.where(F.exists("vector", lambda x: (x > LARGEST) | (x < -LARGEST))).take(1):
        raise ValueError(f"scaled components must not exceed {LARGEST} in size")
    start = np.array([row["vector"] for row in vectors.orderBy("id").limit(ENTRIES).collect()], np.int64)
    codebooks = start.reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if len(start) else 0):
        codebooks = next_codebooks(vectors, codebooks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes, error = np.empty((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
                for block, part, best, distance in nearest_entries(np.stack(batch["vector"].to_list()), codebooks):
                    codes[block, part] = best
                    error[block] += distance
                yield pd.DataFrame({"id": batch["id"], "code": [code.tobytes() for code in codes], "error": error})

    return vectors.mapInPandas(encode, "id long, code binary, error long"), codebooks
