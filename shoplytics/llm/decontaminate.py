"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  Words are ordered by
how rare they are over all documents; since a window must occur whole, its rarest
word alone is its necessary prefix.  Documents join the windows on that word,
candidates whose window would start before or end behind the document are
dropped, and the rest are compared word by word.

Words are runs of letters and digits after lower-casing A to Z; everything above
ASCII counts as a letter.  An item of fewer words than a window is one window; an
item without words never occurs.  A null or empty text has no words.  Without
benchmark items every document is clean.  Other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from shoplytics.session import run_dir

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"   # on text without capitals
WINDOW_WORDS = 10
BROADCAST_WORDS = 200_000   # a longer list of words is shuffled to the documents' words instead


def words(text: Column | str) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` and every distinct window of ``size`` consecutive words of it."""
    items = benchmark.select(F.col("item_id").cast("string"), words("text").alias("words")).where(F.size("words") > 0)
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
    return items.select("item_id", "words", first.alias("first")) \
        .select("item_id", F.slice("words", F.col("first"), size).alias("window")).distinct()


def with_words(placed: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of ``placed`` whose ``word`` is ``listed``; a short list goes to every task."""
    listed = listed.distinct()
    return placed.join(F.broadcast(listed) if listed.count() <= BROADCAST_WORDS else listed, "word", "left_semi")


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``windows`` with the ``word`` of each that the documents hold least often, and its ``place``.

    A window with a word that no document has cannot occur and is dropped.
    """
    counts = with_words(docs.select(F.explode(words("text")).alias("word")), windows.select(F.explode("window").alias("word"))) \
        .groupBy("word").count()
    placed = windows.select("item_id", "window", F.posexplode("window").alias("place", "word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("rarest")
    return placed.groupBy("item_id", "window").agg(rarest).where("rarest.count > 0") \
        .select("item_id", F.size("window").alias("n"), F.concat_ws(" ", "window").alias("window"), "rarest.word", "rarest.place")


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items found, and whether there are any."""
    table = f"{run_dir(docs.sparkSession, 'benchmark-windows')}/windows"
    rarest_words(item_windows(benchmark, size), docs).write.parquet(table)
    windows = docs.sparkSession.read.parquet(table)
    placed = docs.select("doc_id", F.explode(F.array(words("text"))).alias("words")) \
        .select("doc_id", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("place")
    found = with_words(placed, windows.select("word")).join(windows, "word").where((start >= 0) & (start + F.col("n") <= F.col("n_words"))) \
        .groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "n", "item_id", "window")).alias("found"))

    def verify(text: Column) -> Column:
        """Bound to the document's words once, so they are not split again for every candidate."""
        whole = F.filter("found", lambda c: F.concat_ws(" ", F.slice(text, c["start"] + 1, c["n"])) == c["window"])
        return F.struct(F.size(text).cast("long").alias("n_words"), whole.alias("hits"))

    checked = docs.select("doc_id", "text").join(found, "doc_id", "left") \
        .select("doc_id", F.explode(F.transform(F.array(words("text")), verify)).alias("doc"))
    covered = F.flatten(F.transform("doc.hits", lambda h: F.sequence(h["start"], h["start"] + h["n"] - 1)))
    items = F.array_sort(F.array_distinct(F.transform("doc.hits", lambda h: h["item_id"])))
    none = F.array().cast("array<string>")
    return checked.select("doc_id", "doc.n_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).alias("hit"),
                          F.coalesce(items, none).alias("items")) \
        .select("doc_id", "n_words", F.greatest("hit", F.lit(0)).cast("long").alias("n_hit"), "items", (F.col("hit") > 0).alias("contaminated"))
