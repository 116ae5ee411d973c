"""Remove repeated and nearly repeated lines.

Every line that is not blank goes when an earlier one (by document, then line) equals
it.  A line of at least ``min_chars`` characters also goes when at most ``MAX_EDITS``
inserted, deleted or changed characters turn it into an earlier one of that length.

Such lines are found without comparing all pairs, and none is missed:

1. Two quarters from each end of a line are hashed.  Three edits leave one of the
   four whole, and those before it, or behind it at the right end, move it by one place
   at most; so the inner quarters are hashed at two places.
2. The lines that share a hash are a family, and each is compared with its earliest.
3. Two others of a family are compared when they share one of their first letter pairs,
   those that the earliest line lacks coming first.  Three edits change at most six
   pairs, so of seven one is shared.  Lines from one template thus meet by what was
   filled in.

A document that loses all its lines that way goes; an empty one stays.  A null text
stays null.  Other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoplytics.llm.keys import keep_keys
from shoplytics.session import run_dir

MIN_CHARS = 15   # eight words of one letter and their blanks
MAX_EDITS = 3    # the four quarters and their places follow from it
PLACE = ["doc_id", "line"]


def is_blank(text: str) -> Column:
    """Whether a column holds nothing but white space, line ends of any system included."""
    return F.btrim(F.col(text), F.lit(" \t\r\n\v\f")) == ""


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` number, ``content`` and its hash ``whole`` of every line that is not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    return lines.where(~is_blank("content")).withColumn("whole", F.xxhash64("content"))


def quarter_length(length: Column) -> Column:
    """Characters in a quarter, rounded down to three binary digits so that lines of similar length agree."""
    quarter = F.floor((length - 2) / 4).cast("int")
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin(quarter)) - 3, F.lit(0))).cast("int")
    return quarter - quarter % unit


def quarter_hashes(lines: DataFrame) -> DataFrame:
    """``lines`` once for each hash (``quarter``) of a part that three edits may leave whole.

    A line also takes the quarters of lines three characters shorter.
    """
    content, length = F.col("content"), F.length("content")

    def parts(size: Column) -> Column:
        starts = [(0, F.lit(1)), (1, size + 1), (1, size + 2), (2, length - 2 * size), (2, length - 2 * size + 1), (3, length - size + 1)]
        return F.array(*(F.xxhash64(F.lit(side), size, F.substring(content, start, size)) for side, start in starts))

    sizes = F.array_distinct(F.array(quarter_length(length), quarter_length(length - MAX_EDITS)))
    return lines.withColumn("size", F.explode(sizes)).withColumn("quarter", F.explode(parts(F.col("size")))).drop("size")


def letter_pairs(content: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring characters."""
    letters = F.split(content, "")
    return F.array_distinct(F.zip_with(letters, F.slice(letters, 2, F.length(content)), lambda a, b: F.hash(a, b)))


def first_pairs(content: Column, earliest: Column) -> Column:
    """One letter pair more than the edits can change, those that ``earliest`` lacks first."""
    own, known = letter_pairs(content), letter_pairs(earliest)
    ordered = F.concat(F.array_sort(F.array_except(own, known)), F.array_sort(F.array_intersect(own, known)))
    return F.slice(ordered, 1, 2 * MAX_EDITS + 1)


def is_close(one: Column, other: Column) -> Column:
    return (F.abs(F.length(one) - F.length(other)) <= MAX_EDITS) & (F.levenshtein(one, other, MAX_EDITS) >= 0)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and ``line`` of every line that repeats an earlier one, exactly or nearly."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "line-dedup")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines, place = text_lines(docs), F.struct(*PLACE)
    firsts = stored(lines.groupBy("whole").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "firsts")
    copies = stored(lines.select(*PLACE, "whole").join(firsts, "whole").where(place != F.col("first")).select(*PLACE), "copies")

    # Few quarters are shared by different lines, and only those carry text to the next shuffle.
    quarters = quarter_hashes(lines.where(F.length("content") >= min_chars))
    shared = stored(quarters.groupBy("quarter").agg(F.min("whole").alias("low"), F.max("whole").alias("high"))
                    .where("low < high").select("quarter"), "shared")
    near = stored(keep_keys(quarters, shared, "quarter").drop("whole").join(copies, PLACE, "left_anti"), "near")
    earliest = near.groupBy("quarter").agg(F.min(F.struct(*PLACE, "content")).alias("first"), (F.count("*") > 2).alias("others"))
    family = near.join(earliest, "quarter").where(place != F.struct("first.doc_id", "first.line")) \
        .withColumn("family", F.xxhash64("first.doc_id", "first.line")).dropDuplicates([*PLACE, "family", "others"])
    members = stored(family.select(*PLACE, "content", "family", is_close(F.col("content"), F.col("first.content")).alias("close"),
                                   F.when(F.col("others"), first_pairs(F.col("content"), F.col("first.content"))).alias("pairs")), "members")

    close = members.where("close").select(*PLACE)
    paired = members.select(*PLACE, "content", F.explode("pairs").alias("pair"), "family")
    earlier = paired.select("family", "pair", F.struct(*PLACE).alias("before"), F.col("content").alias("known"))
    others = paired.join(close, PLACE, "left_anti").join(earlier, ["family", "pair"]) \
        .where((F.col("before") < place) & is_close(F.col("content"), F.col("known"))).select(*PLACE)
    return copies.unionByName(close).unionByName(others)


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and their number in ``n_removed``."""
    spark, table = docs.sparkSession, f"{run_dir(docs.sparkSession, 'line-dedup')}/removed"
    repeated_lines(docs, min_chars).groupBy("doc_id").agg(F.collect_set("line").alias("removed")).write.parquet(table)
    removed, docs = spark.read.parquet(table), docs.drop("n_removed", "removed")
    ids, names = removed.select("doc_id"), docs.columns
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    changed = keep_keys(docs, ids, "doc_id").join(removed, "doc_id").withColumn("text", F.concat_ws("\n", kept)) \
        .where(~is_blank("text")).select(*names, F.size("removed").cast("long").alias("n_removed"))
    whole = keep_keys(docs, ids, "doc_id", "left_anti").select(*names, F.lit(0).cast("long").alias("n_removed"))
    return whole.unionByName(changed)
