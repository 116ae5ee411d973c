"""Groups of documents with similar word shingles, found through a token-group matrix.

Two documents are linked when ``100 * common >= percent * all`` for their shingle
sets.  No link between different texts is lost:

1. Documents with equal sets form a class; its smallest id stands for it.
2. Classes are partitioned into groups of similar ones: classes that share a
   min-hash band are compared with the band's most central member, and links join.
3. The matrix holds, for each group, the union of its members' rare shingles.  Two
   linked documents share ``m`` of their first ``n - ceil(n * percent / 100) + m``
   shingles in the order of rarity.  With ``m`` a fifth of a set, a document that shares
   fewer with all others together is linked to none, however many hold one of its
   passages, and leaves the matrix before any two documents meet.
4. Shingles that no other group holds count as a document's own.  Two linked documents
   differ in at most ``100 - percent`` of ``100 + percent`` parts of their shingles, so
   one of them has no larger share of its own: only such documents enter the matrix.
   Own shingles also bound how large a linked document can be.
5. Documents meet groups at places.  A token's place is the smallest group that has it, so
   documents with many tokens in common meet once, not once a token.  There the product of
   a document-token and the token-group matrix gives what each document shares with each group.
6. A group's whole token union is kept as counts of shingles by hash bucket, the largest
   count of any member.  The smaller counts of document and group add up to at least
   what the document shares with any member, so groups below the bound stay closed.
7. In open groups, the members with a rare shingle of the document are compared with it.

Rarity comes from a table of counts over all documents whose size is fixed;
shingles may share a counter, which changes the order but never the result.

A document without words (null and empty texts too) has no shingles and no links.
An empty table gives no rows.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from shoplytics.llm.keys import keep_keys
from shoplytics.llm.shingles import mixed, shingle_sets
from shoplytics.llm.slices import map_slices
from shoplytics.operators.graph import connected_components
from shoplytics.session import run_dir

PERCENT = 80
BANDS, BAND_HASHES = 12, 2
COUNTERS, SEGMENTS = 1 << 20, 64
MEETING_SHINGLES = 2_000_000   # of the documents that meet in one task, about; each counts as 1000 more
MATRIX_TOKENS = 1024           # tokens of a matrix product at once
_SEEDS = np.random.default_rng(5).integers(0, 1 << 63, BANDS * BAND_HASHES, np.uint64) | np.uint64(1)


def set_profiles(docs: DataFrame) -> DataFrame:
    """Per document: size and hash of its shingle set, and its min-hash bands."""
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, tokens in zip(batch["doc_id"], shingle_sets(batch["text"])):
                lowest = [int((tokens * seed).min()) for seed in _SEEDS] if len(tokens) else []
                bands = [hash((i, *lowest[i:i + BAND_HASHES])) for i in range(0, len(lowest), BAND_HASHES)]
                rows.append((doc_id, len(tokens), int(mixed(tokens).sum().astype(np.int64)), bands))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "set_hash", "bands"])

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), profile, "doc_id long, n long, set_hash long, bands array<long>")


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each counter occur."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            held, size = [], 0
            for tokens in shingle_sets(batch["text"]):
                held.append(tokens)
                size += len(tokens)
                if size > COUNTERS:
                    total += np.bincount((np.concatenate(held) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                    held, size = [], 0
            if held:
                total += np.bincount((np.concatenate(held) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pd.DataFrame({"segment": np.arange(SEGMENTS), "counts": [part.tobytes() for part in np.split(total, SEGMENTS)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, np.int64) for part in parts["counts"])
        return pd.DataFrame({"segment": parts["segment"][:1], "counts": [total.tobytes()]})

    schema = "segment int, counts binary"
    rows = map_slices(docs.select("text"), count, schema).groupBy("segment").applyInPandas(add, schema).collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["segment"])] or [np.zeros(COUNTERS, np.int64)])


def bucket_counts(tokens: np.ndarray) -> np.ndarray:
    """How many of a set's shingles fall into each of its buckets, one to two on average."""
    return np.bincount((mixed(tokens) % np.uint64(1 << max(0, len(tokens).bit_length() - 1))).astype(np.int64)).astype(np.uint16)


def folded(counts: np.ndarray, buckets: int) -> np.ndarray:
    """The counts by fewer buckets; the number of buckets is a power of two."""
    whole = np.pad(counts, (0, -len(counts) % buckets))
    return whole.reshape(-1, buckets).sum(0)


def buckets_of(counts: np.ndarray) -> int:
    return 1 << (len(counts) - 1).bit_length()


def least_shared(n: int) -> int:
    """Rare shingles that a set of ``n`` shares with any linked set of that size or more."""
    return max(1, n // 5)


def rare_shingles(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """``doc_id``, set size ``n``, the rare ``tokens`` of which any linked document shares ``needed`` or more, and all ``buckets``.

    The upper six bits of a token are its frequency class, so tokens sort from rare to
    frequent.  ``lead`` is the last of a document's ``needed`` rarest ones.
    """
    rarity = np.log2(np.maximum(counts, 2 * max(1, int(counts.mean())))).astype(np.uint64)
    rarity = (rarity - rarity.min()) << np.uint64(58)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, tokens in zip(batch["doc_id"], shingle_sets(batch["text"])):
                if len(tokens):
                    order = np.sort(rarity[(tokens % np.uint64(COUNTERS)).astype(np.int64)] | tokens >> np.uint64(6)).view(np.int64)
                    smallest = -(-len(tokens) * percent // 100)   # of a linked set
                    needed, first = least_shared(smallest), order[:len(tokens) - smallest + least_shared(len(tokens))]
                    rows.append((doc_id, len(tokens), needed, order[needed - 1], first, bucket_counts(tokens).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "needed", "lead", "tokens", "buckets"])

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"),
        choose, "doc_id long, n long, needed long, lead long, tokens array<long>, buckets binary")


def sharing_limits(rows: DataFrame, percent: int) -> DataFrame:
    """What the shingles that documents of several groups share (``rows``) say about possible links.

    ``reach``: the largest set that may be linked.  ``core``: the document's share of own
    shingles is so small that linked documents may have a larger one.  ``seek``: enough of
    its tokens to meet every linked document, the most frequent ones left out.
    Documents without links are dropped.
    """
    doc = Window.partitionBy("doc_id")
    own = F.col("needed") - F.count_if(F.col("token") <= F.col("lead")).over(doc)
    return rows.withColumn("found", F.count("*").over(doc)).withColumn("own", own) \
        .withColumn("place", F.row_number().over(doc.orderBy(F.desc("token")))).where("found >= needed") \
        .select("token", "doc_id", "n", "needed", "group", (F.col("place") >= F.col("needed")).alias("seek"),
                ((100 + percent) * F.col("own") <= (100 - percent) * F.col("n")).alias("core"),
                F.expr(f"{100 + percent} * (n - own) div {percent} - n").alias("reach"))


def group_unions(members: DataFrame) -> DataFrame:
    """Per group the largest count of any member in each bucket; ``members`` has ``group`` and ``buckets``."""
    def largest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, union = None, np.empty(0, np.int64)
        for batch in batches:
            rows = []
            for group, data in zip(batch["group"], batch["buckets"]):
                counts = np.frombuffer(data, np.uint16)
                if group != held:
                    rows += [(held, union.astype(np.uint16).tobytes())] if held is not None else []
                    held, union = group, counts
                else:
                    size = min(buckets_of(union), buckets_of(counts))
                    union = np.maximum(folded(union, size), folded(counts, size))
            yield pd.DataFrame(rows, columns=["group", "union"])
        if held is not None:
            yield pd.DataFrame([(held, union.astype(np.uint16).tobytes())], columns=["group", "union"])

    return members.select("group", "buckets").repartition("group").sortWithinPartitions("group").mapInPandas(largest, "group long, union binary")


def meeting_places(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(seat, doc_id)`` and ``(seat, group)``: every document shares a seat with each group that may hold a linked one.

    The rarest token that two linked documents share is among those that both seek.  A
    crowded place has a seat for each part of its documents and each part of its groups.
    """
    sought = rows.where("seek")
    places = sought.groupBy("token").agg(F.min("group").alias("place"), F.max("group").alias("last")).where("place < last").drop("last")
    met = sought.join(places, "token").select("place", "doc_id", "group", "n", "core").distinct()
    parts = met.groupBy("place").agg(F.expr(f"1 + sum(n + 1000) div {MEETING_SHINGLES}").alias("parts"))
    met = met.join(parts, "place")

    def seats(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64(key), "parts")).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
            .select(F.xxhash64("place", "row", "column").alias("seat"), key)

    return seats(met, "doc_id", "row", "column"), seats(met.where("core").select("place", "group", "parts").distinct(), "group", "column", "row")


def shared_tokens(docs: list[np.ndarray], groups: list[np.ndarray]) -> np.ndarray:
    """How many tokens each document shares with each group: a document-token matrix times a token-group matrix."""
    def entries(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        return tokens[order], np.repeat(np.arange(len(sets)), [len(held) for held in sets])[order]

    def matrix(tokens: np.ndarray, holders: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
        part = slice(np.searchsorted(tokens, columns[0]), np.searchsorted(tokens, columns[-1], "right"))
        place = np.searchsorted(columns, tokens[part])
        held = columns[place] == tokens[part]
        out = np.zeros((size, len(columns)), np.float32)
        out[holders[part][held], place[held]] = 1
        return out

    x, y = entries(docs), entries(groups)
    both, total = np.intersect1d(x[0], y[0]), np.zeros((len(docs), len(groups)), np.float32)
    for i in range(0, len(both), MATRIX_TOKENS):
        columns = both[i:i + MATRIX_TOKENS]
        total += matrix(*x, columns, len(docs)) @ matrix(*y, columns, len(groups)).T
    return total


def whole_seats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All rows of each ``seat`` together, from frames sorted by it."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        seats = batch["seat"].to_numpy()
        edges = [0, *(np.flatnonzero(seats[1:] != seats[:-1]) + 1).tolist(), len(seats)]
        for a, b in zip(edges, edges[1:]):
            if held and a < b and held[0]["seat"].iat[0] != seats[a]:
                yield pd.concat(held)
                held = []
            held.append(batch.iloc[a:b])
    if held:
        yield pd.concat(held)


def open_groups(rows: DataFrame, buckets: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and each ``group`` other than its own that may hold a linked document."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for seat in whole_seats(batches):
            docs, groups = seat[seat["guest"]], seat[~seat["guest"]]
            if docs.empty or groups.empty:
                continue
            group, n, reach, needed, core = (docs[name].to_numpy()[:, None] for name in ("group", "least", "reach", "needed", "core"))
            other, least, most, farthest = (groups[name].to_numpy() for name in ("group", "least", "most", "reach"))
            near = (group != other) & (~core | (group < other)) & (least <= reach) & (n <= farthest) & (100 * most >= percent * n)
            near &= shared_tokens(list(docs["tokens"]), list(groups["tokens"])) >= needed
            own, unions = ([np.frombuffer(data, np.uint16) for data in side["buckets"]] for side in (docs, groups))
            keep = []
            for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))):
                size = min(buckets_of(own[i]), buckets_of(unions[j]))
                common = int(np.minimum(folded(own[i], size), folded(unions[j], size)).sum())
                # common / (n + other - common) must reach the percentage for a partner of the smallest size there
                if (100 + percent) * common >= percent * (n[i, 0] + max(least[j], -(-percent * n[i, 0] // 100))):
                    keep.append((i, j))
            if keep:
                i, j = np.array(keep).T
                yield pd.DataFrame({"doc_id": docs["doc_id"].to_numpy()[i], "group": other[j]})

    core = rows.where("core")
    docs = rows.groupBy("doc_id", "group", "needed", "core", "reach", F.col("n").alias("least"), F.col("n").alias("most")) \
        .agg(F.collect_list("token").alias("tokens")).join(buckets, "doc_id")
    groups = core.groupBy("group").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("reach").alias("reach"), F.collect_set("token").alias("tokens")) \
        .join(group_unions(core.select("doc_id", "group").distinct().join(buckets, "doc_id")).withColumnRenamed("union", "buckets"), "group")
    guests, hosts = meeting_places(rows)
    names = ["seat", "guest", "doc_id", "group", "least", "most", "reach", "needed", "core", "tokens", "buckets"]
    meetings = guests.join(docs, "doc_id").withColumn("guest", F.lit(True)).select(names).unionByName(
        hosts.join(groups, "group").withColumns({"guest": F.lit(False), "doc_id": F.col("group"), "needed": F.lit(0).cast("long"), "core": F.lit(True)}).select(names))
    return map_slices(meetings.repartition("seat").sortWithinPartitions("seat"), compare, "doc_id long, group long").distinct()


def similar_pairs(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of document ids whose shingle sets are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = pd.unique(pd.concat([batch["text_a"], batch["text_b"]]))
            sets = dict(zip(texts, shingle_sets(texts)))
            keep = []
            for x, y in zip(batch["text_a"], batch["text_b"]):
                x, y = sets[x], sets[y]
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[keep, ["a", "b"]]

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = keep_keys(docs.select(F.col("doc_id").cast("long"), "text"), ids, "doc_id")
    return map_slices(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"), compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    profiles = stored(set_profiles(docs), "profiles")
    classes = profiles.where("n > 0").groupBy("set_hash", "n").agg(F.min("doc_id").alias("a"))
    members = stored(profiles.join(classes, ["set_hash", "n"], "left").select("doc_id", "n", F.coalesce("a", "doc_id").alias("a")), "members")
    heads = members.where("doc_id = a and n > 0").select("doc_id")

    banded = profiles.join(heads, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    crowds = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    banded = stored(banded.join(crowds, "band"), "bands")
    company = banded.groupBy("doc_id").agg(F.sum("members").alias("company"))
    leaders = banded.join(company, "doc_id").groupBy("band").agg(F.min(F.struct(-F.col("company"), "doc_id"))["doc_id"].alias("b"))
    near = banded.join(leaders, "band").where("doc_id != b").select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()
    links = stored(similar_pairs(stored(near, "near"), docs, percent), "links")
    groups = stored(connected_components(links), "groups")

    rare = stored(rare_shingles(keep_keys(docs.select(F.col("doc_id").cast("long"), "text"), heads, "doc_id"), shingle_counts(docs), percent), "rare")
    facts = rare.select("doc_id", "n", "needed", "lead").join(groups.withColumnRenamed("vertex", "doc_id"), "doc_id", "left") \
        .withColumn("group", F.coalesce("label", "doc_id")).drop("label")
    holders = Window.partitionBy("token").orderBy("doc_id")
    shared = stored(rare.select("doc_id", F.explode("tokens").alias("token"))
                    .withColumn("alone", F.lag("doc_id").over(holders).isNull() & F.lead("doc_id").over(holders).isNull())
                    .where("not alone").drop("alone"), "shared")
    rows = stored(shared.join(facts, "doc_id").withColumn("found", F.count("*").over(Window.partitionBy("doc_id")))
                  .where("found >= needed").drop("found"), "shared-rows")
    across = rows.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
    rows = stored(sharing_limits(rows.join(across, "token", "left_semi"), percent), "rows")
    opened = stored(open_groups(rows, rare.select("doc_id", "buckets"), percent), "opened")
    x, y = rows.where("seek").drop("group").join(opened, "doc_id").alias("x"), rows.where("core and seek").alias("y")
    met = x.join(y, ["token", "group"]).where("x.n <= y.reach and y.n <= x.reach") \
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    more = similar_pairs(stored(met, "met"), docs, percent)
    labels = connected_components(links.unionByName(stored(more, "more"))).withColumnRenamed("vertex", "a")
    return members.join(labels, "a", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("label", "a").alias("component_id"))
