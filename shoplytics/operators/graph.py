"""Device-account clusters: connected components of the shared-use graph.

Vertices are devices and accounts; a log row links its device and account.
Components are found by alternating large-star and small-star steps: every step
hangs vertices on smaller ones, so that each component shrinks to a star around
its smallest vertex in a few rounds, long chains included.  Each round is
checkpointed (to the shared checkpoint folder) to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplytics.session import checkpoint_root

# Device vertices sort before account vertices, so a component's smallest
# vertex is its smallest device whenever it has one.
DEVICE_TAG = "0"
ACCOUNT_TAG = "1"


def link_edges(rows: DataFrame) -> DataFrame:
    """Distinct (device, account) links from rows with a non-empty ``uid``."""
    linked = rows.where(F.col("uid").isNotNull() & (F.col("uid") != F.lit("")))
    return linked.select(F.concat(F.lit(DEVICE_TAG), "mid").alias("a"),
                         F.concat(F.lit(ACCOUNT_TAG), "uid").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("hash")).first()
    return row["n"], row["hash"]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, label)`` for every vertex of an undirected edge list ``(a, b)``.

    ``label`` is the smallest vertex of the component.  The rounds go on until no
    edge changes, however long the chains; a vertex linked only to itself is its own label.
    """
    checkpoint_root(edges.sparkSession)
    vertices = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, _fingerprint(edges)
    while now != before:
        # Large star: larger neighbours move to the smallest vertex around their centre.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        # Small star: a vertex and its smaller neighbours move to the smallest of them.
        smallest = large.groupBy("a").agg(F.min("b").alias("to"))
        edges = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a != b") \
            .unionByName(smallest.withColumnRenamed("to", "b")).distinct().checkpoint()
        before, now = now, _fingerprint(edges)
    return vertices.join(edges.withColumnRenamed("a", "vertex"), "vertex", "left") \
        .select("vertex", F.coalesce("b", "vertex").alias("label"))


def device_account_clusters(rows: DataFrame) -> DataFrame:
    """Per device: its cluster (smallest device in the component) and the
    numbers of devices and accounts in that component."""
    labels = connected_components(link_edges(rows))
    is_device = F.substring("vertex", 1, 1) == F.lit(DEVICE_TAG)
    sizes = labels.groupBy("label").agg(F.count_if(is_device).alias("devices"),
                                        F.count_if(~is_device).alias("accounts"))
    devices = labels.where(is_device)
    return devices.join(sizes, "label").select(
        F.expr("substring(vertex, 2)").alias("mid"), F.expr("substring(label, 2)").alias("cluster"),
        "devices", "accounts")
