"""A ledger of keys already emitted, for exact dedup inside ``foreachBatch``.

Within a micro-batch the earliest copy of each key wins (a window rank); keys
emitted by earlier batches are read back from the ledger, however long ago that
was.  The ledger is split by ``bucket`` (a range of numbers, or a share of the
ids), and only the buckets that a batch touches are read.  It is itself
batch-keyed: a replayed batch ignores its own earlier entries and rewrites them,
so it emits exactly what it emitted before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplytics.sinks.store import BATCH, write_batch

BUCKET = "bucket"
NUMBERS_PER_BUCKET = 1_000_000
ID_BUCKETS = 64


def number_bucket(key: str) -> Column:
    """Neighbouring log positions share a bucket, so a batch touches few."""
    return F.floor(F.col(key) / F.lit(NUMBERS_PER_BUCKET)).cast("long")


def id_bucket(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(ID_BUCKETS)).cast("long")


class KeyLedger:
    def __init__(self, path: str, keys: list[str], bucket: Column):
        self.path, self.keys, self.bucket = path, list(keys), bucket

    def _schema(self, sample: DataFrame) -> str:
        fields = ", ".join(f"{k} {sample.schema[k].dataType.simpleString()}" for k in self.keys)
        return f"{fields}, {BUCKET} bigint, {BATCH} bigint"

    def fresh(self, spark: SparkSession, batch: DataFrame, batch_id: int, order: list[str]) -> DataFrame:
        """The earliest copy (by ``order``) of each key not emitted before."""
        rank = Window.partitionBy(*self.keys).orderBy(*order)
        firsts = batch.withColumn("_rank", F.row_number().over(rank)).where("_rank = 1").drop("_rank")
        touched = [row[0] for row in batch.select(self.bucket).distinct().collect()]
        try:
            seen = spark.read.schema(self._schema(batch)).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return firsts
        seen = seen.where(F.col(BUCKET).isin(touched) & (F.col(BATCH) < F.lit(batch_id))).select(*self.keys)
        return firsts.join(seen, self.keys, "left_anti")

    def record(self, fresh: DataFrame, batch_id: int) -> None:
        """Remember the keys emitted by ``batch_id``; each bucket folder gets one file."""
        keys = fresh.select(*self.keys, self.bucket.alias(BUCKET)).repartition(BUCKET)
        write_batch(keys, self.path, batch_id, (BUCKET,))
