"""Batch-keyed tables: every write lands in its own ``batch_id`` partition.

Writing batch *n* again replaces exactly partition *n* (dynamic partition
overwrite), so a replayed micro-batch or a rerun changes nothing.  Readers
resolve keys across batches (merge on read), and ``compact`` writes the
resolved table to a new folder.  No path is ever overwritten while it is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplytics.operators.activity import DAU_COLUMNS, first_startup

BATCH = "batch_id"
COMPRESSION = {"parquet": "zstd", "text": "gzip"}


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple = (),
                fmt: str = "parquet") -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``."""
    write_batches(df.withColumn(BATCH, F.lit(int(batch_id)).cast("long")), path, partition_by, fmt)


def write_batches(df: DataFrame, path: str, partition_by: tuple = (), fmt: str = "parquet") -> None:
    """Write several batches at once; ``df`` carries a ``batch_id`` column.

    Files are compressed, text too: logs repeat their member names in every line.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION[fmt])
     .partitionBy(*partition_by, BATCH).format(fmt).save(path))


def read_batches(spark: SparkSession, path: str, schema: str, partition_types: str = "") -> DataFrame:
    """All rows of a batch-keyed table with its declared schema."""
    full = ", ".join(p for p in (schema, partition_types, f"{BATCH} bigint") if p)
    return spark.read.schema(full).parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to the table at ``path`` yet."""
    try:
        spark.read.schema(f"{BATCH} bigint").parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


class AppendTable:
    """Rows without ids, appended once per batch."""

    def __init__(self, path: str, schema: str, partition_by: tuple = ()):
        self.path, self.schema, self.partition_by = path, schema, tuple(partition_by)

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id, self.partition_by)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path, self.schema).drop(BATCH)


class KeyedTable:
    """Rows keyed by ``key`` (a column or several); a later batch's row replaces an earlier one.

    Within a batch, ``order`` decides which of several rows for a key wins
    (the largest), so each batch can be written as it comes.  ``partition_by``
    names a column that always has the same value for a key; readers that ask for
    some of its values open only their folders.  With ``deletes``, the schema's
    boolean column ``deleted`` marks rows that end a key.
    """

    def __init__(self, path: str, schema: str, key: str | tuple, order: tuple = (), partition_by: str | None = None,
                 deletes: bool = False):
        self.path, self.schema, self.order, self.partition_by, self.deletes = path, schema, tuple(order), partition_by, deletes
        self.key = (key,) if isinstance(key, str) else tuple(key)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        write_batch(self._latest(df), self.path, batch_id, (self.partition_by,) if self.partition_by else ())

    def upsert_batches(self, df: DataFrame) -> None:
        """Upsert several batches at once; ``df`` carries ``batch_id``."""
        write_batches(self._latest(df, extra=(BATCH,)), self.path)

    def _latest(self, df: DataFrame, extra: tuple = ()) -> DataFrame:
        if not self.order:
            return df.dropDuplicates([*self.key, *extra])
        rank = Window.partitionBy(*self.key, *extra).orderBy(*[F.desc(c) for c in self.order])
        return df.withColumn("_rank", F.row_number().over(rank)).where("_rank = 1").drop("_rank")

    def read(self, spark: SparkSession, parts: list | None = None, before: int | None = None) -> DataFrame:
        """The rows that hold; only those in ``parts``, and as they were before batch ``before``, when given."""
        if not is_written(spark, self.path):
            return spark.createDataFrame([], self.schema)
        rows = read_batches(spark, self.path, self.schema)
        if parts is not None:
            rows = rows.where(F.col(self.partition_by).isin(parts))
        if before is not None:
            rows = rows.where(F.col(BATCH) < F.lit(before))
        rank = Window.partitionBy(*self.key).orderBy(F.desc(BATCH), *[F.desc(c) for c in self.order])
        rows = rows.withColumn("_rank", F.row_number().over(rank)).where("_rank = 1").drop("_rank", BATCH)
        return rows.where("not deleted") if self.deletes else rows


DAU_SCHEMA = ("mid string, uid string, app_id string, area string, os string, channel string, "
              "log_type string, version string, ts bigint, log_hour string")


class DauTable:
    """The daily-active-device serving table, partitioned by ``log_date``.

    Each batch stores the first startups of its own rows; reading takes the
    first startup across batches, which is the upsert "keep the earlier of the
    stored and the new row".  A date filter reads only that date's folders.
    """

    def __init__(self, path: str):
        self.path = path

    def upsert(self, startups_first: DataFrame, batch_id: int) -> None:
        write_batch(startups_first.select(*DAU_COLUMNS), self.path, batch_id, ("log_date",))

    def upsert_batches(self, startups_first: DataFrame) -> None:
        write_batches(startups_first.select(*DAU_COLUMNS, BATCH), self.path, ("log_date",))

    def read(self, spark: SparkSession, date: str | None = None) -> DataFrame:
        rows = read_batches(spark, self.path, DAU_SCHEMA, "log_date string")
        if date is not None:
            rows = rows.where(F.col("log_date") == F.lit(date))
        return first_startup(rows.drop(BATCH))

    def compact(self, spark: SparkSession, target: str) -> None:
        """Write the resolved table, one batch, to a new folder."""
        write_batch(self.read(spark), target, 0, ("log_date",))
