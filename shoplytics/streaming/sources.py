"""Streaming sources: the raw app-log topic and the change-log topic.

Production reads Kafka; a landing folder of Parquet files with the same columns
serves replays, backfills and tests.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplytics.sinks.ledger import KeyLedger, number_bucket
from shoplytics.sources.tables import APP_LOGS_SCHEMA, CHANGE_LOG_SCHEMA

# Messages as Kafka gives them.
MESSAGE_SCHEMA = "partition int, offset bigint, value string, timestamp timestamp"
PARTITION_SPAN = 1 << 48   # offsets of a partition, more than a topic ever reaches


def _file_stream(spark: SparkSession, path: str, schema: str, file_filter: str | None,
                 options: dict | None, fmt: str) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def topic_source(spark: SparkSession, path: str | None = None, *, file_filter: str | None = None,
                 fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The raw app-log topic as ``(log_offset, value, arrival_ts)``.

    ``fmt="kafka"`` reads a topic of any number of partitions (``options`` carry the
    brokers and topic).  Otherwise ``path`` is a landing folder of raw log files.
    """
    if fmt == "kafka":
        return numbered_messages(spark.readStream.format("kafka").options(**(options or {})).load())
    raw = _file_stream(spark, path, APP_LOGS_SCHEMA, file_filter, options, fmt)
    return raw.select("log_offset", F.col("body").alias("value"), F.col("received_at").alias("arrival_ts"))


def numbered_messages(messages: DataFrame) -> DataFrame:
    """Kafka messages with one number for partition and offset, as offsets repeat across partitions."""
    number = F.col("partition").cast("long") * F.lit(PARTITION_SPAN) + F.col("offset")
    return messages.select(number.alias("log_offset"), F.col("value").cast("string").alias("value"),
                           F.col("timestamp").alias("arrival_ts"))


def stored_messages(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """A landing folder of messages in Kafka's columns, read like a topic of several partitions."""
    return numbered_messages(_file_stream(spark, path, MESSAGE_SCHEMA, None, options, "parquet"))


def offset_ledger(path: str) -> KeyLedger:
    """Remembers which offsets a job has taken, so a repeated delivery counts once and a late one is kept."""
    return KeyLedger(path, ["log_offset"], number_bucket("log_offset"))


def change_source(spark: SparkSession, path: str, *, file_filter: str | None = None,
                  fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The change-log topic with the declared entry schema.

    ``fmt="kafka"`` reads entries as JSON messages (``options`` carry the brokers and topic).
    """
    if fmt == "kafka":
        return decoded_entries(spark.readStream.format("kafka").options(**(options or {})).load())
    return _file_stream(spark, path, CHANGE_LOG_SCHEMA, file_filter, options, fmt)


def decoded_entries(messages: DataFrame) -> DataFrame:
    """Change entries from messages whose ``value`` is an entry as a JSON object; others are left out."""
    entry = F.from_json(F.col("value").cast("string"), CHANGE_LOG_SCHEMA, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"})
    return messages.select(entry.alias("entry")).where("entry.entry_id is not null").select("entry.*")
