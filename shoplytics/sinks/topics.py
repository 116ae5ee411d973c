"""Publishing messages to topics: Kafka, or one folder per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplytics.sinks.store import BATCH, write_batch


class TopicSink:
    """Publish ``(topic, value)`` rows without a key.

    With ``kafka_options`` the rows go to Kafka (at-least-once, as Kafka
    producers are).  Otherwise each topic is a folder of text files under
    ``path``, written per batch id so a replayed batch replaces itself.
    """

    def __init__(self, path: str | None = None, kafka_options: dict | None = None):
        self.path, self.kafka_options = path, kafka_options

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        rows = messages.select("topic", "value")
        if self.kafka_options:
            rows.write.format("kafka").options(**self.kafka_options).save()
        else:
            write_batch(rows, self.path, batch_id, ("topic",), fmt="text")

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.schema(f"value string, topic string, {BATCH} bigint").text(self.path)
        return rows.select("topic", "value")


class LogTopics:
    """Topics of stamped logs whose messages keep the number of their log, for jobs that read on from there.

    Each topic is a folder of Parquet files, written per batch id.
    """

    def __init__(self, path: str):
        self.path = path

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        write_batch(messages.select("topic", "log_offset", "value"), self.path, batch_id, ("topic",))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"log_offset bigint, value string, topic string, {BATCH} bigint").parquet(self.path).drop(BATCH)

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """The messages of ``topic``; their time is the one that their log was stamped with."""
        rows = spark.readStream.schema(f"log_offset bigint, value string, topic string, {BATCH} bigint").parquet(self.path)
        time = F.timestamp_millis(F.get_json_object("value", "$.ts").cast("long"))
        return rows.where(F.col("topic") == F.lit(topic)).select("log_offset", "value", "topic", time.alias("arrival_ts"))


def read_text_batches(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """Lines of a batch-keyed text table partitioned by ``partition``."""
    return spark.read.schema(f"value string, {partition} string, {BATCH} bigint").text(path)
