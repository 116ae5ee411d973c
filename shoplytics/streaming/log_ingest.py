"""The ingest job: stamp, archive by day, route to topics, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.operators.ingest import log_rejects, messages_as_logs, stamped_logs
from shoplytics.sinks.store import AppendTable, write_batch
from shoplytics.sinks.topics import LogTopics, TopicSink, read_text_batches
from shoplytics.streaming.sources import offset_ledger

STAMPED_SCHEMA = "log_offset bigint, topic string, value string, log_date string"
REJECTS_SCHEMA = "log_offset bigint, body string, reason string"


class IngestOutputs:
    """Where the ingest job writes: stamped rows, archive, topics (Kafka, folders, or those given), rejects."""

    def __init__(self, root: str, kafka_options: dict | None = None, topics: LogTopics | None = None):
        self.root = root
        self.stamped = AppendTable(f"{root}/stamped", STAMPED_SCHEMA)
        self.archive_path = f"{root}/archive"
        self.topics = topics or TopicSink(f"{root}/topics", kafka_options)
        self.rejects = AppendTable(f"{root}/rejects", REJECTS_SCHEMA)

    def archive(self, spark: SparkSession) -> DataFrame:
        """Archived lines: ``(log_date, line)``, one text folder per date."""
        rows = read_text_batches(spark, self.archive_path, "log_date")
        return rows.select("log_date", F.col("value").alias("line"))


def start_log_ingest(messages: DataFrame, outputs: IngestOutputs, checkpoint: str, *,
                     route_on: str = "text", trigger: dict | None = None) -> StreamingQuery:
    """Run the ingest job over a message stream.

    Each micro-batch is parsed once (persisted) and written to four sinks, all
    keyed by the batch id, so a batch replayed after a restart rewrites the
    same files.  A ledger of offsets drops repeated deliveries and keeps every
    log, however late it comes.
    """
    ledger = offset_ledger(f"{outputs.root}/offsets")

    def write(messages_of_batch: DataFrame, batch_id: int) -> None:
        spark = messages_of_batch.sparkSession
        batch = messages_as_logs(ledger.fresh(spark, messages_of_batch, batch_id, ["arrival_ts"])).persist()
        stamped = stamped_logs(batch, route_on, dedupe=False).persist()
        outputs.stamped.append(stamped, batch_id)
        write_batch(stamped.select("log_date", "value"), outputs.archive_path, batch_id,
                    ("log_date",), fmt="text")
        outputs.topics.publish(stamped, batch_id)
        outputs.rejects.append(log_rejects(batch, dedupe=False), batch_id)
        ledger.record(batch, batch_id)
        stamped.unpersist()
        batch.unpersist()

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
