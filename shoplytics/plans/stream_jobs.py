"""Streaming jobs run over the raw tables as a bounded replay.

Each job reads its table as a stream (``availableNow``), writes its sinks under
a fresh folder in the shared checkpoint folder, then is started once more from
its checkpoint, which must add nothing, and the sinks are read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators.activity import hourly_activity
from shoplytics.operators.ingest import EVENT_TOPIC, STARTUP_TOPIC, ingest_audit
from shoplytics.plans.params import AGE_AS_OF
from shoplytics.session import run_dir
from shoplytics.sinks.store import AppendTable, DauTable, KeyedTable
from shoplytics.sinks.topics import LogTopics, TopicSink
from shoplytics.sources.tables import app_logs, stream_path, user_dimension_scan
from shoplytics.streaming import cdc as cdc_stream
from shoplytics.streaming.alerts import ALERT_COLUMNS, alert_index, event_table, start_coupon_alerts
from shoplytics.streaming.dau import start_dau, start_rejects
from shoplytics.streaming.log_ingest import REJECTS_SCHEMA, IngestOutputs, start_log_ingest
from shoplytics.streaming.sources import change_source, offset_ledger, stored_messages, topic_source

ONCE = {"availableNow": True}
MESSAGES_SCHEMA = "log_offset bigint, value string, arrival_ts timestamp"


def _run(start, runs: int = 2) -> None:
    """Start a query ``runs`` times from the same checkpoint, each to the end of
    the available input."""
    for _ in range(runs):
        query = start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def app_log_stream(spark: SparkSession, base: str) -> DataFrame:
    return topic_source(spark, stream_path(base, "app_logs"))


def change_log_stream(spark: SparkSession, base: str) -> DataFrame:
    return change_source(spark, stream_path(base, "change_log"))


def topic_source_job(spark: SparkSession, base: str) -> DataFrame:
    """The app-log topic as messages, each offset once, bodies untouched."""
    root = run_dir(spark, "topic_source")
    table = AppendTable(f"{root}/messages", MESSAGES_SCHEMA)
    ledger = offset_ledger(f"{root}/offsets")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = ledger.fresh(batch.sparkSession, batch, batch_id, ["arrival_ts"]).persist()
        table.append(fresh, batch_id)
        ledger.record(fresh, batch_id)
        fresh.unpersist()

    def start():
        return (app_log_stream(spark, base).writeStream.foreachBatch(write)
                .option("checkpointLocation", f"{root}/checkpoint").trigger(**ONCE).start())

    _run(start)
    return table.read(spark)


def _ingest(spark: SparkSession, base: str, job: str) -> IngestOutputs:
    root = run_dir(spark, job)
    outputs = IngestOutputs(f"{root}/out")
    _run(lambda: start_log_ingest(app_log_stream(spark, base), outputs, f"{root}/checkpoint", trigger=ONCE))
    return outputs


def log_ingest_stream_job(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(spark, base, "log_ingest_stream").stamped.read(spark)


def raw_log_archive_job(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(spark, base, "raw_log_archive").archive(spark)


def topic_sink_job(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(spark, base, "topic_sink").topics.read(spark)


def dau_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root = run_dir(spark, "dau_stream")
    table = DauTable(f"{root}/dau")
    rejects = KeyedTable(f"{root}/rejects", REJECTS_SCHEMA, key="log_offset")
    _run(lambda: start_dau(app_log_stream(spark, base), table, f"{root}/checkpoint", trigger=ONCE))
    _run(lambda: start_rejects(app_log_stream(spark, base), rejects, f"{root}/rejects_checkpoint",
                               trigger=ONCE), runs=1)
    return table.read(spark)


def coupon_alert_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """The alert job over the raw log; the index holds the alerts of all events, however late they came."""
    root = run_dir(spark, "coupon_alert_stream")
    index, events = alert_index(f"{root}/alerts"), event_table(f"{root}/events")
    rejects = KeyedTable(f"{root}/rejects", REJECTS_SCHEMA, key="log_offset")
    _run(lambda: start_coupon_alerts(app_log_stream(spark, base), events, index, f"{root}/checkpoint", trigger=ONCE))
    _run(lambda: start_rejects(app_log_stream(spark, base), rejects, f"{root}/rejects_checkpoint", trigger=ONCE), runs=1)
    return index.read(spark).select(*ALERT_COLUMNS)


def topic_activity(spark: SparkSession, raw_topic: str, root: str) -> DataFrame:
    """The whole log chain up to the end of what ``raw_topic`` (messages in Kafka's columns) holds.

    The ingest job publishes stamped logs to a startup and an event topic; the
    daily-active table and the alert index are built from those topics alone.  All
    state lies under ``root``, so calling this again takes up only what is new.
    """
    topics = LogTopics(f"{root}/topics")
    outputs, dau = IngestOutputs(f"{root}/ingest", topics=topics), DauTable(f"{root}/dau")
    index, events = alert_index(f"{root}/alerts"), event_table(f"{root}/events")
    _run(lambda: start_log_ingest(stored_messages(spark, raw_topic), outputs, f"{root}/ingest_checkpoint", trigger=ONCE), runs=1)
    _run(lambda: start_dau(topics.stream(spark, STARTUP_TOPIC), dau, f"{root}/dau_checkpoint",
                           route_on="published", trigger=ONCE), runs=1)
    _run(lambda: start_coupon_alerts(topics.stream(spark, EVENT_TOPIC), events, index, f"{root}/alerts_checkpoint",
                                     route_on="published", trigger=ONCE), runs=1)
    return hourly_activity(dau.read(spark), index.read(spark))


def _route(spark: SparkSession, base: str, root: str) -> AppendTable:
    messages = AppendTable(f"{root}/messages", cdc_stream.MESSAGE_SCHEMA)
    topics = TopicSink(f"{root}/topics")
    _run(lambda: cdc_stream.start_cdc_route(change_log_stream(spark, base), messages, topics,
                                            f"{root}/ledger", f"{root}/checkpoint", trigger=ONCE))
    return messages


def cdc_route_stream_job(spark: SparkSession, base: str) -> DataFrame:
    messages = _route(spark, base, run_dir(spark, "cdc_route_stream"))
    return messages.read(spark).drop("arrival_ts")


def _sales(spark: SparkSession, base: str, root: str, as_of: str) -> tuple[KeyedTable, KeyedTable]:
    """The sale table and its hourly figures, from the order and line topics and the user table."""
    messages = _route(spark, base, f"{root}/route")
    rows = cdc_stream.row_table(f"{root}/rows")
    keyless = AppendTable(f"{root}/keyless", cdc_stream.KEYLESS_SCHEMA)
    _run(lambda: cdc_stream.start_row_dedup(cdc_stream.message_stream(spark, messages.path), rows, keyless,
                                            f"{root}/rows_ledger", f"{root}/dedup_checkpoint", trigger=ONCE))
    table, figures = cdc_stream.sale_table(f"{root}/sales"), cdc_stream.figure_table(f"{root}/figures")
    _run(lambda: cdc_stream.start_sale_join(spark, rows.path, lambda: user_dimension_scan(spark, base), as_of,
                                            table, f"{root}/checkpoint", figures=figures, trigger=ONCE))
    return table, figures


def sale_detail_stream_job(spark: SparkSession, base: str, as_of: str = AGE_AS_OF) -> DataFrame:
    """Change capture, row dedup and the sale join as three chained streams."""
    return _sales(spark, base, run_dir(spark, "sale_detail_stream"), as_of)[0].read(spark).drop("day")


def order_topics_sales_stream_job(spark: SparkSession, base: str, as_of: str = AGE_AS_OF) -> DataFrame:
    """Hourly sales figures that the same streams keep current."""
    return _sales(spark, base, run_dir(spark, "order_topics_sales_stream"), as_of)[1].read(spark)


def ingest_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingest job and account for every log; ``RuntimeError`` when some are lost or doubled."""
    outputs = _ingest(spark, base, "ingest_audit")
    audit = ingest_audit(app_logs(spark, base), outputs.archive(spark), outputs.topics.read(spark), outputs.rejects.read(spark))
    audit.write.parquet(f"{outputs.root}/audit")
    audit = spark.read.parquet(f"{outputs.root}/audit")
    broken = audit.where("missing <> 0 or archived <> startup + event").orderBy("log_date").first()
    if broken:
        raise RuntimeError(f"ingest lost or doubled logs: {broken.asDict()}")
    return audit
