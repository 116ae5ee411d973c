"""Streams over several micro-batches, stopped halfway and resumed from their
checkpoints, equal the batch jobs over the whole table."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplytics.operators import activity, cdc, ingest, sales
from shoplytics.sinks.store import AppendTable, DauTable
from shoplytics.sinks.topics import TopicSink
from shoplytics.sources.tables import app_logs, change_log, user_dimension_scan
from shoplytics.streaming import cdc as cdc_stream
from shoplytics.streaming.dau import start_dau
from shoplytics.streaming.log_ingest import IngestOutputs, start_log_ingest
from shoplytics.streaming.sources import change_source, topic_source
from tests.compare import spark_rows

PIECES = 5
ONCE = {"availableNow": True}


def land(df, key, root, pieces=PIECES):
    """Write ``df`` as ``pieces`` files in ``key`` order, one folder each."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // pieces + 1
    for k in range(pieces):
        part = df.where((F.col(key) >= lo + k * step) & (F.col(key) < lo + (k + 1) * step))
        part.coalesce(1).write.parquet(f"{root}/piece={k:03d}")



@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_dau_stream_resumes_to_the_batch_table(spark, base):
    root = tempfile.mkdtemp(prefix="dau-")
    logs = app_logs(spark, base)
    offsets = logs.agg(F.max("log_offset")).first()[0] // 2
    table = DauTable(f"{root}/dau")
    land(logs.where(F.col("log_offset") <= offsets), "log_offset", f"{root}/landing", 3)

    def start(half):
        if not half:
            land(logs.where(F.col("log_offset") > offsets), "log_offset", f"{root}/landing2", 3)
        path = f"{root}/landing*/*"
        source = topic_source(spark, path, options={"maxFilesPerTrigger": "1"})
        return start_dau(source, table, f"{root}/checkpoint", trigger=ONCE)

    start(True).awaitTermination()
    start(False).awaitTermination()
    expected = activity.first_startup(ingest.parse_startup_logs(logs))
    assert Counter(spark_rows(table.read(spark))) == Counter(spark_rows(expected))


def test_log_ingest_stream_resumes_without_loss_or_copies(spark, base):
    root = tempfile.mkdtemp(prefix="ingest-")
    logs = app_logs(spark, base)
    land(logs, "log_offset", f"{root}/landing")
    outputs = IngestOutputs(f"{root}/out")
    for limit in ("2", "100"):
        source = topic_source(spark, f"{root}/landing/*", options={"maxFilesPerTrigger": limit})
        start_log_ingest(source, outputs, f"{root}/checkpoint", trigger=ONCE).awaitTermination()
    got = outputs.stamped.read(spark)
    assert got.count() == got.select("log_offset").distinct().count()
    assert Counter(spark_rows(got)) == Counter(spark_rows(ingest.stamped_logs(logs)))
    rejects = outputs.rejects.read(spark)
    assert Counter(spark_rows(rejects)) == Counter(spark_rows(ingest.log_rejects(logs)))
    assert outputs.archive(spark).count() == got.count()


def test_change_streams_resume_to_the_batch_results(spark, base):
    root = tempfile.mkdtemp(prefix="cdc-")
    entries = change_log(spark, base)
    land(entries, "entry_id", f"{root}/landing")
    messages = AppendTable(f"{root}/messages", cdc_stream.MESSAGE_SCHEMA)
    topics = TopicSink(f"{root}/topics")
    for limit in ("2", "100"):
        source = change_source(spark, f"{root}/landing/*", options={"maxFilesPerTrigger": limit})
        cdc_stream.start_cdc_route(source, messages, topics, f"{root}/ledger", f"{root}/route_cp",
                                   trigger=ONCE).awaitTermination()
    got = messages.read(spark).drop("arrival_ts")
    assert Counter(spark_rows(got)) == Counter(spark_rows(cdc.cdc_messages(entries)))
    assert topics.read(spark).count() == got.count()

    rows = cdc_stream.row_table(f"{root}/rows")
    keyless = AppendTable(f"{root}/keyless", cdc_stream.KEYLESS_SCHEMA)
    for limit in ("2", "100"):
        source = spark.readStream.schema(f"{cdc_stream.MESSAGE_SCHEMA}, batch_id bigint") \
            .option("maxFilesPerTrigger", limit).parquet(messages.path).drop("batch_id")
        cdc_stream.start_row_dedup(source, rows, keyless, f"{root}/rows_ledger", f"{root}/dedup_cp",
                                   trigger=ONCE).awaitTermination()
    sale = cdc_stream.sale_table(f"{root}/sales")
    users = user_dimension_scan(spark, base)
    for _ in range(2):
        cdc_stream.start_sale_join(spark, rows.path, lambda: user_dimension_scan(spark, base), "2024-03-11",
                                   sale, f"{root}/join_cp", trigger=ONCE).awaitTermination()
    joined = sales.order_line_interval_join(cdc.parse_orders(entries), cdc.parse_order_details(entries))
    expected = sales.enrich_with_user(joined, users, "2024-03-11")
    assert Counter(spark_rows(sale.read(spark).drop("day"))) == Counter(spark_rows(expected))
    assert keyless.read(spark).count() == cdc.keyless_rows(entries).count()


def test_replayed_batch_changes_nothing(spark, base):
    root = tempfile.mkdtemp(prefix="replay-")
    startups = ingest.parse_startup_logs(app_logs(spark, base))
    firsts = activity.first_startup(startups)
    table = DauTable(f"{root}/dau")
    table.upsert(firsts, 7)
    before = Counter(spark_rows(table.read(spark)))
    table.upsert(firsts, 7)
    assert Counter(spark_rows(table.read(spark))) == before
