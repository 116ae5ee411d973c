"""Rows that come late, repeated or malformed: nothing is lost, doubled or wrongly taken."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplytics.functions.numbers import decimal_number, line_amount
from shoplytics.operators import activity, cdc, ingest
from shoplytics.operators.graph import connected_components
from shoplytics.sinks.store import AppendTable, DauTable
from shoplytics.sinks.topics import TopicSink
from shoplytics.sources.tables import app_logs, change_log
from shoplytics.streaming import cdc as cdc_stream
from shoplytics.streaming.alerts import alert_index, event_table, start_coupon_alerts
from shoplytics.streaming.dau import start_dau
from shoplytics.streaming.log_ingest import IngestOutputs, start_log_ingest
from shoplytics.streaming.sources import change_source, decoded_entries, stored_messages, topic_source
from tests.compare import spark_rows

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def newest_first(spark, base):
    """The log in four files, the newest quarter delivered first; the last two come later."""
    root, logs = tempfile.mkdtemp(prefix="late-"), app_logs(spark, base)
    top = logs.agg(F.max("log_offset")).first()[0] + 1

    def land(quarter: int) -> None:
        part = logs.where(F.floor(F.col("log_offset") * 4 / top) == quarter)
        part.coalesce(1).write.parquet(f"{root}/landing/{3 - quarter}")

    return root, logs, land


def test_late_logs_are_kept_across_a_stop(spark, newest_first):
    root, logs, land = newest_first
    outputs, table = IngestOutputs(f"{root}/out"), DauTable(f"{root}/dau")
    for quarters in ((3, 2), (1, 0)):
        for quarter in quarters:
            land(quarter)
        source = topic_source(spark, f"{root}/landing/*", options={"maxFilesPerTrigger": "1"})
        start_log_ingest(source, outputs, f"{root}/ingest", trigger=ONCE).awaitTermination()
        start_dau(source, table, f"{root}/daily", trigger=ONCE).awaitTermination()
    assert Counter(spark_rows(outputs.stamped.read(spark))) == Counter(spark_rows(ingest.stamped_logs(logs)))
    assert Counter(spark_rows(outputs.rejects.read(spark))) == Counter(spark_rows(ingest.log_rejects(logs)))
    expected = activity.first_startup(ingest.parse_startup_logs(logs))
    assert Counter(spark_rows(table.read(spark))) == Counter(spark_rows(expected))


def test_entries_resent_much_later_are_published_once(spark, base):
    root = tempfile.mkdtemp(prefix="resent-")
    entries = change_log(spark, base).where("schema_name = 'shop' and event_type = 'INSERT' and table_name = 'order_info'") \
        .dropDuplicates(["entry_id"]).orderBy("entry_id").limit(20).cache()
    for hours in (0, 1, 23, 30):
        entries.withColumn("arrival_ts", F.col("arrival_ts") + F.expr(f"interval {hours} hours")) \
            .coalesce(1).write.parquet(f"{root}/landing/{hours:02}")
    messages = AppendTable(f"{root}/messages", cdc_stream.MESSAGE_SCHEMA)
    source = change_source(spark, f"{root}/landing/*", options={"maxFilesPerTrigger": "1"})
    cdc_stream.start_cdc_route(source, messages, TopicSink(f"{root}/topics"), f"{root}/ledger", f"{root}/run",
                               trigger=ONCE).awaitTermination()
    assert messages.read(spark).count() == cdc.cdc_messages(entries).count()


def test_only_whole_json_objects_are_logs(spark):
    # Bodies made up for the test.
    bodies = ['{"mid":"m1"} xyz', '{"mid":"m1","mid":"m2"}', '{"mid":"m1"},{"mid":"m2"}', '["mid"]', "", '{"mid":"m3","a":[1,{"b":null}]}']
    raw = spark.createDataFrame(list(enumerate(bodies)), "log_offset long, body string") \
        .withColumn("received_at", F.timestamp_seconds(F.lit(1)))
    assert {r["log_offset"]: r["value"] for r in ingest.stamp_receive_time(raw).collect()} == {
        1: '{"mid":"m2","ts":1000}', 5: '{"a":[1,{"b":null}],"mid":"m3","ts":1000}'}
    assert {r["log_offset"] for r in ingest.log_rejects(raw).collect()} == {0, 2, 3, 4}


def test_numbers_of_any_size_do_not_stop_a_report(spark):
    rows = spark.createDataFrame([("1e20",), ("1e30",), ("1e-12",), ("NaN",), ("Infinity",), ("x",), (None,), ("12d",), ("0x1p3",)], "t string")
    got = rows.select(decimal_number("t").alias("n"), line_amount(decimal_number("t"), F.lit(2)).alias("a")).collect()
    assert [r["n"] for r in got] == [1e20, 1e30, 1e-12, *[None] * 6]
    assert [r["a"] for r in got][:2] == [None, None] and got[2]["a"] == 0


def test_long_chains_form_one_component(spark):
    n = 1000
    order = [0, *range(2, n), 1]   # the two smallest vertices at the ends
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r["label"] for r in connected_components(edges).collect()} == {0}


def test_daily_reports_read_their_dates_only(spark, base, capsys):
    from shoplytics.plans import activity_jobs

    activity_jobs.dau_total_job(spark, base).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(received_at" in plan and "LessThan(received_at" in plan


def test_coupons_follow_a_login_within_five_minutes(spark):
    from shoplytics.operators.alerts import direct_coupons

    minute = 60_000
    startups = spark.createDataFrame([("d", "old", 0, 1), ("d", "new", 10 * minute, 2)], "mid string, uid string, ts long, log_offset long")
    # The third account's startup was routed to the event topic by its channel.
    events = spark.createDataFrame([("d", "promo", 10 * minute, 3, "startup", None), *(
        ("d", uid, 12 * minute, 4 + i, "event", "coupon") for i, uid in enumerate(("old", "new", "promo", "never")))],
        "mid string, uid string, ts long, log_offset long, log_type string, event_id string").withColumn("item_id", F.lit("1"))
    assert {r["uid"] for r in direct_coupons(startups, events).collect()} == {"new", "promo"}


def test_a_click_a_day_late_withdraws_its_alert(spark):
    """Made-up coupons of three accounts on two devices; the click on one of them is delivered last."""
    root = tempfile.mkdtemp(prefix="click-")
    coupon = '{{"logType":"event","mid":"{}","uid":"{}","eventId":"coupon","itemId":7}}'
    click = '{"logType":"event","mid":"d1","uid":"u1","eventId":"clickItem","itemId":7}'
    start = 1_709_600_000

    def run(messages: list[tuple]) -> set[str]:
        # Offsets repeat across the partitions of the topic.
        rows = spark.createDataFrame(messages, "partition int, offset long, value string, at long")
        rows.select("partition", "offset", "value", F.timestamp_seconds("at").alias("timestamp")) \
            .coalesce(1).write.mode("append").parquet(f"{root}/landing")
        start_coupon_alerts(stored_messages(spark, f"{root}/landing"), event_table(f"{root}/events"), alert_index(f"{root}/alerts"),
                            f"{root}/checkpoint", trigger=ONCE).awaitTermination()
        return {r["mid"] for r in alert_index(f"{root}/alerts").read(spark).collect()}

    coupons = [(n % 2, n // 2, coupon.format(d, f"u{n}"), start + n) for d in ("d1", "d2") for n in (range(3) if d == "d1" else range(4, 7))]
    assert run(coupons) == {"d1", "d2"}
    assert run([(0, 50, coupon.format("d3", "u1"), start + 86_400)]) == {"d1", "d2"}
    assert run([(1, 50, click, start + 1)]) == {"d2"}


def test_change_entries_come_back_from_json_messages(spark, base):
    entries = change_log(spark, base).limit(200).cache()
    messages = entries.select(F.to_json(F.struct(*entries.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("value"))
    bad = spark.createDataFrame([("no entry",), ("{}",), (None,)], "value string")   # made up for the test
    got = decoded_entries(messages.unionByName(bad)).select(*entries.columns)
    assert Counter(map(str, got.collect())) == Counter(map(str, entries.collect()))


def test_sums_too_large_for_a_report_are_left_out(spark):
    from shoplytics.operators.sales import hourly_sales

    rows = [("1", "o", "u", "2024-03-06 10:00:00", "2024-03-06", 1e15, "1000"), ("2", "o", "u", "2024-03-06 10:30:00", "2024-03-06", 2.5, "2")]
    sales = spark.createDataFrame(rows, "order_detail_id string, order_id string, user_id string, create_time string, dt string, sku_price double, sku_num string")
    row = hourly_sales(sales).first()
    assert (row["hour"], row["lines"], row["orders"], row["units"], float(row["amount"])) == ("10", 2, 1, 1002, 5.0)
