"""Laws the results obey, estimates within their stated error, and the
outputs of jobs that have no exact SQL."""

import json

from pyspark.sql import functions as F

from shoplytics.plans import activity_jobs as act, alert_jobs as al, cdc_jobs as cj, stream_jobs as st
from shoplytics.plans import cdc_sql as C, log_sql as L
from shoplytics.plans.params import REPORT_DATE
from tests.compare import duck


def test_hours_add_up_to_total(spark, data_root):
    base = f"{data_root}/sf0.01"
    total = act.dau_total_job(spark, base).first()["dau"]
    dense = act.dau_hourly_dense_job(spark, base)
    assert dense.count() == 24
    assert dense.agg(F.sum("today")).first()[0] == total
    assert act.dau_by_hour_job(spark, base).agg(F.sum("dau")).first()[0] == total


def test_breakdown_adds_up_per_day(spark, data_root):
    base = f"{data_root}/odd"
    per_day = act.dau_breakdown_job(spark, base).groupBy("log_date").agg(F.sum("devices").alias("n"))
    firsts = act.first_startup_job(spark, base).groupBy("log_date").count()
    assert per_day.join(firsts, "log_date").where("n != count").count() == 0


def test_new_devices_add_up_to_distinct_devices(spark, data_root):
    base = f"{data_root}/odd"
    devices = act.startup_rows(spark, base).select("mid").distinct().count()
    assert act.new_devices_job(spark, base).agg(F.sum("new_devices")).first()[0] == devices


def test_window_counts_are_fifty_per_event(spark, data_root):
    base = f"{data_root}/odd"
    events = al.event_rows(spark, base, dedupe=True).count()
    assert al.sliding_event_window_job(spark, base).agg(F.sum("events")).first()[0] == 50 * events


def test_approx_distinct_within_five_percent(spark, data_root):
    for name in ("sf0.01", "odd"):
        base = f"{data_root}/{name}"
        con = duck(base)
        exact = dict(((r[0],), r[1]) for r in con.sql(L.EXACT_DAU_BY_DAY_SQL).fetchall())
        for row in act.approx_dau_by_day_job(spark, base).collect():
            assert abs(row["devices"] - exact[(row["log_date"],)]) <= 0.05 * exact[(row["log_date"],)]
        exact = {(r[0], r[1]): r[2] for r in con.sql(L.EXACT_DEVICE_ACCOUNTS_SQL).fetchall()}
        got = {(r["log_date"], r["mid"]): r["accounts"] for r in al.approx_device_accounts_job(spark, base).collect()}
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_two_percent(spark, data_root):
    for name in ("sf0.01", "odd"):
        base = f"{data_root}/{name}"
        exact = {r[0]: r[1:] for r in duck(base).sql(C.EXACT_ORDER_AMOUNT_QUANTILES_SQL).fetchall()}
        got = {r["create_date"]: (r["p50"], r["p90"], r["p99"])
               for r in cj.approx_order_amount_quantiles_job(spark, base).collect()}
        assert got.keys() == exact.keys()
        for day, values in exact.items():
            for e, g in zip(values, got[day]):
                assert abs(g - e) <= 0.02 * abs(e)


def test_alert_documents_parse_back(spark, data_root):
    base = f"{data_root}/odd"
    docs = {r["alert_id"]: json.loads(r["doc"]) for r in al.alert_documents_job(spark, base).collect()}
    for row in al.alert_throttle_job(spark, base).collect():
        doc = docs[row["alert_id"]]
        assert doc == {"mid": row["mid"], "uids": list(row["uids"]), "itemIds": list(row["item_ids"]),
                       "events": list(row["events"]), "ts": row["ts"]}


def test_realtime_totals_match_the_parts(spark, data_root):
    base = f"{data_root}/odd"
    got = {r["id"]: r["value"] for r in act.realtime_totals_job(spark, base).collect()}
    assert got["dau"] == str(act.dau_total_job(spark, base).first()["dau"])
    new = act.new_devices_job(spark, base).where(F.col("log_date") == REPORT_DATE).collect()
    assert got["new_mid"] == str(new[0]["new_devices"] if new else 0)


def test_stamped_values_keep_members_and_types(spark, data_root):
    base = f"{data_root}/odd"
    raw = {r["log_offset"]: (r["body"], r["received_at"]) for r in
           spark.read.parquet(f"{base}/app_logs.parquet").collect()}
    rows = st.log_ingest_stream_job(spark, base).collect()
    assert len(rows) == len({r["log_offset"] for r in rows})
    for row in rows:
        body, received = raw[row["log_offset"]]
        original = json.loads(body)
        stamped = json.loads(row["value"])
        ms = int(received.timestamp() * 1000) if received.tzinfo else None
        original.pop("ts", None)
        assert {k: v for k, v in stamped.items() if k != "ts"} == original
        if ms is not None:
            assert stamped["ts"] == ms
        assert row["topic"] == ("event" if "event" in body else "startup")


def test_archive_and_topics_hold_each_stamped_value_once(spark, data_root):
    base = f"{data_root}/sf0.001"
    stamped = sorted((r["log_date"], r["value"]) for r in st.log_ingest_stream_job(spark, base).collect())
    archive = sorted((r["log_date"], r["line"]) for r in st.raw_log_archive_job(spark, base).collect())
    assert archive == stamped
    routed = sorted((r["topic"], r["value"]) for r in st.log_ingest_stream_job(spark, base).collect())
    topics = sorted((r["topic"], r["value"]) for r in st.topic_sink_job(spark, base).collect())
    assert [json.loads(v) for _, v in topics] == [json.loads(v) for _, v in routed]


def test_topic_source_keeps_bodies_byte_for_byte(spark, data_root):
    base = f"{data_root}/odd"
    raw = spark.read.parquet(f"{base}/app_logs.parquet").dropDuplicates(["log_offset"])
    got = st.topic_source_job(spark, base)
    assert got.count() == raw.count()
    joined = got.join(raw, "log_offset")
    assert joined.where(~F.col("value").eqNullSafe(F.col("body"))).count() == 0


def test_cdc_messages_are_the_after_images(spark, data_root):
    base = f"{data_root}/odd"
    images = {(r["entry_id"], r["row_index"]): (r["topic"], dict(r["image"]))
              for r in cj.cdc_after_image_job(spark, base).collect()}
    messages = st.cdc_route_stream_job(spark, base).collect()
    assert len(messages) == len(images)
    for m in messages:
        topic, image = images[(m["entry_id"], m["row_index"])]
        assert m["topic"] == topic and json.loads(m["value"]) == image


def test_intended_rule_needs_three_direct_accounts(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = al.coupon_alert_intended_rule_job(spark, base).collect()
    assert all(len(r["uids"]) >= 3 and r["window_end"] % 6000 == 0 for r in rows)
