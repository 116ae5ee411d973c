"""Small hand-built inputs with known answers, odd rows included.

All log bodies, names, phones and ids below are made up for the tests.
"""

import datetime as dt
import json

import pytest

from shoplytics.functions import mask_name, mask_phone, user_age
from shoplytics.operators import activity, alerts, cdc, graph, ingest, sales

T0 = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


def logs(spark, rows):
    """rows: (offset, body, seconds after T0)."""
    data = [(o, b, T0 + dt.timedelta(seconds=s)) for o, b, s in rows]
    return spark.createDataFrame(data, "log_offset bigint, body string, received_at timestamp")


def event(mid, uid, event_id, item=1):
    return json.dumps({"logType": "event", "mid": mid, "uid": uid, "eventId": event_id,
                       "pageId": 3, "nextPageId": 4, "itemId": item})


def startup(mid, uid, channel="web"):
    return json.dumps({"logType": "startup", "mid": mid, "uid": uid, "channel": channel, "os": "ios"})


def test_stamp_replaces_ts_and_keeps_other_members(spark):
    body = '{"mid":"m1","ts":1,"extra":{"deep":[1,2.5,"x"]},"n":7,"s":"7"}'
    row = ingest.stamp_receive_time(logs(spark, [(1, body, 10)])).first()
    value = json.loads(row["value"])
    assert value == {"mid": "m1", "ts": int(T0.timestamp() * 1000) + 10_000,
                     "extra": {"deep": [1, 2.5, "x"]}, "n": 7, "s": "7"}
    again = ingest.stamp_receive_time(logs(spark, [(1, row["value"], 10)])).first()
    assert json.loads(again["value"]) == value


def test_routing_by_text_and_by_log_type(spark):
    raw = logs(spark, [(1, startup("m1", "u1", channel="event_promo"), 0), (2, startup("m2", "u2"), 0)])
    by_text = {r["log_offset"]: r["topic"] for r in ingest.route_logs(raw).collect()}
    by_type = {r["log_offset"]: r["topic"] for r in ingest.route_logs(raw, route_on="log_type").collect()}
    assert by_text == {1: "event", 2: "startup"}
    assert by_type == {1: "startup", 2: "startup"}


def test_rejects_and_their_reasons(spark):
    raw = logs(spark, [(1, "{bad", 0), (2, "", 0), (3, "[]", 0), (4, "null", 0), (5, '{"mid":12}', 0),
                       (6, '{"mid":""}', 0), (7, '{"uid":"1"}', 0), (8, '{"mid":null}', 0),
                       (9, startup("m9", "u9"), 0), (10, '{"mid":"m10"', 0)])
    got = {r["log_offset"]: r["reason"] for r in ingest.log_rejects(raw).collect()}
    assert got == {1: "unparseable", 2: "unparseable", 3: "unparseable", 4: "unparseable",
                   5: "no_device", 6: "no_device", 7: "no_device", 8: "no_device", 10: "unparseable"}
    assert ingest.parse_startup_logs(raw).count() == 1


def test_event_ids_become_text_as_given(spark):
    body = '{"logType": "event","mid": "m1","uid": null,"eventId": "coupon","pageId": 5,"nextPageId": "06","itemId": 12}'
    row = ingest.parse_event_logs(logs(spark, [(1, body, 3600)])).first()
    assert (row["page_id"], row["next_page_id"], row["item_id"], row["uid"]) == ("5", "06", "12", None)
    assert (row["log_date"], row["log_hour"]) == ("2024-03-04", "01")


def test_first_startup_splits_days_and_breaks_ties(spark):
    raw = logs(spark, [(1, startup("m1", "u2"), -1), (2, startup("m1", "u1"), 1),
                       (3, startup("m1", "u0"), 1), (4, json.dumps({"mid": "m1", "logType": "startup"}), 1),
                       (5, startup("M1", "u1"), 5), (5, startup("M1", "u1"), 5)])
    rows = activity.first_startup(ingest.parse_startup_logs(raw)).collect()
    got = {(r["log_date"], r["mid"]): r["uid"] for r in rows}
    assert got == {("2024-03-03", "m1"): "u2", ("2024-03-04", "m1"): None, ("2024-03-04", "M1"): "u1"}


def test_empty_date_gives_zero_and_24_zero_hours(spark):
    dau = activity.first_startup(ingest.parse_startup_logs(logs(spark, [(1, startup("m", "u"), 0)])))
    assert activity.dau_total(dau, "2030-01-01").first()["dau"] == 0
    dense = activity.dau_hourly_dense(spark, dau, "2030-01-01").collect()
    assert len(dense) == 24 and all(r["today"] == 0 and r["yesterday"] == 0 for r in dense)


def test_unknown_metric_is_an_error(spark):
    dau = activity.first_startup(ingest.parse_startup_logs(logs(spark, [(1, startup("m", "u"), 0)])))
    with pytest.raises(ValueError):
        activity.realtime_totals(dau, dau, "2024-03-04", metrics=("dau", "gmv"))


def _burst(extra=()):
    rows = [(1, event("d", "a1", "coupon"), 1), (2, event("d", "a2", "coupon"), 2),
            (3, event("d", "a3", "coupon"), 3)] + list(extra)
    return rows


def test_three_coupon_accounts_make_fifty_windows_and_six_alerts(spark):
    events = ingest.parse_event_logs(logs(spark, _burst()))
    rule = alerts.coupon_alert_rule(alerts.device_window_activity(events))
    assert sorted(map(tuple, alerts.coupon_alerts(events).collect())) == sorted(map(tuple, rule.collect()))
    ends = sorted(r["window_end"] for r in rule.collect())
    start = int(T0.timestamp() * 1000)
    assert len(ends) == 50 and ends[0] == start + 6_000 and ends[-1] == start + 300_000
    thr = alerts.alert_throttle(rule).collect()
    minute0 = start // 60000
    assert sorted(r["alert_id"] for r in thr) == sorted(f"d:{minute0 + k}" for k in range(6))
    assert all(r["ts"] == max(e for e in ends if e // 60000 == r["ts"] // 60000) for r in thr)


def test_click_or_missing_accounts_veto(spark):
    clicked = _burst([(4, event("d", "a9", "clickItem"), 4)])
    cart = [(1, event("d", "a1", "coupon"), 1), (2, event("d", "a2", "coupon"), 2), (3, event("d", "a3", "addCart"), 3)]
    single = [(1, event("d", "a1", "coupon"), 1), (2, event("d", "a1", "coupon"), 2), (3, event("d", "a1", "coupon"), 3)]
    for rows in (clicked, cart, single):
        events = ingest.parse_event_logs(logs(spark, rows))
        assert alerts.coupon_alert_rule(alerts.device_window_activity(events)).count() == 0
        assert alerts.coupon_alerts(events).count() == 0


def test_window_events_keep_repeats_in_order_and_drop_copies(spark):
    rows = [(2, event("d", "a1", "coupon"), 1), (1, event("d", "a1", "addCart"), 1),
            (3, event("d", "a2", "share"), 0), (3, event("d", "a2", "share"), 0),
            (4, json.dumps({"mid": "d", "logType": "event"}), 2)]
    events = ingest.parse_event_logs(logs(spark, rows), dedupe=False)
    first = alerts.device_window_activity(events).orderBy("window_end").first()
    assert first["events"] == ["share", "addCart", "coupon"]
    assert first["uids"] == ["a1"] and first["clicked"] is False
    counts = alerts.sliding_event_window(events).orderBy("window_end").first()
    assert counts["events"] == 4


def _entries(spark, rows):
    schema = ("entry_id bigint, schema_name string, table_name string, entry_type string, event_type string, "
              "executed_at timestamp, arrival_ts timestamp, "
              "before_rows array<array<struct<name:string,value:string>>>, "
              "after_rows array<array<struct<name:string,value:string>>>")
    return spark.createDataFrame(rows, schema)


def _img(**kv):
    return [{"name": k, "value": v} for k, v in kv.items()]


def test_change_routing_keeps_only_shop_inserts(spark):
    t = T0
    rows = [
        (1, "shop", "order_info", "ROWDATA", "INSERT", t, t, None, [_img(id="1"), _img(id="2")]),
        (2, "shop", "order_info", "ROWDATA", "UPDATE", t, t, [_img(id="1")], [_img(id="1")]),
        (3, "shop", "payment_info", "ROWDATA", "INSERT", t, t, None, [_img(id="9")]),
        (4, "shop_ops", "order_info", "ROWDATA", "INSERT", t, t, None, [_img(id="5")]),
        (5, "", "", "TRANSACTIONEND", None, t, t, None, []),
        (1, "shop", "order_info", "ROWDATA", "INSERT", t, t + dt.timedelta(minutes=5), None, [_img(id="1"), _img(id="2")]),
    ]
    msgs = cdc.cdc_messages(_entries(spark, rows)).collect()
    assert sorted((m["entry_id"], m["row_index"], json.loads(m["value"])["id"]) for m in msgs) == [(1, 0, "1"), (1, 1, "2")]
    route = cdc.cdc_filter_route(_entries(spark, rows)).first()
    assert route["arrival_ts"].replace(tzinfo=dt.timezone.utc) == t and route["rows"] == 2


def test_order_state_applies_changes_in_order(spark):
    t = T0
    s = dt.timedelta(seconds=1)
    rows = [
        (1, "shop", "order_info", "ROWDATA", "INSERT", t, t, None, [_img(id="1", order_status="new", total_amount="1e1")]),
        (2, "shop", "order_info", "ROWDATA", "UPDATE", t + s, t + s, [_img(id="1")], [_img(id="1", order_status="paid", total_amount="abc")]),
        (3, "shop", "order_info", "ROWDATA", "INSERT", t, t, None, [_img(id="2", order_status="new")]),
        (4, "shop", "order_info", "ROWDATA", "DELETE", t + s, t + s, [_img(id="2")], [[]]),
        (5, "shop", "order_info", "ROWDATA", "INSERT", t, t, None, [_img(id="", order_status="x")]),
    ]
    state = cdc.order_current_state(cdc.order_changes(_entries(spark, rows))).collect()
    assert [(r["id"], r["order_status"], r["total_amount"], r["last_entry_id"]) for r in state] == [("1", "paid", None, 2)]


def _orders_lines(spark, offsets):
    base = dt.datetime(2024, 3, 6, 12, 0, tzinfo=dt.timezone.utc)
    orders = spark.createDataFrame(
        [("o1", "u1", "3", "1001", "A**", "x", 10.0, "2024-03-06 12:00:00", "2024-03-06", "12", base)],
        "id string, user_id string, province_id string, order_status string, consignee string, "
        "consignee_tel string, total_amount double, create_time string, create_date string, "
        "create_hour string, arrival_ts timestamp")
    lines = spark.createDataFrame(
        [(f"l{i}", "o1", "7", "Smart Phone X", "1.5", "2", "", "", base + dt.timedelta(seconds=off))
         for i, off in enumerate(offsets)] + [("lx", "o9", "7", "n", "1", "1", "", "", base)],
        "id string, order_id string, sku_id string, sku_name string, order_price string, sku_num string, "
        "img_url string, create_time string, arrival_ts timestamp")
    return orders, lines


def test_interval_join_bounds_are_inclusive(spark):
    orders, lines = _orders_lines(spark, [-1801, -1800, 0, 1800, 1801])
    joined = sales.order_line_interval_join(orders, lines).collect()
    assert sorted(r["order_detail_id"] for r in joined) == ["l1", "l2", "l3"]
    late = {r["order_detail_id"]: r["order_seen"] for r in sales.late_order_lines(orders, lines).collect()}
    assert late == {"l0": True, "l4": True, "lx": False}
    states = {(r["order_detail_id"], r["state"]) for r in sales.order_line_full_join(orders, lines).collect()}
    assert ("lx", "line_only") in states and ("l0", "both") in states


def test_repeated_line_joins_once(spark):
    t = T0
    rows = [
        (1, "shop", "order_info", "ROWDATA", "INSERT", t, t, None, [_img(id="o1", user_id="u1", create_time="2024-03-04 00:00:00")]),
        (2, "shop", "order_detail", "ROWDATA", "INSERT", t, t, None, [_img(id="l1", order_id="o1", order_price="2")]),
        (3, "shop", "order_detail", "ROWDATA", "INSERT", t, t + dt.timedelta(seconds=9), None, [_img(id="l1", order_id="o1", order_price="2")]),
    ]
    e = _entries(spark, rows)
    assert sales.order_line_interval_join(cdc.parse_orders(e), cdc.parse_order_details(e)).count() == 1


def test_unknown_buyer_is_dropped_and_age_follows_the_rule(spark):
    orders, lines = _orders_lines(spark, [0])
    joined = sales.order_line_interval_join(orders, lines)
    users = spark.createDataFrame([("u1", "n", "2", "2000-11-15", "F"), ("u2", "m", "1", None, "M")],
                                  "id string, login_name string, user_level string, birthday string, gender string")
    rows = sales.enrich_with_user(joined, users, "2020-11-10").collect()
    assert [(r["user_gender"], r["user_age"]) for r in rows] == [("F", 20)]
    assert sales.enrich_with_user(joined, users.where("id = 'u2'"), "2020-11-10").count() == 0


def test_masks(spark):
    df = spark.createDataFrame([("Alice", "18603071634"), ("", "8618603071634"), (None, "12345"),
                                ("😀x", "186-0307-1634"), ("A**", "186****1634")], "n string, p string")
    got = df.select(mask_name("n").alias("n"), mask_phone("p").alias("p")).collect()
    assert [(r["n"], r["p"]) for r in got] == [("A**", "186****1634"), ("**", "861****071634"),
                                               (None, "12345"), ("😀**", "186-0307-1634"), ("A**", "186****1634")]


def test_user_age_rule(spark):
    df = spark.createDataFrame([("2000-11-15",), ("2030-01-01",), (None,)], "b string")
    got = [r[0] for r in df.select(user_age("b", "2020-11-10")).collect()]
    assert got == [20, -9, None]


def test_age_bands_and_empty_search(spark):
    matches = spark.createDataFrame([(a,) for a in (19, 20, 29, 30, None)], "user_age int")
    got = {r["band"]: (r["lines"], r["share"]) for r in sales.sales_by_age_band(spark, matches).collect()}
    assert got == {"under_20": (1, 0.25), "20_29": (2, 0.5), "30_over": (1, 0.25)}
    none = sales.sales_by_age_band(spark, matches.where("false")).collect()
    assert {r["band"]: (r["lines"], r["share"]) for r in none} == {b: (0, None) for b in sales.AGE_BANDS}


def test_search_tokens_and_paging(spark):
    rows = [(f"d{i:02d}", f"2024-03-06 10:{i:02d}:00", name, "2024-03-06", "F", 25)
            for i, name in enumerate(["SMART phone", "smartphone", "Phone smart", "smart", "智能 Smart PHONE"] * 5)]
    df = spark.createDataFrame(rows, "order_detail_id string, create_time string, sku_name string, dt string, "
                                     "user_gender string, user_age int")
    matches = sales.sale_search(df, "2024-03-06", "smart PHONE")
    assert matches.count() == 20
    assert sales.sale_search(df, "2024-03-06", "").count() == 25
    page = sales.sale_search_page(matches, 2, 10).collect()
    assert [r["position"] for r in page] == list(range(11, 21))
    with pytest.raises(ValueError):
        sales.sale_search_page(matches, 0, 10)
    with pytest.raises(ValueError):
        sales.sale_search_page(matches, 1, 15)
    resp = sales.sale_search_response(spark, matches, 2, 10).first()
    assert resp["total"] == 20 and len(resp["page"]) == 10
    empty = sales.sale_search_response(spark, matches.where("false"), 1, 10).first()
    assert (empty["total"], empty["genders"], empty["page"]) == (0, [], [])
    assert [tuple(band) for band in empty["ages"]] == [("under_20", 0), ("20_29", 0), ("30_over", 0)]


def test_components_of_a_long_chain(spark):
    # A chain device0 - account0 - device1 - account1 - ... plus a separate pair.
    n = 40
    rows = [(f"m{i:02d}", f"u{i:02d}") for i in range(n)] + [(f"m{i + 1:02d}", f"u{i:02d}") for i in range(n - 1)]
    rows += [("z1", "solo")]
    df = spark.createDataFrame(rows, "mid string, uid string")
    got = {r["mid"]: (r["cluster"], r["devices"], r["accounts"]) for r in graph.device_account_clusters(df).collect()}
    assert got["m39"] == ("m00", n, n) and got["z1"] == ("z1", 1, 1) and len(got) == n + 1


def test_hourly_map_and_report_date(spark):
    from shoplytics.functions import report_date
    raw = logs(spark, [(1, startup("a", "1"), 3600), (2, startup("b", "2"), 3700), (3, startup("c", "3"), 7300)])
    dau = activity.first_startup(ingest.parse_startup_logs(raw))
    assert activity.dau_by_hour_map(dau, "2024-03-04").first()["hours"] == {"01": 2, "02": 1}
    assert report_date("2024-03-06") == "2024-03-06" and len(report_date()) == 10


def test_preview_sink_runs(spark, data_root):
    from shoplytics.streaming.preview import start_preview
    from shoplytics.streaming.sources import topic_source
    query = start_preview(topic_source(spark, f"{data_root}/sf0.001", file_filter="app_logs.parquet"), rows=3,
                          trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    from collections import Counter

    from shoplytics.plans import activity_jobs
    base = f"{data_root}/sf0.001"
    utc = Counter(map(tuple, activity_jobs.unseen_devices_job(spark, base).collect()))
    dense_utc = Counter(map(tuple, activity_jobs.dau_hourly_dense_job(spark, base).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert Counter(map(tuple, activity_jobs.unseen_devices_job(spark, base).collect())) == utc
        assert Counter(map(tuple, activity_jobs.dau_hourly_dense_job(spark, base).collect())) == dense_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_intended_rule_follows_login_then_coupon(spark):
    # Three accounts start the app on device d and take a coupon straight away;
    # a fourth account clicks an item in the same minutes.
    rows = [(1, startup("d", "a1"), 0), (2, event("d", "a1", "coupon"), 1),
            (3, startup("d", "a2"), 2), (4, event("d", "a2", "coupon"), 3),
            (5, startup("d", "a3"), 4), (6, event("d", "a3", "coupon"), 5),
            (7, event("d", "a4", "clickItem"), 4)]
    raw = logs(spark, rows)
    startups, events = ingest.parse_startup_logs(raw), ingest.parse_event_logs(raw)
    intended = alerts.coupon_alert_intended_rule(startups, events).collect()
    assert intended and all(r["uids"] == ["a1", "a2", "a3"] for r in intended)
    assert alerts.coupon_alert_rule(alerts.device_window_activity(events)).count() == 0
    # If a3 adds to the cart between its start and its coupon, only two accounts qualify.
    browsed = rows[:5] + [(8, event("d", "a3", "addCart"), 4), (6, event("d", "a3", "coupon"), 5)]
    raw = logs(spark, browsed)
    assert alerts.coupon_alert_intended_rule(ingest.parse_startup_logs(raw), ingest.parse_event_logs(raw)).count() == 0
    # A coupon with no earlier start of that account on the device does not count.
    no_login = [(2, event("d", "a1", "coupon"), 1), (4, event("d", "a2", "coupon"), 3),
                (6, event("d", "a3", "coupon"), 5), (9, startup("d", "a3"), 9)]
    raw = logs(spark, no_login)
    assert alerts.coupon_alert_intended_rule(ingest.parse_startup_logs(raw), ingest.parse_event_logs(raw)).count() == 0
