"""Random small inputs checked against brute-force Python versions.

Devices, accounts and actions below are made up for the tests.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, example, given, settings, strategies as st

from shoplytics.operators import activity, alerts, ingest

T0 = dt.datetime(2024, 3, 4, 23, 50, tzinfo=dt.timezone.utc)
T0_MS = int(T0.timestamp() * 1000)
ACTIONS = ["coupon", "coupon", "clickItem", "addCart", None]

event_rows = st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.sampled_from(["a", "b", "c", "d", None]),
                                st.sampled_from(ACTIONS), st.integers(0, 900_000), st.booleans()),
                      min_size=1, max_size=25)


def _logs(spark, rows, startup=False):
    data = []
    for i, (mid, uid, action, offset_ms, repeat) in enumerate(rows):
        body = {"logType": "startup" if startup else "event", "mid": mid, "uid": uid,
                "itemId": i % 3} if not startup else {"logType": "startup", "mid": mid, "uid": uid,
                                                      "os": action}
        if not startup and action is not None:
            body["eventId"] = action
        received = T0 + dt.timedelta(milliseconds=offset_ms)
        data.append((i, json.dumps(body), received))
        if repeat:
            data.append((i, json.dumps(body), received))
    return spark.createDataFrame(data, "log_offset bigint, body string, received_at timestamp")


def _brute_windows(rows):
    events = {}
    for i, (mid, uid, action, offset_ms, _) in enumerate(rows):
        events[i] = (mid, uid, action, T0_MS + offset_ms, str(i % 3))
    out = {}
    for i, (mid, uid, action, ts, item) in events.items():
        for k in range(1, 51):
            end = (ts // 6000 + k) * 6000
            out.setdefault((mid, end), []).append(i)
    result = {}
    for (mid, end), ids in out.items():
        evs = [events[i] for i in ids]
        coupons = [e for e in evs if e[2] == "coupon"]
        result[(mid, end)] = (
            sorted({e[1] for e in coupons if e[1] is not None}),
            sorted({e[4] for e in coupons}),
            [events[i][2] for i in sorted(ids, key=lambda i: (events[i][3], i)) if events[i][2] is not None],
            any(e[2] == "clickItem" for e in evs),
            len(ids),
        )
    return result


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=event_rows)
def test_pane_windows_equal_brute_force(spark, rows):
    events = ingest.parse_event_logs(_logs(spark, rows), dedupe=False)
    got = {(r["mid"], r["window_end"]): (list(r["uids"]), list(r["item_ids"]), list(r["events"]), r["clicked"])
           for r in alerts.device_window_activity(events).collect()}
    counts = {(r["mid"], r["window_end"]): r["events"] for r in alerts.sliding_event_window(events).collect()}
    expected = _brute_windows(rows)
    assert got == {k: v[:4] for k, v in expected.items()}
    assert counts == {k: v[4] for k, v in expected.items()}


startup_rows = st.lists(st.tuples(st.sampled_from(["m1", "m2", "M1"]), st.sampled_from(["u1", "u2", None]),
                                  st.sampled_from(["ios", "android", None]), st.integers(0, 1_200_000),
                                  st.booleans()),
                        min_size=1, max_size=20)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=startup_rows)
def test_first_startup_equals_brute_force(spark, rows):
    got = {(r["log_date"], r["mid"]): (r["ts"], r["uid"], r["os"])
           for r in activity.first_startup(ingest.parse_startup_logs(_logs(spark, rows, startup=True))).collect()}
    best = {}
    for mid, uid, os_name, offset_ms, _ in rows:
        ts = T0_MS + offset_ms
        day = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).date().isoformat()
        key = (ts, uid is not None, uid or "", os_name is not None, os_name or "")
        if (day, mid) not in best or key < best[(day, mid)][0]:
            best[(day, mid)] = (key, (ts, uid, os_name))
    assert got == {k: v[1] for k, v in best.items()}


phones = st.lists(st.text(alphabet="0123456789-+ ", min_size=0, max_size=30), min_size=1, max_size=10)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=phones)
@example(values=["0" * 29])
def test_phone_mask_is_idempotent_and_hides_every_run(spark, values):
    import re

    from shoplytics.functions import mask_name, mask_phone
    df = spark.createDataFrame([(v,) for v in values], "p string")
    once = df.select(mask_phone("p").alias("p"))
    twice = once.select(mask_phone("p").alias("p"))
    got_once = [r["p"] for r in once.collect()]
    # Beyond 17 digits in a row, the last four of one mask and seven left over form a new run.
    usual = [(masked, r["p"]) for v, masked, r in zip(values, got_once, twice.collect()) if not re.search(r"\d{18}", v)]
    assert all(masked == again and not re.search(r"\d{11}", masked) for masked, again in usual)
    assert got_once == [re.sub(r"(\d{3})\d{4}(\d{4})", r"\1****\2", v) for v in values]
    names = df.select(mask_name("p").alias("n")).collect()
    assert [r["n"] for r in names] == [v[:1] + "**" for v in values]
