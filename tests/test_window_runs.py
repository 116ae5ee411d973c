"""Sliding windows are worked out from one shuffle of the events, also across the hours that part a device's events."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplytics.functions.clock import HOUR_MS
from shoplytics.operators import alerts

OPERATORS = [alerts.sliding_event_window, alerts.device_window_activity, alerts.coupon_alerts]
# Two devices around a full hour: (mid, ts, log_offset, event_id, uid, item_id), made up for the test.
EVENTS = [(mid, 480_000 * HOUR_MS + second * 1000, 100 * n + k, event, f"u{k % 4}", f"i{k % 3}")
          for n, mid in enumerate(("a", "b"))
          for k, (second, event) in enumerate([(-700, "coupon"), (-301, "coupon"), (-300, "coupon"), (-294, "coupon"), (-6, "coupon"), (-1, "cart"),
                                               (0, "coupon"), (2, "coupon"), (5, "coupon"), (290, "clickItem" if n else "coupon"), (3590, "coupon")])]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS + EVENTS[:5], "mid string, ts bigint, log_offset bigint, event_id string, uid string, item_id string")


@pytest.fixture(scope="module")
def windows():
    """Every window with the events that it holds, by copying each event into all its windows."""
    held = {}
    for event in EVENTS:
        first = event[1] // alerts.SLIDE_MS + 1
        for number in range(first, first + alerts.WINDOW_MS // alerts.SLIDE_MS):
            held.setdefault((event[0], number * alerts.SLIDE_MS), []).append(event)
    return held


def test_event_counts_across_an_hour(events, windows):
    rows = alerts.sliding_event_window(events).collect()
    assert Counter(map(tuple, rows)) == Counter((*key, len(held)) for key, held in windows.items())


def test_throttled_alerts_across_an_hour(events, windows):
    latest = {}
    for (mid, end), held in windows.items():
        uids = sorted({e[4] for e in held if e[3] == "coupon"})
        if len(uids) >= 3 and all(e[3] != "clickItem" for e in held):
            latest[mid, end // 60_000] = max(latest.get((mid, end // 60_000), (0,)), (end, uids, [e[3] for e in sorted(held, key=lambda e: e[1:3])]))
    rows = alerts.coupon_alerts(events, throttled=True).collect()
    assert latest and sorted((r.mid, r.window_end, r.uids, r.events) for r in rows) == sorted((mid, *found) for (mid, _), found in latest.items())
    accounts = alerts.throttled_accounts(events).collect()
    assert sorted((r.mid, r.ts, r.uids) for r in accounts) == sorted((mid, *found[:2]) for (mid, _), found in latest.items())


@pytest.mark.parametrize("operator", OPERATORS, ids=[o.__name__ for o in OPERATORS])
def test_events_are_shuffled_once(events, operator):
    plan = operator(events.where(F.col("mid").isNotNull()))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
