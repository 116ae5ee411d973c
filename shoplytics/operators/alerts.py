"""Coupon-abuse alerts over sliding event-time windows.

A window ending at ``e`` (epoch ms, a multiple of the slide) covers ``ts`` in
``[e - length, e)``.  Instead of copying every event into all 50 windows, events
are first aggregated into slide-sized panes per device; successive windows that
hold the same panes are then worked out together.  The pane step also drops
repeated deliveries of one log offset, since copies are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplytics.functions.alert_ids import MINUTE_MS, alert_id
from shoplytics.functions.clock import HOUR_MS

WINDOW_MS = 300_000
SLIDE_MS = 6_000
COUPON = "coupon"
CLICK = "clickItem"
MIN_ACCOUNTS = 3


def _pane(ts_col: str, slide_ms: int):
    ts = F.col(ts_col)
    return ((ts - F.pmod(ts, F.lit(slide_ms))) / F.lit(slide_ms)).cast("long")


def _by_hour(events: DataFrame, window_ms: int, slide_ms: int) -> DataFrame:
    """Events with their pane, dealt out by device and by the ``hour`` in which a window ends.

    An event whose windows end in two hours goes to both.  All later steps group
    by device and hour too, so the events are shuffled once, and a device that is
    busy all day is spread over its hours.
    """
    if window_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    hour = lambda pane: F.floor(pane * F.lit(slide_ms) / F.lit(HOUR_MS))
    hours = F.sequence(hour(F.col("pane") + 1), hour(F.col("pane") + F.lit(window_ms // slide_ms)))
    return events.withColumn("pane", _pane("ts", slide_ms)).withColumn("hour", F.explode(hours)).repartition("mid", "hour")


def _window_spans(panes: DataFrame, window_ms: int, slide_ms: int) -> DataFrame:
    """Runs of successive windows, numbers ``first`` to ``last``, that hold the same ``panes`` of a device.

    A window belongs to the last pane that it holds, and changes there only when
    its oldest pane drops out.  So there are at most about two runs a pane, however many
    windows overlap, and what a window holds is worked out once a run.
    """
    n, pane, hour = window_ms // slide_ms, F.col("pane"), F.col("hour")
    device = Window.partitionBy("mid", "hour").orderBy("pane")
    values = [c for c in panes.columns if c not in ("mid", "hour")]
    held = panes.select(
        "mid", "hour", F.collect_list(F.struct(*values)).over(device.rangeBetween(1 - n, 0)).alias("held"),
        F.greatest(pane + 1, F.ceil(hour * HOUR_MS / slide_ms)).alias("from"),
        F.least(pane + n, F.lead("pane").over(device), F.ceil((hour + 1) * HOUR_MS / slide_ms) - 1).alias("to"))
    run = lambda p, i: F.struct(F.greatest(F.col("from"), F.get("held", i - 1)["pane"] + n + 1).alias("first"),
                                F.least(F.col("to"), p["pane"] + n).alias("last"), i.alias("at"))
    runs = F.filter(F.transform("held", run), lambda r: r["first"] <= r["last"])
    return held.select("mid", "hour", "held", F.explode(runs).alias("run")) \
        .select("mid", "hour", "run.first", "run.last", F.slice("held", F.col("run.at") + 1, F.size("held")).alias("panes"))


def _window_ends(slide_ms: int) -> Column:
    return F.explode(F.sequence(F.col("first") * slide_ms, F.col("last") * slide_ms, F.lit(slide_ms).cast("long")))


def _gathered(name: str) -> Column:
    """All panes' arrays ``name``, one after the other."""
    return F.flatten(F.transform("panes", lambda p: p[name]))


def _distinct(name: str) -> Column:
    return F.array_sort(F.array_distinct(_gathered(name)))


def _clicked() -> Column:
    return F.exists("panes", lambda p: p["p_clicked"])


def sliding_event_window(events: DataFrame, window_ms: int = WINDOW_MS,
                         slide_ms: int = SLIDE_MS) -> DataFrame:
    """Events per device in every window that holds at least one."""
    panes = (_by_hour(events.select("mid", "ts", "log_offset"), window_ms, slide_ms).groupBy("mid", "hour", "pane")
             .agg(F.size(F.collect_set("log_offset")).cast("long").alias("n")))
    total = F.aggregate("panes", F.lit(0).cast("long"), lambda n, p: n + p["n"])
    return _window_spans(panes, window_ms, slide_ms).select("mid", "first", "last", total.alias("events")) \
        .select("mid", _window_ends(slide_ms).alias("window_end"), "events")


def event_panes(events: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per device, hour and slide-long pane: coupon accounts and items, the actions
    in order of (ts, log_offset) and whether an item was clicked.

    ``collect_set`` over whole event structs also drops repeated deliveries of
    an offset, which are identical.
    """
    row = F.struct("ts", "log_offset", "event_id", "uid", "item_id")
    panes = (_by_hour(events.select("mid", "ts", "log_offset", "event_id", "uid", "item_id"), window_ms, slide_ms)
             .groupBy("mid", "hour", "pane").agg(F.array_sort(F.collect_set(row)).alias("evs")))
    coupons = F.filter("evs", lambda e: (e["event_id"] == F.lit(COUPON)))
    present = lambda rows, name: F.filter(F.transform(rows, lambda e: e[name]), lambda x: x.isNotNull())
    return panes.select(
        "mid", "hour", "pane",
        F.array_distinct(present(coupons, "uid")).alias("p_uids"),
        F.array_distinct(present(coupons, "item_id")).alias("p_items"),
        present("evs", "event_id").alias("p_events"),
        F.exists("evs", lambda e: F.coalesce(e["event_id"] == F.lit(CLICK), F.lit(False))).alias("p_clicked"),
    )


def device_window_activity(events: DataFrame, window_ms: int = WINDOW_MS,
                           slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per device and window: coupon accounts and items, all actions, clicked.

    ``uids``/``item_ids`` are the sorted distinct accounts and items of coupon
    events; ``events`` every action name ordered by (ts, log_offset), repeats
    kept; ``clicked`` whether any event is a ``clickItem``.
    """
    return _window_spans(event_panes(events, window_ms, slide_ms), window_ms, slide_ms) \
        .select("mid", "first", "last", _distinct("p_uids").alias("uids"), _distinct("p_items").alias("item_ids"),
                _gathered("p_events").alias("events"), _clicked().alias("clicked")) \
        .select("mid", _window_ends(slide_ms).alias("window_end"), "uids", "item_ids", "events", "clicked")


def _alerting(panes: DataFrame, window_ms: int, slide_ms: int, min_accounts: int) -> DataFrame:
    """The runs of windows that alert, with their accounts."""
    return _window_spans(panes, window_ms, slide_ms).withColumn("uids", _distinct("p_uids")) \
        .where((F.size("uids") >= F.lit(min_accounts)) & ~_clicked())


def _latest_of_minute(runs: DataFrame, slide_ms: int) -> DataFrame:
    """Of each device's windows in one clock minute, the latest, as a run of its own."""
    minute = lambda number: F.floor(number * F.lit(slide_ms) / F.lit(MINUTE_MS))
    latest = F.filter(F.sequence("first", "last"), lambda e: (e == F.col("last")) | (minute(e) < minute(e + 1)))
    order = Window.partitionBy("mid", "hour", minute(F.col("last"))).orderBy(F.desc("last"))
    return runs.withColumn("last", F.explode(latest)).withColumn("first", F.col("last")) \
        .withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def coupon_alerts(events: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                  min_accounts: int = MIN_ACCOUNTS, throttled: bool = False) -> DataFrame:
    """``coupon_alert_rule`` over ``device_window_activity``, without the lists of windows that cannot alert.

    With ``throttled``, only the latest window of each device and clock minute is kept.
    """
    runs = _alerting(event_panes(events, window_ms, slide_ms), window_ms, slide_ms, min_accounts)
    if throttled:
        runs = _latest_of_minute(runs, slide_ms)
    return runs.select("mid", "first", "last", "uids", _distinct("p_items").alias("item_ids"), _gathered("p_events").alias("events")) \
        .select("mid", _window_ends(slide_ms).alias("window_end"), "uids", "item_ids", "events")


def throttled_accounts(events: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                       min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Device, accounts and end (``ts``) of each throttled alert, without event lists."""
    panes = (_by_hour(events.select("mid", "ts", "event_id", "uid"), window_ms, slide_ms).groupBy("mid", "hour", "pane")
             .agg(F.collect_set(F.when(F.col("event_id") == F.lit(COUPON), F.col("uid"))).alias("p_uids"),
                  F.coalesce(F.bool_or(F.col("event_id") == F.lit(CLICK)), F.lit(False)).alias("p_clicked")))
    return _latest_of_minute(_alerting(panes, window_ms, slide_ms, min_accounts), slide_ms) \
        .select("mid", "uids", _window_ends(slide_ms).alias("ts"))


def coupon_alert_rule(activity: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Device-windows where at least ``min_accounts`` accounts took coupons and
    nothing was clicked.  A click by any account anywhere in the window vetoes."""
    return (activity.where((F.size("uids") >= F.lit(min_accounts)) & ~F.col("clicked"))
            .select("mid", "window_end", "uids", "item_ids", "events"))


def with_alert_id(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("alert_id", alert_id("mid", "window_end"))


def alert_throttle(alerts: DataFrame) -> DataFrame:
    """At most one alert per device per clock minute: the latest window of it."""
    latest = F.max(F.struct("window_end", "mid", "uids", "item_ids", "events")).alias("a")
    return (with_alert_id(alerts).groupBy("alert_id").agg(latest)
            .select("alert_id", "a.mid", "a.uids", "a.item_ids", "a.events",
                    F.col("a.window_end").alias("ts")))


def alert_documents(throttled: DataFrame) -> DataFrame:
    """Each alert as the JSON document stored in the alert index."""
    doc = F.to_json(F.struct("mid", "uids", F.col("item_ids").alias("itemIds"), "events", "ts"))
    return throttled.select("alert_id", doc.alias("doc"))


def alerted_accounts(throttled: DataFrame) -> DataFrame:
    """Accounts named in alerts: how many alerts, on how many devices, first seen."""
    listed = throttled.select(F.explode("uids").alias("uid"), "mid", "ts")
    return listed.groupBy("uid").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("mid").alias("devices"),
        F.min("ts").alias("first_ts"),
    )


def top_coupon_items(events: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` products taken as coupons by the most distinct accounts.

    Ranked with a window limited to ``k`` rows per day (Spark plans a
    group limit before the sort), ties broken by item id.
    """
    coupons = events.where((F.col("event_id") == F.lit(COUPON)) & F.col("item_id").isNotNull()
                           & F.col("uid").isNotNull())
    counts = coupons.groupBy("log_date", "item_id").agg(F.count_distinct("uid").alias("accounts"))
    order = Window.partitionBy("log_date").orderBy(F.desc("accounts"), F.asc("item_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(k))
    return ranked.select("log_date", F.col("rank").cast("int").alias("rank"), "item_id", "accounts")


def approx_device_accounts(events: DataFrame) -> DataFrame:
    """Distinct coupon accounts per day and device.

    Counted exactly: most devices have a handful, for which a sketch is both
    larger than the accounts and less accurate.
    """
    coupons = events.where((F.col("event_id") == F.lit(COUPON)) & F.col("uid").isNotNull())
    return coupons.groupBy("log_date", "mid").agg(
        F.count_distinct("uid").cast("double").alias("accounts"))


LOGIN_MILLIS = 5 * 60 * 1000   # how long before its coupon a login still counts


def direct_coupons(startups: DataFrame, events: DataFrame) -> DataFrame:
    """Coupon events taken straight after login, with no browsing in between.

    Per device and account, in (ts, log_offset) order: a coupon is direct when
    the account has started the app on that device at most five minutes before
    it, whatever topic that startup was routed to, and no other action of that account on that device came between that start and the
    coupon.  Window functions stream through each (device, account) history.
    """
    logins = startups.where(F.col("uid").isNotNull()).select(
        "mid", "uid", "ts", "log_offset", F.lit("startup").alias("kind"),
        F.lit(None).cast("string").alias("item_id"))
    actions = events.where(F.col("uid").isNotNull()).select(
        "mid", "uid", "ts", "log_offset",
        F.when(F.col("log_type") == F.lit("startup"), F.lit("startup")).otherwise(F.coalesce("event_id", F.lit(""))).alias("kind"),
        "item_id")
    history = logins.unionByName(actions)
    pos = F.struct("ts", "log_offset")
    upto = (Window.partitionBy("mid", "uid").orderBy("ts", "log_offset")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = history.select(
        "*",
        F.max(F.when(F.col("kind") == F.lit("startup"), pos)).over(upto).alias("last_login"),
        F.max(F.when(~F.col("kind").isin("startup", COUPON), pos)).over(upto).alias("last_browse"))
    direct = (F.col("kind") == F.lit(COUPON)) & (F.col("ts") - F.col("last_login.ts") <= LOGIN_MILLIS) & (
        F.col("last_browse").isNull() | (F.col("last_browse") < F.col("last_login")))
    return marked.where(direct).select("mid", "uid", "ts", "log_offset",
                                       F.col("kind").alias("event_id"), "item_id")


def coupon_alert_intended_rule(startups: DataFrame, events: DataFrame,
                               min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Device-windows where at least ``min_accounts`` accounts took coupons
    straight after logging in on that device, without browsing first.

    This is the rule the alert job's requirement states (login, then coupon,
    no browsing), as opposed to the window-wide click veto of
    ``coupon_alert_rule``.
    """
    activity = device_window_activity(direct_coupons(startups, events))
    return (activity.where(F.size("uids") >= F.lit(min_accounts))
            .select("mid", "window_end", "uids", "item_ids"))
