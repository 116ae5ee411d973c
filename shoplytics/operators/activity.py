"""Daily active devices (DAU): first startups and the dashboard's counts.

A device is active on a day from its first startup of that day.  ``first_startup``
builds the serving rows; the other operators are the dashboard's reads of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplytics.functions.clock import day_before, utc_date, utc_hour, utc_millis

# Columns of the DAU serving table, in order.
DAU_COLUMNS = ["mid", "uid", "app_id", "area", "os", "channel", "log_type", "version",
               "ts", "log_date", "log_hour"]

# Which startup of a day wins: the earliest ``ts``; ties go to the other columns
# in this order, NULL first, text by code point (Spark's struct ordering).
TIE_BREAK = ["ts", "uid", "app_id", "area", "os", "channel", "log_type", "version"]

# Display names of the headline metrics.
METRIC_NAMES = {"dau": "新增日活", "new_mid": "新增设备"}


def first_startup(startups: DataFrame, extra_keys: tuple = ()) -> DataFrame:
    """Each device's earliest whole startup row per UTC day.

    ``min`` over a struct ordered by the tie-break columns is an exact argmin
    that aggregates partially on the map side, so one hot device costs one row
    per map task, not a skewed shuffle.  Repeated rows do not change it.
    ``extra_keys`` splits the result further (for example per load batch).
    """
    best = F.min(F.struct(*TIE_BREAK, "log_hour")).alias("best")
    agg = startups.groupBy("log_date", "mid", *extra_keys).agg(best)
    return agg.select(*[
        F.col(f"best.{c}").alias(c) if c not in ("mid", "log_date") else F.col(c)
        for c in DAU_COLUMNS
    ], *extra_keys)


def unseen_devices(startups: DataFrame, cut: str) -> DataFrame:
    """Startups received at or after ``cut`` of devices not yet seen that day.

    For an incremental load: the (log_date, mid) pairs of rows before ``cut``
    (``yyyy-MM-dd HH:mm:ss``, UTC) are the devices already recorded; an
    anti-join removes them.
    """
    cut_ms = F.lit(utc_millis(cut))
    seen = startups.where(F.col("ts") < cut_ms).select("log_date", "mid").distinct()
    fresh = startups.where(F.col("ts") >= cut_ms)
    return fresh.join(seen, ["log_date", "mid"], "left_anti").select(*startups.columns)


def dau_table_scan(dau: DataFrame, date: str) -> DataFrame:
    """The DAU rows of one date (a partition filter on a date-partitioned table)."""
    return dau.where(F.col("log_date") == F.lit(date)).select(*DAU_COLUMNS)


def dau_total(dau: DataFrame, date: str) -> DataFrame:
    """One row: the number of active devices on ``date`` (0 when none)."""
    return dau.where(F.col("log_date") == F.lit(date)).agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(dau: DataFrame, date: str) -> DataFrame:
    """Active devices of ``date`` by the hour of their first startup."""
    return (dau.where(F.col("log_date") == F.lit(date))
            .groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau")))


def dau_today_vs_yesterday(dau: DataFrame, date: str) -> DataFrame:
    """Hourly first startups of ``date`` and the day before, in one scan."""
    prev = day_before(date)
    both = dau.where(F.col("log_date").isin(date, prev))
    return both.groupBy("log_hour").agg(
        F.count_if(F.col("log_date") == F.lit(date)).alias("today"),
        F.count_if(F.col("log_date") == F.lit(prev)).alias("yesterday"),
    )


def dau_hourly_dense(spark: SparkSession, dau: DataFrame, date: str) -> DataFrame:
    """All 24 hours of ``date`` and the day before, zeros for empty hours.

    The 24 zero rows are unioned in and summed, so no join is needed.
    """
    counts = dau_today_vs_yesterday(dau, date)
    hours = spark.range(24).select(
        F.lpad(F.col("id").cast("string"), 2, "0").alias("log_hour"),
        F.lit(0).cast("long").alias("today"), F.lit(0).cast("long").alias("yesterday"))
    return (counts.unionByName(hours).groupBy("log_hour")
            .agg(F.sum("today").alias("today"), F.sum("yesterday").alias("yesterday")))


def new_devices(startups: DataFrame) -> DataFrame:
    """Per date, the devices whose first startup ever falls on it."""
    first = startups.groupBy("mid").agg(F.min("log_date").alias("log_date"))
    return first.groupBy("log_date").agg(F.count(F.lit(1)).alias("new_devices"))


def realtime_totals(dau: DataFrame, startups: DataFrame, date: str,
                    metrics: tuple = ("dau", "new_mid")) -> DataFrame:
    """Headline figures of ``date`` as ``(id, name, value)`` with text values."""
    unknown = [m for m in metrics if m not in METRIC_NAMES]
    if unknown:
        raise ValueError(f"unknown metric id {unknown[0]!r}")
    parts = []
    for metric in metrics:
        if metric == "dau":
            value = dau_total(dau, date).select(F.col("dau").alias("n"))
        else:
            value = (new_devices(startups).where(F.col("log_date") == F.lit(date))
                     .agg(F.coalesce(F.sum("new_devices"), F.lit(0)).alias("n")))
        parts.append(value.select(F.lit(metric).alias("id"), F.lit(METRIC_NAMES[metric]).alias("name"),
                                  F.col("n").cast("string").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dau_breakdown(dau: DataFrame) -> DataFrame:
    """Active devices per day by area, system, channel and app version."""
    return (dau.groupBy("log_date", "area", "os", "channel", "version")
            .agg(F.count(F.lit(1)).alias("devices")))


def approx_dau_by_day(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day.

    The sketch is merged map-side, so the shuffle carries one sketch per day
    and map task; ``rsd`` 1% keeps estimates well inside 5%.
    """
    return startups.groupBy("log_date").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices"))


def device_retention(startups: DataFrame, days: int = 7) -> DataFrame:
    """How many of each day's new devices start the app again 1 to ``days`` days later.

    One row per (first_date, day) for every date that has new devices, up to the
    last day with logs: the new
    devices of ``first_date``, those active again ``day`` days later, and the
    rate.  Devices are keyed once per day before the join, so a busy device
    contributes one row per active day however many startups it has.
    """
    active = startups.select("mid", "log_date").distinct()
    firsts = active.groupBy("mid").agg(F.min("log_date").alias("first_date"))
    cohorts = firsts.groupBy("first_date").agg(F.count(F.lit(1)).alias("new_devices"))
    offset = F.datediff(F.col("log_date").cast("date"), F.col("first_date").cast("date"))
    returns = (active.join(firsts, "mid").withColumn("day", offset)
               .where((F.col("day") >= 1) & (F.col("day") <= days))
               .groupBy("first_date", "day").agg(F.count(F.lit(1)).alias("returning")))
    grid = cohorts.withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(days)))) \
        .where(F.date_add(F.col("first_date").cast("date"), F.col("day")) <= active.agg(F.max("log_date").cast("date")).scalar())
    out = grid.join(returns, ["first_date", "day"], "left")
    returning = F.coalesce(F.col("returning"), F.lit(0)).cast("long")
    return out.select("first_date", F.col("day").cast("int").alias("day"), "new_devices",
                      returning.alias("returning"),
                      (returning / F.col("new_devices")).alias("rate"))


def dau_by_hour_map(dau: DataFrame, date: str) -> DataFrame:
    """One row holding ``{hour: devices}`` for ``date`` (empty hours left out).

    The collected map has at most 24 entries, so gathering it is bounded.
    """
    pairs = dau_by_hour(dau, date).select(F.struct("log_hour", "dau").alias("p"))
    return pairs.agg(F.map_from_entries(F.collect_list("p")).alias("hours"))


VISIT_GAP_MS = 1_800_000


def device_visits(startups: DataFrame, events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Each device's visits, parted by more than ``gap_ms`` without a log.

    Logs of one gap-long slot always share a visit, so they are added up before
    slots are put in order: a busy device costs one row per slot, not per log.
    """
    logs = startups.select("mid", "ts", "uid", "log_type", F.lit(None).cast("string").alias("event_id")) \
        .unionByName(events.select("mid", "ts", "uid", "log_type", "event_id"))
    tests = {"startups": F.col("log_type") == "startup", "item_clicks": F.col("event_id") == "clickItem",
             "cart_adds": F.col("event_id") == "addCart", "coupons": F.col("event_id") == "coupon"}
    slots = logs.groupBy("mid", F.floor(F.col("ts") / F.lit(gap_ms)).alias("slot")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("logs"),
        F.collect_set("uid").alias("uids"), *[F.count_if(test).alias(name) for name, test in tests.items()])
    order = Window.partitionBy("mid").orderBy("slot")
    begins = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(order) > gap_ms, F.lit(True))
    numbered = slots.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(order))
    return numbered.groupBy("mid", "visit").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("logs").alias("logs"),
        F.size(F.array_distinct(F.flatten(F.collect_list("uids")))).cast("long").alias("accounts"),
        *[F.sum(name).alias(name) for name in tests]).drop("visit")


def hourly_activity(dau: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per UTC date and hour with either: devices first active in it, and alerts whose window ended in it."""
    counts = dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"), F.lit(0).cast("long").alias("alerts"))
    ended = alerts.groupBy(utc_date("ts").alias("log_date"), utc_hour("ts").alias("log_hour")) \
        .agg(F.lit(0).cast("long").alias("dau"), F.count(F.lit(1)).alias("alerts"))
    return counts.unionByName(ended).groupBy("log_date", "log_hour").agg(F.sum("dau").alias("dau"), F.sum("alerts").alias("alerts"))
