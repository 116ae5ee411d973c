"""The coupon-abuse job: alerts per device and minute, corrected when events come late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.alert_ids import MINUTE_MS
from shoplytics.functions.clock import HOUR_MS
from shoplytics.operators.alerts import MIN_ACCOUNTS, WINDOW_MS, coupon_alerts, with_alert_id
from shoplytics.operators.ingest import messages_as_logs, parse_event_logs
from shoplytics.sinks.store import BATCH, AppendTable, KeyedTable, read_batches

ALERT_SCHEMA = ("alert_id string, mid string, uids array<string>, item_ids array<string>, "
                "events array<string>, ts bigint")
ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]
EVENT_SCHEMA = "mid string, ts bigint, log_offset bigint, event_id string, uid string, item_id string, hour bigint"


def alert_store(path: str) -> KeyedTable:
    """Alert documents keyed by alert id; the latest window of a minute wins."""
    return KeyedTable(path, ALERT_SCHEMA, key="alert_id", order=("ts",))


def alert_index(path: str) -> KeyedTable:
    """The alerts that hold, by hour; one that a late event has refuted is marked as deleted."""
    return KeyedTable(path, f"{ALERT_SCHEMA}, deleted boolean, hour bigint", key="alert_id", partition_by="hour", deletes=True)


def event_table(path: str) -> AppendTable:
    """Events by the hour in which they happened, the memory of the alert job."""
    return AppendTable(path, EVENT_SCHEMA, partition_by=("hour",))


def hour_of(ms: Column) -> Column:
    return F.floor(ms / F.lit(HOUR_MS)).cast("long")


def touched_alerts(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """The ``alerts`` of devices and clock minutes whose windows reach into the minute of one of the ``events``."""
    minute, reach = lambda ms: F.floor(F.col(ms) / F.lit(MINUTE_MS)), WINDOW_MS // MINUTE_MS
    hours = F.array_distinct(F.array(*[hour_of((minute("ts") + F.lit(n)) * F.lit(MINUTE_MS)) for n in (0, reach)]))
    near = events.select(F.col("mid").alias("near_mid"), minute("ts").alias("near"), F.explode(hours).alias("near_hour")).distinct()
    return alerts.join(near, (F.col("mid") == F.col("near_mid")) & (hour_of(F.col("ts")) == F.col("near_hour"))
                       & (minute("ts") - F.col("near")).between(0, reach), "left_semi")


def start_coupon_alerts(messages: DataFrame, events: AppendTable, index: KeyedTable, checkpoint: str, *,
                        route_on: str = "text", min_accounts: int = MIN_ACCOUNTS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the alert index equal to the alerts of all events so far, in whatever order they come.

    Each batch stores its events and looks again at the device-minutes whose windows
    they fall into, from the stored events around them.  An alert found there
    replaces the indexed one; an indexed alert that no longer holds, because someone
    did click, is withdrawn.  A batch opens only the hours next to its events, and
    the driver learns only which hours those are.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = parse_event_logs(messages_as_logs(batch), route_on, dedupe=False)
        events.append(rows.select("mid", "ts", "log_offset", "event_id", "uid", "item_id", hour_of(F.col("ts")).alias("hour")), batch_id)
        stored = read_batches(spark, events.path, events.schema)
        new = stored.where(F.col(BATCH) == F.lit(batch_id))
        around = F.lit(WINDOW_MS + MINUTE_MS)   # a touched minute's windows reach that far from the event
        near = new.select(F.explode(F.array(hour_of(F.col("ts") - around), "hour", hour_of(F.col("ts") + around))).alias("hour"))
        hours = [row["hour"] for row in near.distinct().collect()]
        if not hours:
            return
        known = stored.where(F.col("hour").isin(hours) & (F.col(BATCH) <= F.lit(batch_id))) \
            .join(new.select("mid").distinct(), "mid", "left_semi")
        alerts = with_alert_id(coupon_alerts(known, min_accounts=min_accounts, throttled=True)).withColumnRenamed("window_end", "ts")
        found = touched_alerts(alerts, new).select(*ALERT_COLUMNS).persist()
        refuted = touched_alerts(index.read(spark, hours, before=batch_id).select(*ALERT_COLUMNS), new) \
            .join(found.select("alert_id"), "alert_id", "left_anti").select(*ALERT_COLUMNS)
        changes = found.withColumn("deleted", F.lit(False)).unionByName(refuted.withColumn("deleted", F.lit(True)))
        index.upsert(changes.withColumn("hour", hour_of(F.col("ts"))), batch_id)
        found.unpersist()

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "3 seconds"})).start())
