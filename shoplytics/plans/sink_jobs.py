"""Table-writing jobs: DAU backfill and scan, and the idempotent sinks.

Tables go to a fresh folder under the session's shared checkpoint folder.  The
incremental jobs load their input in consecutive six-hour batches, then load
one batch a second time, as a restart would, and read the table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplytics.operators import activity, alerts, cdc, ingest, sales
from shoplytics.plans.params import AGE_AS_OF, BATCH_HOURS, REPORT_DATE
from shoplytics.session import run_dir
from shoplytics.sinks.store import BATCH, AppendTable, DauTable, KeyedTable, read_batches, write_batches
from shoplytics.sources.tables import app_logs, change_log, user_dimension_scan
from shoplytics.streaming.alerts import ALERT_SCHEMA, alert_store
from shoplytics.streaming.cdc import SALE_SCHEMA

DAU_TABLE_SCHEMA = ("mid string, uid string, app_id string, area string, os string, channel string, "
                    "log_type string, version string, ts bigint, log_hour string, log_date string")


def batch_of(ms_col, hours: int = BATCH_HOURS):
    """Number of the consecutive ``hours``-long load batch holding epoch ms."""
    width = hours * 3_600_000
    return ((ms_col - F.pmod(ms_col, F.lit(width))) / F.lit(width)).cast("long")


def _third_batch(df: DataFrame) -> int:
    first = df.agg(F.min(BATCH)).first()[0]
    return (first or 0) + 2


def _stage(spark: SparkSession, rows: DataFrame, path: str, schema: str) -> DataFrame:
    """Write the load batches once, partitioned by batch id, and read them back.

    The incremental load and the replayed batch then read this table (one
    partition for the replay) instead of recomputing their input.
    """
    write_batches(rows, path)
    return read_batches(spark, path, schema)


def write_dau_dates(dau: DataFrame, path: str) -> None:
    """Write DAU rows partitioned by ``log_date``, each present date replaced whole."""
    (dau.select(*activity.DAU_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(path))


def read_dau_dates(spark: SparkSession, path: str, date: str | None = None) -> DataFrame:
    rows = spark.read.schema(DAU_TABLE_SCHEMA).parquet(path)
    if date is not None:
        rows = rows.where(F.col("log_date") == F.lit(date))
    return rows.select(*activity.DAU_COLUMNS)


def dau_backfill(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Rebuild the DAU table under ``root`` from the whole log; bad bodies go to
    ``root/rejects``.  Rerunning replaces the same date folders."""
    logs = app_logs(spark, base)
    write_dau_dates(activity.first_startup(ingest.parse_startup_logs(logs, dedupe=False)), f"{root}/dau")
    ingest.log_rejects(logs).write.mode("overwrite").parquet(f"{root}/rejects")
    return read_dau_dates(spark, f"{root}/dau")


def dau_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    return dau_backfill(spark, base, run_dir(spark, "dau_backfill"))


def dau_table_scan_job(spark: SparkSession, base: str, date: str = REPORT_DATE) -> DataFrame:
    """Backfill the table, then read one date: only that date's folder is scanned."""
    root = run_dir(spark, "dau_table_scan")
    dau_backfill(spark, base, root)
    return read_dau_dates(spark, f"{root}/dau", date)


def dau_table_sink_job(spark: SparkSession, base: str) -> DataFrame:
    """Upsert startups batch by batch into the DAU table, replay one batch, read back."""
    startups = ingest.parse_startup_logs(app_logs(spark, base), dedupe=False)
    deltas = activity.first_startup(startups.withColumn(BATCH, batch_of(F.col("ts"))), (BATCH,))
    root = run_dir(spark, "dau_table_sink")
    staged = _stage(spark, deltas, f"{root}/staged", DAU_TABLE_SCHEMA)
    table = DauTable(f"{root}/dau")
    table.upsert_batches(staged)
    replay = _third_batch(staged)
    table.upsert(staged.where(F.col(BATCH) == F.lit(replay)).drop(BATCH), replay)
    return table.read(spark)


def keyed_upsert_sink_job(spark: SparkSession, base: str) -> DataFrame:
    """Write alert documents in six-hour batches of window end, replay one, read back."""
    events = ingest.parse_event_logs(app_logs(spark, base), dedupe=False)
    rule = alerts.with_alert_id(alerts.coupon_alerts(events))
    docs = rule.select("alert_id", "mid", "uids", "item_ids", "events",
                       F.col("window_end").alias("ts"), batch_of(F.col("window_end")).alias(BATCH))
    root = run_dir(spark, "keyed_upsert_sink")
    staged = _stage(spark, docs, f"{root}/staged", ALERT_SCHEMA)
    store = alert_store(f"{root}/alerts")
    store.upsert_batches(staged)
    replay = _third_batch(staged)
    store.upsert(staged.where(F.col(BATCH) == F.lit(replay)).drop(BATCH), replay)
    return store.read(spark)


def append_sink_job(spark: SparkSession, base: str, as_of: str = AGE_AS_OF) -> DataFrame:
    """Append sale lines in six-hour batches of line arrival, replay one, read back.

    The batches are staged once; the replay reads its batch from the staging
    table, as a restart re-reads its source.
    """
    entries = change_log(spark, base)
    joined = sales.order_line_interval_join(cdc.parse_orders(entries), cdc.parse_order_details(entries),
                                            keep_arrival=True)
    enriched = sales.enrich_with_user(joined, user_dimension_scan(spark, base), as_of, extra=("arrival_ts",))
    rows = enriched.withColumn(BATCH, batch_of(F.unix_millis("arrival_ts"))).drop("arrival_ts")
    root = run_dir(spark, "append_sink")
    staged = _stage(spark, rows, f"{root}/staged", SALE_SCHEMA)
    table = AppendTable(f"{root}/sales", SALE_SCHEMA)
    write_batches(staged, table.path)
    replay = _third_batch(staged)
    table.append(staged.where(F.col(BATCH) == F.lit(replay)).drop(BATCH), replay)
    return table.read(spark)




ORDER_CHANGE_SCHEMA = ("id string, event_type string, executed_at timestamp, entry_id bigint, pos int, "
                       "image map<string,string>")


def _order_changes(spark: SparkSession, base: str, root: str) -> DataFrame:
    changes = cdc.order_changes(change_log(spark, base)).select(
        "id", "event_type", "executed_at", "entry_id", "pos", "image")
    return _stage(spark, changes.withColumn(BATCH, batch_of(F.unix_millis("executed_at"))), f"{root}/changes", ORDER_CHANGE_SCHEMA)


def order_current_state_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge order changes in batches into a table keyed by order, replay one, read the orders that exist.

    A deleted order stays in the table as its delete, so an older batch that is
    written again cannot bring it back.
    """
    root = run_dir(spark, "order_current_state")
    staged = _order_changes(spark, base, root)
    table = KeyedTable(f"{root}/orders", ORDER_CHANGE_SCHEMA, "id", ("executed_at", "entry_id", "pos"))
    table.upsert_batches(staged)
    replay = _third_batch(staged)
    table.upsert(staged.where(F.col(BATCH) == F.lit(replay)).drop(BATCH), replay)
    return cdc.order_current_state(table.read(spark))


def order_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Write every version of each order to a history table; a second run of the write replaces the first."""
    root = run_dir(spark, "order_history")
    history = cdc.order_history(_order_changes(spark, base, root).drop(BATCH))
    for _ in range(2):
        history.write.mode("overwrite").parquet(f"{root}/history")
    return spark.read.parquet(f"{root}/history")
