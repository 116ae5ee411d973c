"""Coupon-abuse jobs over the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import alerts, graph, ingest
from shoplytics.session import checkpoint_root
from shoplytics.sources.tables import app_logs


def event_rows(spark: SparkSession, base: str, dedupe: bool = False) -> DataFrame:
    """Event rows; by default repeated offsets are left for the pane step (or a
    distinct count) to absorb, which saves a shuffle of the whole log."""
    return ingest.parse_event_logs(app_logs(spark, base), dedupe=dedupe)


def sliding_event_window_job(spark: SparkSession, base: str) -> DataFrame:
    return alerts.sliding_event_window(event_rows(spark, base))


def device_window_activity_job(spark: SparkSession, base: str) -> DataFrame:
    return alerts.device_window_activity(event_rows(spark, base))


def coupon_alert_rule_job(spark: SparkSession, base: str) -> DataFrame:
    return alerts.coupon_alerts(event_rows(spark, base))


def alert_throttle_job(spark: SparkSession, base: str) -> DataFrame:
    return alerts.alert_throttle(alerts.coupon_alerts(event_rows(spark, base), throttled=True))


def alert_documents_job(spark: SparkSession, base: str) -> DataFrame:
    return alerts.alert_documents(alert_throttle_job(spark, base))


def alerted_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return alerts.alerted_accounts(alerts.throttled_accounts(event_rows(spark, base)))


def top_coupon_items_job(spark: SparkSession, base: str) -> DataFrame:
    return alerts.top_coupon_items(event_rows(spark, base))


def approx_device_accounts_job(spark: SparkSession, base: str) -> DataFrame:
    return alerts.approx_device_accounts(event_rows(spark, base))


def device_account_clusters_job(spark: SparkSession, base: str) -> DataFrame:
    checkpoint_root(spark)
    logs = app_logs(spark, base)
    startups = ingest.parse_startup_logs(logs, dedupe=False).select("mid", "uid")
    events = ingest.parse_event_logs(logs, dedupe=False).select("mid", "uid")
    return graph.device_account_clusters(startups.unionByName(events))


def coupon_alert_intended_rule_job(spark: SparkSession, base: str) -> DataFrame:
    logs = app_logs(spark, base)
    return alerts.coupon_alert_intended_rule(ingest.parse_startup_logs(logs, dedupe=False),
                                             ingest.parse_event_logs(logs, dedupe=False))
