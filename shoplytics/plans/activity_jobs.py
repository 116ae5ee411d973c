"""Daily-active-device jobs over the raw app logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplytics.functions.clock import day_before, utc_millis
from shoplytics.operators import activity, ingest
from shoplytics.plans.params import INCREMENTAL_CUT, REPORT_DATE
from shoplytics.sources.tables import app_logs


DAY_SECONDS = 86_400


def startup_rows(spark: SparkSession, base: str, dedupe: bool = True, *,
                 since: str | None = None, until: str | None = None) -> DataFrame:
    """Startups received on the dates ``since`` to ``until``; the scan skips the rest of the history."""
    logs = app_logs(spark, base)
    if since:
        logs = logs.where(F.col("received_at") >= F.timestamp_seconds(F.lit(utc_millis(f"{since} 00:00:00") // 1000)))
    if until:
        logs = logs.where(F.col("received_at") < F.timestamp_seconds(F.lit(utc_millis(f"{until} 00:00:00") // 1000 + DAY_SECONDS)))
    return ingest.parse_startup_logs(logs, dedupe=dedupe)


def dau_rows(spark: SparkSession, base: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """first_startup over the whole log; repeated offsets cannot change a minimum,
    so the offset shuffle is skipped."""
    return activity.first_startup(startup_rows(spark, base, dedupe=False, since=since, until=until))


def first_startup_job(spark: SparkSession, base: str) -> DataFrame:
    return dau_rows(spark, base)


def unseen_devices_job(spark: SparkSession, base: str, cut: str = INCREMENTAL_CUT) -> DataFrame:
    return activity.unseen_devices(startup_rows(spark, base, since=cut[:10]), cut)


def dau_total_job(spark: SparkSession, base: str, date: str = REPORT_DATE) -> DataFrame:
    return activity.dau_total(dau_rows(spark, base, date, date), date)


def dau_by_hour_job(spark: SparkSession, base: str, date: str = REPORT_DATE) -> DataFrame:
    return activity.dau_by_hour(dau_rows(spark, base, date, date), date)


def dau_today_vs_yesterday_job(spark: SparkSession, base: str, date: str = REPORT_DATE) -> DataFrame:
    return activity.dau_today_vs_yesterday(dau_rows(spark, base, day_before(date), date), date)


def dau_hourly_dense_job(spark: SparkSession, base: str, date: str = REPORT_DATE) -> DataFrame:
    """The dashboard's entry query: 24 hours of a date and the day before."""
    return activity.dau_hourly_dense(spark, dau_rows(spark, base, day_before(date), date), date)


def new_devices_job(spark: SparkSession, base: str) -> DataFrame:
    return activity.new_devices(startup_rows(spark, base, dedupe=False))


def realtime_totals_job(spark: SparkSession, base: str, date: str = REPORT_DATE) -> DataFrame:
    return activity.realtime_totals(dau_rows(spark, base, date, date),
                                    startup_rows(spark, base, dedupe=False, until=date), date)


def dau_breakdown_job(spark: SparkSession, base: str) -> DataFrame:
    return activity.dau_breakdown(dau_rows(spark, base))


def approx_dau_by_day_job(spark: SparkSession, base: str) -> DataFrame:
    return activity.approx_dau_by_day(startup_rows(spark, base, dedupe=False))


def device_retention_job(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    return activity.device_retention(startup_rows(spark, base, dedupe=False), days)


def device_visits_job(spark: SparkSession, base: str) -> DataFrame:
    logs = app_logs(spark, base)
    return activity.device_visits(ingest.parse_startup_logs(logs), ingest.parse_event_logs(logs))
