"""Log ingest jobs: stamping, routing, quarantine and typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import ingest
from shoplytics.session import run_dir
from shoplytics.sources.tables import app_logs


def written_rejects(spark: SparkSession, base: str, job: str) -> DataFrame:
    """Logs that ``job`` cannot use, in a table beside its output, so that they don't stop it."""
    folder = f"{run_dir(spark, job)}/rejects"
    ingest.log_rejects(app_logs(spark, base)).write.parquet(folder)
    return spark.read.schema("log_offset bigint, body string, reason string").parquet(folder)


def stamp_receive_time_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest.stamp_receive_time(app_logs(spark, base))


def route_logs_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest.route_logs(app_logs(spark, base))


def log_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return written_rejects(spark, base, "log_rejects")


def parse_startup_logs_job(spark: SparkSession, base: str) -> DataFrame:
    written_rejects(spark, base, "parse_startup_logs")
    return ingest.parse_startup_logs(app_logs(spark, base))


def parse_event_logs_job(spark: SparkSession, base: str) -> DataFrame:
    written_rejects(spark, base, "parse_event_logs")
    return ingest.parse_event_logs(app_logs(spark, base))
