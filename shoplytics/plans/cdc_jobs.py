"""Change-capture jobs over the shop database's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import cdc
from shoplytics.session import run_dir
from shoplytics.sources.tables import change_log


def cdc_filter_route_job(spark: SparkSession, base: str) -> DataFrame:
    return cdc.cdc_filter_route(change_log(spark, base))


def cdc_explode_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return cdc.cdc_explode_rows(change_log(spark, base))


def cdc_after_image_job(spark: SparkSession, base: str) -> DataFrame:
    return cdc.cdc_after_image(change_log(spark, base))


def parse_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed orders; rows without an id go to a table of rejects."""
    entries = change_log(spark, base)
    cdc.keyless(cdc.table_images(entries, cdc.ORDER_TABLE)).write.parquet(f"{run_dir(spark, 'parse_orders')}/rejects")
    return cdc.parse_orders(entries)


def parse_order_details_job(spark: SparkSession, base: str) -> DataFrame:
    return cdc.parse_order_details(change_log(spark, base))


def mask_name_job(spark: SparkSession, base: str) -> DataFrame:
    return cdc.masked_names(change_log(spark, base))


def mask_phone_job(spark: SparkSession, base: str) -> DataFrame:
    return cdc.masked_phones(change_log(spark, base))


def hourly_order_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return cdc.hourly_order_counts(cdc.parse_orders(change_log(spark, base)))


def approx_order_amount_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return cdc.approx_order_amount_quantiles(cdc.parse_orders(change_log(spark, base)))
