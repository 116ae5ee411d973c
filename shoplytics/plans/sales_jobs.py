"""Sale-detail jobs: the order-line join, buyer enrichment and dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import cdc, ingest, sales
from shoplytics.plans.params import (
    AGE_AS_OF, PROVINCE_BAND_WIDTH, REPORT_DATE, SEARCH_KEYWORD, SEARCH_PAGE, SEARCH_PAGE_SIZE,
)
from shoplytics.session import run_dir
from shoplytics.sources.tables import app_logs, base_province, change_log, sku_info, user_dimension_scan


def _orders_and_lines(spark: SparkSession, base: str):
    entries = change_log(spark, base)
    return cdc.parse_orders(entries), cdc.parse_order_details(entries)


def order_line_interval_join_job(spark: SparkSession, base: str) -> DataFrame:
    return sales.order_line_interval_join(*_orders_and_lines(spark, base))


def order_line_full_join_job(spark: SparkSession, base: str) -> DataFrame:
    return sales.order_line_full_join(*_orders_and_lines(spark, base))


def late_order_lines_job(spark: SparkSession, base: str) -> DataFrame:
    return sales.late_order_lines(*_orders_and_lines(spark, base))


def user_dimension_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return user_dimension_scan(spark, base)


def user_age_job(spark: SparkSession, base: str, as_of: str = AGE_AS_OF) -> DataFrame:
    return sales.user_ages(user_dimension_scan(spark, base), as_of)


def enrich_with_user_job(spark: SparkSession, base: str, as_of: str = AGE_AS_OF) -> DataFrame:
    joined = order_line_interval_join_job(spark, base)
    return sales.enrich_with_user(joined, user_dimension_scan(spark, base), as_of)


def sale_search_job(spark: SparkSession, base: str, date: str = REPORT_DATE,
                    keyword: str = SEARCH_KEYWORD) -> DataFrame:
    return sales.sale_search(enrich_with_user_job(spark, base), date, keyword)


def sale_search_page_job(spark: SparkSession, base: str, page: int = SEARCH_PAGE,
                         size: int = SEARCH_PAGE_SIZE) -> DataFrame:
    return sales.sale_search_page(sale_search_job(spark, base), page, size)


def sales_by_gender_job(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_by_gender(sale_search_job(spark, base))


def sales_by_age_band_job(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_by_age_band(spark, sale_search_job(spark, base))


def sale_search_response_job(spark: SparkSession, base: str, page: int = SEARCH_PAGE,
                             size: int = SEARCH_PAGE_SIZE) -> DataFrame:
    """The response as one row, which is also written as one JSON document."""
    response = sales.sale_search_response(spark, sale_search_job(spark, base), page, size)
    folder = f"{run_dir(spark, 'sale_search_response')}/document"
    response.write.option("ignoreNullFields", "false").json(folder)
    return spark.read.schema(response.schema).json(folder)


def user_sku_daily_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return sales.user_sku_daily_summary(enrich_with_user_job(spark, base), sku_info(spark, base))


def sales_by_province_job(spark: SparkSession, base: str, band_width: int = PROVINCE_BAND_WIDTH) -> DataFrame:
    return sales.sales_by_province(enrich_with_user_job(spark, base), base_province(spark, base), band_width)


def sales_by_category_job(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_by_category(enrich_with_user_job(spark, base), sku_info(spark, base))


def bought_together_job(spark: SparkSession, base: str) -> DataFrame:
    return sales.bought_together(cdc.parse_order_details(change_log(spark, base)))


def coupon_purchases_job(spark: SparkSession, base: str) -> DataFrame:
    return sales.coupon_purchases(enrich_with_user_job(spark, base), ingest.parse_event_logs(app_logs(spark, base)))
