"""Each job equals its reference SQL run by DuckDB over the same tables."""

import pytest

from shoplytics.plans import (
    activity_jobs as act, alert_jobs as al, cdc_jobs as cj, cdc_sql as C, ingest_jobs as ij, log_sql as L,
    sales_jobs as sj, sink_jobs as snk, stream_jobs as st,
)
from tests.compare import diff, duck

CASES = [
    (ij.route_logs_job, L.ROUTE_LOGS_SQL),
    (ij.log_rejects_job, L.LOG_REJECTS_SQL),
    (ij.parse_startup_logs_job, L.PARSE_STARTUP_LOGS_SQL),
    (ij.parse_event_logs_job, L.PARSE_EVENT_LOGS_SQL),
    (act.first_startup_job, L.FIRST_STARTUP_SQL),
    (act.unseen_devices_job, L.UNSEEN_DEVICES_SQL),
    (act.dau_total_job, L.DAU_TOTAL_SQL),
    (act.dau_by_hour_job, L.DAU_BY_HOUR_SQL),
    (act.dau_today_vs_yesterday_job, L.DAU_TODAY_VS_YESTERDAY_SQL),
    (act.dau_hourly_dense_job, L.DAU_HOURLY_DENSE_SQL),
    (act.new_devices_job, L.NEW_DEVICES_SQL),
    (act.realtime_totals_job, L.REALTIME_TOTALS_SQL),
    (act.dau_breakdown_job, L.DAU_BREAKDOWN_SQL),
    (act.device_retention_job, L.DEVICE_RETENTION_SQL),
    (al.sliding_event_window_job, L.SLIDING_EVENT_WINDOW_SQL),
    (al.device_window_activity_job, L.DEVICE_WINDOW_ACTIVITY_SQL),
    (al.coupon_alert_rule_job, L.COUPON_ALERT_RULE_SQL),
    (al.alert_throttle_job, L.ALERT_THROTTLE_SQL),
    (al.alerted_accounts_job, L.ALERTED_ACCOUNTS_SQL),
    (al.top_coupon_items_job, L.TOP_COUPON_ITEMS_SQL),
    (al.device_account_clusters_job, L.DEVICE_ACCOUNT_CLUSTERS_SQL),
    (cj.cdc_filter_route_job, C.CDC_FILTER_ROUTE_SQL),
    (cj.cdc_explode_rows_job, C.CDC_EXPLODE_ROWS_SQL),
    (cj.cdc_after_image_job, C.CDC_AFTER_IMAGE_SQL),
    (cj.parse_orders_job, C.PARSE_ORDERS_SQL),
    (cj.parse_order_details_job, C.PARSE_ORDER_DETAILS_SQL),
    (cj.mask_name_job, C.MASK_NAME_SQL),
    (cj.mask_phone_job, C.MASK_PHONE_SQL),
    (snk.order_current_state_job, C.ORDER_CURRENT_STATE_SQL),
    (snk.order_history_job, C.ORDER_HISTORY_SQL),
    (sj.bought_together_job, C.BOUGHT_TOGETHER_SQL),
    (sj.coupon_purchases_job, C.COUPON_PURCHASES_SQL),
    (act.device_visits_job, L.DEVICE_VISITS_SQL),
    (cj.hourly_order_counts_job, C.HOURLY_ORDER_COUNTS_SQL),
    (sj.order_line_interval_join_job, C.ORDER_LINE_INTERVAL_JOIN_SQL),
    (sj.order_line_full_join_job, C.ORDER_LINE_FULL_JOIN_SQL),
    (sj.late_order_lines_job, C.LATE_ORDER_LINES_SQL),
    (sj.user_dimension_scan_job, C.USER_DIMENSION_SCAN_SQL),
    (sj.user_age_job, C.USER_AGE_SQL),
    (sj.enrich_with_user_job, C.ENRICH_WITH_USER_SQL),
    (sj.sale_search_job, C.SALE_SEARCH_SQL),
    (sj.sale_search_page_job, C.SALE_SEARCH_PAGE_SQL),
    (sj.sales_by_gender_job, C.SALES_BY_GENDER_SQL),
    (sj.sales_by_age_band_job, C.SALES_BY_AGE_BAND_SQL),
    (sj.sale_search_response_job, C.SALE_SEARCH_RESPONSE_SQL),
    (sj.user_sku_daily_summary_job, C.USER_SKU_DAILY_SUMMARY_SQL),
    (sj.sales_by_province_job, C.SALES_BY_PROVINCE_SQL),
    (sj.sales_by_category_job, C.SALES_BY_CATEGORY_SQL),
    (snk.dau_backfill_job, L.FIRST_STARTUP_SQL),
    (snk.dau_table_scan_job, L.DAU_TABLE_SCAN_SQL),
    (snk.dau_table_sink_job, L.FIRST_STARTUP_SQL),
    (snk.keyed_upsert_sink_job, L.ALERT_THROTTLE_SQL),
    (snk.append_sink_job, C.ENRICH_WITH_USER_SQL),
    (st.ingest_audit_job, L.INGEST_AUDIT_SQL),
    (st.dau_stream_job, L.FIRST_STARTUP_SQL),
    (st.sale_detail_stream_job, C.ENRICH_WITH_USER_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, duck(base)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    base, con = tables
    assert diff(job(spark, base), con, sql) == ""
