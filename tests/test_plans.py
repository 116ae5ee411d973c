"""Physical plans: no Python in batch jobs, filters and pruning reach the scans."""

import pytest

from shoplytics.plans import activity_jobs, alert_jobs, cdc_jobs, ingest_jobs, sales_jobs, sink_jobs

BATCH_JOBS = [
    ingest_jobs.parse_event_logs_job, ingest_jobs.stamp_receive_time_job, activity_jobs.first_startup_job,
    activity_jobs.dau_hourly_dense_job, alert_jobs.device_window_activity_job, alert_jobs.alert_throttle_job,
    alert_jobs.top_coupon_items_job, cdc_jobs.parse_orders_job, sink_jobs.order_current_state_job,
    sales_jobs.enrich_with_user_job, sales_jobs.sale_search_response_job, sales_jobs.user_sku_daily_summary_job,
    sales_jobs.sales_by_province_job,
]


def plan_text(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_date_scan_reads_one_partition(spark, data_root):
    plan = plan_text(sink_jobs.dau_table_scan_job(spark, f"{data_root}/sf0.001"))
    assert "PartitionFilters: [isnotnull(log_date" in plan and "= 2024-03-06)" in plan


def test_change_routing_filters_and_prunes_at_the_scan(spark, data_root):
    plan = plan_text(cdc_jobs.cdc_filter_route_job(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(schema_name,shop)" in plan and "EqualTo(event_type,INSERT)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("before_rows" not in r and "executed_at" not in r for r in read_schema)


def test_log_jobs_read_only_needed_columns(spark, data_root):
    plan = plan_text(activity_jobs.dau_total_job(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<body:string,received_at:timestamp>" in plan


def test_search_page_is_a_top_k(spark, data_root):
    plan = plan_text(sales_jobs.sale_search_page_job(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [ingest_jobs.parse_startup_logs_job, alert_jobs.top_coupon_items_job], ids=["startups", "events"])
def test_each_log_body_is_parsed_once(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('{"doc":[') == 1
