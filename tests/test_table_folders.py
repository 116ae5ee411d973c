"""Stream jobs read a table that is a folder of part files like one that is a single file."""

from collections import Counter

import pytest

from shoplytics.plans import stream_jobs
from tests.compare import spark_rows

JOBS = [
    stream_jobs.cdc_route_stream_job,
    stream_jobs.topic_source_job,
    stream_jobs.log_ingest_stream_job,
    stream_jobs.dau_stream_job,
    stream_jobs.raw_log_archive_job,
    stream_jobs.topic_sink_job,
    stream_jobs.ingest_audit_job,
    stream_jobs.sale_detail_stream_job,
    stream_jobs.order_topics_sales_stream_job,
]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")
    for name in ("app_logs", "change_log", "user_info"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return str(base)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_part_files_are_read_like_one_file(spark, data_root, folders, job):
    rows = Counter(spark_rows(job(spark, folders)))
    assert rows and rows == Counter(spark_rows(job(spark, f"{data_root}/sf0.001")))
