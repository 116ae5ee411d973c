"""Stored logs take little room: every sink compresses what it writes, text too."""

import json
import os

import pytest

from shoplytics.sinks.store import write_batch


@pytest.mark.parametrize("fmt", ["text", "parquet"])
def test_stored_logs_are_compressed(spark, tmp_path, fmt):
    lines = [json.dumps({"logType": "event", "mid": f"mid_{n}", "uid": str(n * 7919), "eventId": "coupon"}) for n in range(5000)]   # made up for the test
    write_batch(spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1), f"{tmp_path}/logs", 0, fmt=fmt)
    stored = sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(tmp_path) for name in names)
    assert stored < sum(map(len, lines)) / 5
    rows = spark.read.schema("value string, batch_id bigint").format(fmt).load(f"{tmp_path}/logs")
    assert sorted(r["value"] for r in rows.collect()) == sorted(lines)
