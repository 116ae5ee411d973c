"""The daily-active-device job: first startup per device and day, continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplytics.operators.activity import first_startup
from shoplytics.operators.ingest import log_rejects, messages_as_logs, parse_startup_logs
from shoplytics.sinks.store import DauTable, KeyedTable


def start_dau(messages: DataFrame, table: DauTable, checkpoint: str, *, route_on: str = "text",
              trigger: dict | None = None) -> StreamingQuery:
    """Upsert each batch's first startups per device and day into the DAU table.

    The table keeps the earliest startup over all batches, so the job holds no
    state: rows may come in any order and however late, and repeated deliveries
    cannot change a minimum.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(first_startup(parse_startup_logs(messages_as_logs(batch), route_on, dedupe=False)), batch_id)

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def start_rejects(messages: DataFrame, rejects: KeyedTable, checkpoint: str, *,
                  trigger: dict | None = None) -> StreamingQuery:
    """Quarantine unusable logs of a message stream, each offset once, next to a job's output."""
    bad = log_rejects(messages_as_logs(messages), dedupe=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        rejects.upsert(batch, batch_id)

    return (bad.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())

