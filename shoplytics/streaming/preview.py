"""A console preview of a stream, for watching a job while developing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_preview(stream: DataFrame, rows: int = 1000, output_mode: str = "append",
                  trigger: dict | None = None) -> StreamingQuery:
    """Print up to ``rows`` rows of every micro-batch to the console."""
    return (stream.writeStream.format("console").outputMode(output_mode)
            .option("numRows", rows).option("truncate", False)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
