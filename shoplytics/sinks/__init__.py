"""Idempotent table sinks: batch-keyed Parquet folders resolved on read."""
