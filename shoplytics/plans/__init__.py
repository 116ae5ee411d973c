"""Runnable jobs: each function takes ``(spark, base)`` where ``base`` is the
folder holding the raw tables, reads them and returns the job's result."""
