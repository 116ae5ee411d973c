"""Semi- and anti-joins with lists of keys whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BROADCAST_KEYS = 1_000_000   # a longer list of keys is shuffled instead


def keep_keys(rows: DataFrame, keys: DataFrame, name: str, how: str = "left_semi") -> DataFrame:
    """Rows whose ``name`` is among ``keys`` (``left_anti``: is not); a short list goes to every task."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, name, how)
