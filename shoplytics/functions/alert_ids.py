"""Alert document ids."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


MINUTE_MS = 60_000


def alert_id(mid, window_end_ms) -> Column:
    """Device id, a colon and the epoch minute of the window end.

    Windows of one device that end within the same clock minute share an id, so
    a keyed store keeps one alert per device per minute.
    """
    m = F.col(mid) if isinstance(mid, str) else mid
    e = F.col(window_end_ms) if isinstance(window_end_ms, str) else window_end_ms
    minute = ((e - F.pmod(e, F.lit(MINUTE_MS))) / F.lit(MINUTE_MS)).cast("long")
    return F.concat(m, F.lit(":"), minute.cast("string"))
