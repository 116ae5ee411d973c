"""Time expressions.

Dates and hours are derived from epoch milliseconds with integer arithmetic, so
they are UTC whatever the session time zone is, and stay inside codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(_col(ts))


def utc_date(ms) -> Column:
    """``yyyy-MM-dd`` text of the UTC day holding epoch milliseconds ``ms``."""
    ms = _col(ms)
    day = ((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int")
    return F.date_from_unix_date(day).cast("string")


def utc_hour(ms) -> Column:
    """Two-digit UTC hour (``00`` to ``23``) of epoch milliseconds ``ms``."""
    ms = _col(ms)
    hour = (F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def order_date(create_time) -> Column:
    """First ten characters of an order's ``create_time`` (its date)."""
    return F.substring(_col(create_time), 1, 10)


def order_hour(create_time) -> Column:
    """Characters 12 and 13 of an order's ``create_time`` (its hour)."""
    return F.substring(_col(create_time), 12, 2)


def user_age(birthday, as_of) -> Column:
    """The shop's age rule: whole days from birth to ``as_of`` divided by 365.

    Truncated toward zero, so it is not the calendar age and a future birthday
    gives zero or a negative number.
    """
    as_of_col = F.lit(as_of).cast("date") if isinstance(as_of, (str, _dt.date)) else _col(as_of)
    days = F.datediff(as_of_col, _col(birthday).cast("date"))
    return (days.cast("long") / F.lit(365)).cast("int")


def utc_millis(moment: str) -> int:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` parameter read as UTC."""
    parsed = _dt.datetime.fromisoformat(moment)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=_dt.timezone.utc)
    return int(parsed.timestamp() * 1000)


def day_before(date: str) -> str:
    """The ``yyyy-MM-dd`` date before ``date`` (a report parameter, not data)."""
    return (_dt.date.fromisoformat(date) - _dt.timedelta(days=1)).isoformat()


def report_date(date: str | None = None) -> str:
    """The report date: ``date`` when given, otherwise today's UTC date."""
    if date:
        return _dt.date.fromisoformat(date).isoformat()
    return _dt.datetime.now(_dt.timezone.utc).date().isoformat()
