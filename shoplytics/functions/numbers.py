"""Reading numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


DECIMAL_FORM = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def decimal_number(text) -> Column:
    """A decimal number written as text (exponent form allowed) as a double.

    Anything else becomes NULL instead of an error: words like ``NaN``, numbers of a
    programming language such as ``12d`` or ``0x1p3``, and sizes beyond a double.
    """
    number = _col(text).try_cast("double")
    return F.when(_col(text).rlike(DECIMAL_FORM) & (F.abs(number) < F.lit(float("inf"))), number)


def whole_number(text) -> Column:
    """A whole number written as text as a long; NULL when it is not one."""
    return _col(text).try_cast("long")


def line_amount(price, quantity) -> Column:
    """Price times quantity rounded half up to cents, as an exact decimal; NULL beyond 16 digits before the point."""
    exact = F.try_multiply(_col(price).try_cast("decimal(24,8)"), _col(quantity).try_cast("decimal(18,0)"))
    return F.round(exact, 2).try_cast("decimal(18,2)")
