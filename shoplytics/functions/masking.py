"""Masking of consignee names and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An 11-digit run: keep the first three and last four digits.
PHONE_RUN = r"(\d{3})\d{4}(\d{4})"
PHONE_MASK = "$1****$2"


def mask_name(name) -> Column:
    """First character (a Unicode code point) followed by exactly two asterisks."""
    c = F.col(name) if isinstance(name, str) else name
    return F.concat(F.substring(c, 1, 1), F.lit("**"))


def mask_phone(phone) -> Column:
    """Hide digits four to seven of every 11-digit run, scanning left to right."""
    c = F.col(phone) if isinstance(phone, str) else phone
    return F.regexp_replace(c, PHONE_RUN, PHONE_MASK)
