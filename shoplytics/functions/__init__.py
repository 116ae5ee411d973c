"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shoplytics.functions.alert_ids import alert_id
from shoplytics.functions.clock import (
    day_before, epoch_millis, order_date, order_hour, report_date, user_age, utc_date, utc_hour,
)
from shoplytics.functions.masking import mask_name, mask_phone
from shoplytics.functions.numbers import decimal_number, line_amount, whole_number

__all__ = [
    "alert_id", "day_before", "epoch_millis", "order_date", "order_hour", "report_date", "user_age",
    "utc_date", "utc_hour", "mask_name", "mask_phone", "decimal_number", "line_amount",
    "whole_number",
]
