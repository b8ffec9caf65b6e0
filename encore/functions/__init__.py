"""Column functions of the event model (built-in Spark expressions only)."""

from encore.functions.calendar import (
    event_date,
    event_day,
    event_hour,
    event_month,
    event_month_name,
    event_time,
    event_year,
    hour_start,
    timestamp_text,
)
from encore.functions.names import full_name

__all__ = [
    "event_date",
    "event_day",
    "event_hour",
    "event_month",
    "event_month_name",
    "event_time",
    "event_year",
    "full_name",
    "hour_start",
    "timestamp_text",
]
