"""Column expressions shared by the operators."""

from gridlake.functions.calendar import calendar_between, calendar_of, in_date_range
from gridlake.functions.rounding import stable_round
from gridlake.functions.timeutc import (
    hour_start,
    parse_utc_text,
    utc_date,
    utc_hour,
    utc_month,
)

__all__ = [
    "calendar_between", "calendar_of", "in_date_range", "stable_round",
    "hour_start", "parse_utc_text", "utc_date", "utc_hour", "utc_month",
]
