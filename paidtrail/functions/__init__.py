"""Column expressions used by the operators."""

from paidtrail.functions.calendar import (
    calendar_date,
    day_of_month_text,
    descending_time_key,
    elapsed_days,
    iso_week,
    iso_weekday,
    iso_year,
    month_text,
    week_monday,
    weekday_label,
)
from paidtrail.functions.predicates import (
    AD_PLATFORM_SOURCES,
    ORGANIC_MEDIUM,
    PURCHASE_STATUS,
    is_buyer,
    is_paid,
    is_purchase,
    null_last_key,
)

__all__ = [
    "AD_PLATFORM_SOURCES", "ORGANIC_MEDIUM", "PURCHASE_STATUS",
    "calendar_date", "day_of_month_text", "descending_time_key", "elapsed_days",
    "is_buyer", "is_paid", "is_purchase", "iso_week", "iso_weekday",
    "iso_year", "month_text", "null_last_key",
    "week_monday", "weekday_label",
]
