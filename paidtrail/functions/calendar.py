"""Calendar buckets for timestamps and dates, as native column expressions.

The reports bucket visits, leads and spend by day of month, weekday, ISO week and
month.  Spark's own helpers differ from the usual report conventions in small
ways (``dayofweek`` makes Sunday 1, ``datediff`` counts midnights, ``dayname``
abbreviates), so each bucket is spelled out here once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels are full English names padded on the right to nine characters,
# the width of the longest name ("Wednesday").
WEEKDAY_LABEL_WIDTH = 9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_month_text(c) -> Column:
    """Day of month as two-digit text, '01' to '31'.  Months and years merge."""
    return F.date_format(_col(c), "dd")


def weekday_label(c) -> Column:
    """English weekday name right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(_col(c), "EEEE"), WEEKDAY_LABEL_WIDTH, " ")


def iso_weekday(c) -> Column:
    """ISO weekday number: Monday = 1 ... Sunday = 7."""
    return F.weekday(_col(c)) + 1


def iso_week(c) -> Column:
    """ISO 8601 week number (1 to 53, weeks start on Monday), as a long."""
    return F.weekofyear(_col(c)).cast("long")


def week_monday(c) -> Column:
    """The Monday that starts the ISO week of the given date or timestamp."""
    return F.date_sub(F.to_date(_col(c)), F.weekday(_col(c)))


def iso_year(c) -> Column:
    """ISO 8601 week-numbering year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(week_monday(c), 3))


def month_text(c) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def calendar_date(c) -> Column:
    """Calendar date of a zoneless timestamp (or the date itself)."""
    return F.to_date(_col(c))


def elapsed(start, end) -> Column:
    """Exact time from ``start`` to ``end`` as a day-time interval.

    Zoneless timestamps are subtracted directly, so the result never depends on
    the session time zone or its daylight-saving shifts.
    """
    return _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (24 h 40 min is 1 day), as a long."""
    return F.extract(F.lit("DAY"), elapsed(start, end)).cast("long")


def fractional_days(start, end) -> Column:
    """Time from ``start`` to ``end`` in days, as a double."""
    parts = [F.extract(F.lit(unit), elapsed(start, end)).cast("double") / in_a_day
             for unit, in_a_day in (("DAY", 1), ("HOUR", 24), ("MINUTE", 1440), ("SECOND", 86400))]
    return parts[0] + parts[1] + parts[2] + parts[3]


def duration(microseconds: int) -> Column:
    """A day-time interval literal of the given length.

    The length is split into days, hours, minutes and seconds first, so a
    length of many days still fits the seconds field's ``decimal(18,6)``.
    """
    days, rest = divmod(microseconds, 86_400_000_000)
    hours, rest = divmod(rest, 3_600_000_000)
    minutes, rest = divmod(rest, 60_000_000)
    seconds = F.lit(Decimal(rest) / Decimal(1_000_000)).cast("decimal(18,6)")
    return F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes), seconds)


def descending_time_key(c) -> Column:
    """A key that sorts ascending in the order of ``c`` descending.

    Used where a "latest first" choice is folded into a ``min`` aggregate: the
    interval from ``c`` to a far-future instant, exact and independent of the
    session time zone.  A NULL time sorts first, like a descending SQL sort.
    """
    far_future = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    return F.struct(_col(c).isNotNull().alias("present"), elapsed(c, far_future).alias("until"))
