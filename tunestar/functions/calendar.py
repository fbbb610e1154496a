"""Time expressions over epoch milliseconds and zone-less timestamps.

Event times arrive as epoch milliseconds. They are turned into UTC wall-clock
``TIMESTAMP_NTZ`` values by adding whole seconds to the epoch, which does not depend
on the session time zone (``timestamp_seconds`` would).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_seconds(ms) -> Column:
    """Whole seconds of an epoch-millisecond value, rounded down (floor, also below zero).

    Text input is cast under ANSI rules, so a non-numeric value fails the query.
    """
    ms = _col(ms).cast("bigint")
    # ms - pmod(ms, 1000) is an exact multiple of 1000, so the division is exact.
    return ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("bigint")


def epoch_ms_to_start_time(ms) -> Column:
    """UTC wall-clock second of an epoch-millisecond value, as TIMESTAMP_NTZ."""
    secs = epoch_ms_to_seconds(ms)
    return F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_ms_to_date(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_start_time(ms))


def weekday_sunday_zero(ts) -> Column:
    """Day of the week with Sunday = 0 and Saturday = 6."""
    return F.dayofweek(_col(ts)) - 1


def iso_week_start(ts_or_date) -> Column:
    """Monday of the ISO week holding the given timestamp or date."""
    d = F.to_date(_col(ts_or_date))
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dayofweek + 5) % 7
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def calendar_parts(ts) -> list[Column]:
    """hour, day, ISO week, month, calendar year and Sunday-zero weekday, as INT columns."""
    ts = _col(ts)
    return [
        F.hour(ts).cast("int").alias("hour"),
        F.dayofmonth(ts).cast("int").alias("day"),
        F.weekofyear(ts).cast("int").alias("week"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
        weekday_sunday_zero(ts).cast("int").alias("weekday"),
    ]


def log_file_day(log_file) -> Column:
    """Delivery date written in a log file path such as ``log_data/YYYY/MM/DD/...``."""
    parts = F.regexp_extract(_col(log_file), r"log_data/(\d{4}/\d{2}/\d{2})/", 1)
    return F.when(parts != "", F.try_to_date(parts, "yyyy/MM/dd"))
