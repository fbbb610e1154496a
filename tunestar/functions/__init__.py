"""Column expressions shared by the loaders and reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none calls back into Python.
"""

from tunestar.functions.calendar import (
    calendar_parts,
    epoch_ms_to_date,
    epoch_ms_to_seconds,
    epoch_ms_to_start_time,
    iso_week_start,
    log_file_day,
    weekday_sunday_zero,
)
from tunestar.functions.text import (
    client_platform,
    has_non_ascii,
    is_blank,
    round_half_away,
    row_hash,
    user_id_int,
    utf8_bytes,
)

__all__ = [
    "calendar_parts",
    "client_platform",
    "epoch_ms_to_date",
    "epoch_ms_to_seconds",
    "epoch_ms_to_start_time",
    "has_non_ascii",
    "is_blank",
    "iso_week_start",
    "log_file_day",
    "round_half_away",
    "row_hash",
    "user_id_int",
    "utf8_bytes",
    "weekday_sunday_zero",
]
