"""Text, identifier and numeric conversions used when staging and reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_id_int(user_id) -> Column:
    """Listener id text as INT: the empty string is a logged-out event and gives NULL.

    Anything else that is not an integer fails under ANSI casting rather than
    silently loading as NULL.
    """
    c = _col(user_id)
    return F.when(c == "", F.lit(None).cast("int")).otherwise(c.cast("int"))


def round_half_away(value) -> Column:
    """Round a number or numeric text half away from zero to DECIMAL(18,0).

    35.5 gives 36 and -73.5 gives -74; NULL stays NULL.
    """
    return _col(value).cast("decimal(18,0)")


def is_blank(text) -> Column:
    """True for an empty or white-space-only string (NULL for NULL)."""
    return F.regexp_like(_col(text), F.lit(r"^\s*$"))


def utf8_bytes(text) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(text))


def has_non_ascii(text) -> Column:
    """True when the string holds any character above U+007F."""
    return F.regexp_like(_col(text), F.lit(r"[^\x00-\x7F]"))


# Client platforms, tested in this order by case-sensitive substring of the user agent.
PLATFORM_MARKERS = (
    ("iPhone", "ios"),
    ("Android", "android"),
    ("Macintosh", "mac"),
    ("Windows", "windows"),
    ("Linux", "linux"),
)


def client_platform(user_agent) -> Column:
    """Platform name read from a user agent text; 'unknown' when it is NULL."""
    ua = _col(user_agent)
    expr = F.when(ua.isNull(), F.lit("unknown"))
    for marker, name in PLATFORM_MARKERS:
        expr = expr.when(ua.contains(marker), F.lit(name))
    return expr.otherwise(F.lit("other"))


def row_hash(columns: list[str], seed: str = "") -> Column:
    """A 64-bit hash of a row that also tells which of its columns are NULL.

    Spark's hash passes over NULLs, so without that (NULL, 'a') would equal ('a', NULL).
    """
    cols = [F.col(c) for c in columns]
    return F.xxhash64(F.lit(seed), *cols, *(c.isNull() for c in cols))
