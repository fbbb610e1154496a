"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by ASCII white space only.
WORD_BREAK = "[\\x20\\x09-\\x0D]+"
WORD_BREAK_CHARS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row however often the body uses it.

    A column that a lambda function refers to may otherwise be computed again for each element.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK, -1), "")


def count_chars(text: Column, chars: str) -> Column:
    """How often any of the single-byte ``chars`` occurs in a text."""
    each = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in chars]
    return sum(each[1:], each[0])


def indexes(first: int, size: Column) -> Column:
    """``first``, ``first`` + 1, ... (``size`` numbers); an empty array if ``size`` is below 1."""
    return F.when(size > 0, F.sequence(F.lit(first), size + (first - 1))).otherwise(F.array().cast("array<int>"))


def windows(tokens: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` tokens; ``tokens`` must be bound by ``let`` or a real column."""
    return F.transform(indexes(1, F.size(tokens) - (width - 1)), lambda i: F.xxhash64(F.slice(tokens, i, width)))
