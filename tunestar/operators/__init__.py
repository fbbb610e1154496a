"""Relational building blocks of the loads: matching, key handling and constraints."""

from tunestar.operators.constraints import enforce_not_null, null_counts
from tunestar.operators.keys import distinct_rows_with, distinct_with_ids, not_in, rows_not_in, subtract_rows, with_ids
from tunestar.operators.matching import match_plays, plays_of

__all__ = [
    "distinct_rows_with",
    "distinct_with_ids",
    "enforce_not_null",
    "match_plays",
    "not_in",
    "null_counts",
    "plays_of",
    "rows_not_in",
    "subtract_rows",
    "with_ids",
]
