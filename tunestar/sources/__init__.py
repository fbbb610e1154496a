"""Readers of delivered tables and landed JSON lines."""

from tunestar.sources.tables import read_input

__all__ = ["read_input"]
