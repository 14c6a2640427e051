"""Dimension tables that describe the delivery network."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame


class Network(NamedTuple):
    """The warehouse, carrier and lane dimension tables.

    They are joined without broadcast hints. Spark knows their file sizes, so it broadcasts them
    below the auto-broadcast threshold and falls back to a skew-aware shuffle join above it.
    """

    warehouses: DataFrame
    carriers: DataFrame
    lanes: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> Network:
        """Read the three dimension tables by name."""
        return cls(*map(read_table, cls._fields))
