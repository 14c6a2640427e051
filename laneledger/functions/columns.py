"""Helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true, treating null as false."""
    return is_true(reduce(or_, conditions))


def is_true(condition: Column) -> Column:
    """Return whether the condition is true, treating null as false."""
    return condition.eqNullSafe(True)


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each named column, aliased to the same name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals exactly, truncating towards zero to a ``bigint``."""
    return F.call_function("div", dividend, F.lit(divisor))
