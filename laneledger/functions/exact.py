"""Exact sums and ratios, rounded once with ties away from zero (HALF_UP).

Published metrics must not depend on partitioning or floating-point error. ``round(avg(x), 2)`` is
unsuitable: with doubles, 23 of 160 rounds to 14.37 percent, and a decimal mean has already been
rounded to six places.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from laneledger.functions.columns import ColumnOrName, as_column, integer_divide

_OPERAND_TYPE = "decimal(38,6)"
_BIGINT_AS_DECIMAL = "decimal(19,0)"
_LOW_BITS = 20


def round_decimal(value: ColumnOrName, scale: int = 2) -> Column:
    """Round a value by casting it to ``decimal(18, scale)``."""
    return as_column(value).cast(f"decimal(18,{scale})")


def round_double(value: Column) -> Column:
    """Round a double to ``decimal(18,2)``, first removing float error that could affect ties."""
    return round_decimal(value.cast("decimal(28,10)"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2) -> Column:
    """Return the rounded quotient of two integers or decimals, or null if the denominator is 0.

    Integer division truncates the quotient one digit past ``scale``, and that digit alone
    determines the rounding direction.
    """
    scale_factor = 10 ** (scale + 1)
    dividend = as_column(numerator).cast(_OPERAND_TYPE) * scale_factor
    scaled_quotient = integer_divide(
        dividend, F.nullifzero(denominator).cast(_OPERAND_TYPE)
    )
    return round_decimal(scaled_quotient.cast(_BIGINT_AS_DECIMAL) / scale_factor, scale)


def percent(part: ColumnOrName, whole: ColumnOrName, scale: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``whole``, or null if ``whole`` is 0."""
    return ratio(as_column(part) * 100, whole, scale)


def percent_of_total(col_name: str, scale: int = 2) -> Column:
    """Return each row's percentage of the column total.

    Use only on aggregated data: the window moves all rows to a single partition.
    """
    return percent(col_name, F.sum(col_name).over(Window.partitionBy()), scale)


def duration_per(
    micros: ColumnOrName, count: ColumnOrName, unit: int, scale: int = 2
) -> Column:
    """Return a total duration divided by ``count``, rounded, in units of ``unit`` microseconds."""
    return ratio(micros, as_column(count).cast(_BIGINT_AS_DECIMAL) * unit, scale)


def mean(value: ColumnOrName) -> Column:
    """Aggregate non-null integers or decimals into a rounded mean."""
    return ratio(F.sum(value), F.count(value))


def total(value: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate values into a rounded sum, returning 0 for empty or all-null input."""
    return round_decimal(F.zeroifnull(F.sum(value)), scale)


def total_duration(micros: Column) -> Column:
    """Aggregate durations into an exact decimal sum.

    About twenty million transit times overflow a 64-bit sum of microseconds. Summing the high and
    low bits separately supports trillions and, unlike a decimal sum, uses primitive arithmetic.
    """
    high_bits_sum = F.sum(F.shiftright(micros, _LOW_BITS)).cast(_BIGINT_AS_DECIMAL)
    return high_bits_sum * 2**_LOW_BITS + F.sum(micros.bitwiseAND(2**_LOW_BITS - 1))


def mean_duration(micros: Column, unit: int) -> Column:
    """Aggregate non-null durations into a rounded mean, in units of ``unit`` microseconds."""
    return duration_per(total_duration(micros), F.count(micros), unit)
