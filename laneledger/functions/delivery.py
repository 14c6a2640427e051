"""Business rules for delivery lateness, shipping costs and penalties."""

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from math import lcm

from pyspark.sql import Column
from pyspark.sql import functions as F

from laneledger.functions.clock import DAY
from laneledger.functions.columns import integer_divide
from laneledger.functions.exact import round_decimal, total

# Dollars added to a carrier's base cost for each day of a lane's baseline transit time.
DISTANCE_RATE = Decimal("0.8")

_MAX_BIGINT = 2**63 - 1

_IS_LATE_SQL = "actual_delivery_ts > promised_delivery_ts"
REPAIRED_FLAG = (
    f"if(on_time_flag = int({_IS_LATE_SQL}), 1 - on_time_flag, on_time_flag)"
)


def is_late() -> Column:
    """Return whether the actual delivery time is strictly after the promised time."""
    return F.expr(_IS_LATE_SQL)


def lateness_aggregates() -> list[Column]:
    """Return aggregates for shipment count, late count (by timestamps) and total penalties."""
    return [
        F.count("*").alias("shipments"),
        F.count_if(is_late()).alias("late_shipments"),
        total("late_penalty_cost").alias("penalty_usd"),
    ]


def correct_flag() -> Column:
    """Derive the on-time flag from the delivery timestamps."""
    return (~is_late()).cast("int")


def flag_mismatch() -> Column:
    """Return whether the stored flag contradicts the timestamps. Only 0 or 1 can mismatch."""
    return F.col("on_time_flag") == is_late().cast("int")


def repaired_flag() -> Column:
    """Return the stored flag, corrected where it contradicts the timestamps."""
    return F.expr(REPAIRED_FLAG)


def rated_cost(
    distance_rate: Decimal = DISTANCE_RATE, surcharge: Column | Decimal = Decimal(0)
) -> Column:
    """The price of a shipment, from ``base_cost``, ``baseline_transit_days`` and any surcharge."""
    return round_decimal(
        F.col("base_cost") + surcharge + F.col("baseline_transit_days") * distance_rate
    )


def cents_to_dollars(cents: Column) -> Column:
    """Convert integer cents to decimal dollars."""
    return round_decimal(cents * Decimal("0.01"))


@dataclass(frozen=True)
class PenaltyTerms:
    """Late-delivery penalty: a flat ``fee`` plus prorated ``per_day`` for up to ``max_days``."""

    fee: Decimal = Decimal("5")
    per_day: Decimal = Decimal("3.5")
    max_days: int = 10

    def cents_due(self, micros_late: Column) -> Column:
        """Return the penalty in rounded cents, or 0 unless ``micros_late`` is positive.

        The fee and rate are scaled to a common denominator so rows need only integer arithmetic.
        """
        fee = Fraction(str(self.fee)) * 100 + Fraction(1, 2)
        rate = Fraction(str(self.per_day)) * 100 / DAY
        divisor = lcm(fee.denominator, rate.denominator)
        max_micros = self.max_days * DAY
        billable_micros = F.least(micros_late, F.lit(max_micros))
        if (fee + rate * max_micros) * divisor > _MAX_BIGINT:
            billable_micros = billable_micros.cast("decimal(19,0)")
        scaled_penalty = billable_micros * int(rate * divisor) + int(fee * divisor)
        return F.when(
            micros_late > 0, integer_divide(scaled_penalty, divisor)
        ).otherwise(0)
