"""Shipment durations derived from the lifecycle columns.

Durations are integer microseconds so that their sums are exact. Dwell, transit and fulfilment use
scan timestamps; the others use the order and shipment records. The expressions are cached because
nearly every plan uses several, and each takes dozens of JVM calls to build.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from laneledger.functions.clock import DAY, elapsed_micros


@cache
def dwell() -> Column:
    """Return the warehouse dwell time, or null without an ORDERED scan."""
    return elapsed_micros("ordered_ts", "shipped_ts")


@cache
def transit() -> Column:
    """Return the transit time from shipping to delivery."""
    return elapsed_micros("shipped_ts", "delivered_ts")


@cache
def fulfilment() -> Column:
    """Return dwell plus transit time, or null without an ORDERED scan."""
    return elapsed_micros("ordered_ts", "delivered_ts")


@cache
def breach() -> Column:
    """Return the time from promised to actual delivery; negative for an early delivery."""
    return elapsed_micros("promised_delivery_ts", "actual_delivery_ts")


@cache
def lead_time() -> Column:
    """Return the time from order placement to actual delivery."""
    return elapsed_micros("order_ts", "actual_delivery_ts")


@cache
def allowance() -> Column:
    """Return the time from order placement to promised delivery."""
    return elapsed_micros("order_ts", "promised_delivery_ts")


@cache
def baseline() -> Column:
    """Return the lane's planned transit time."""
    return (F.col("baseline_transit_days") * DAY).cast("bigint")
