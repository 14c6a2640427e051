"""Pivot scan events into journeys (one row of milestone times per shipment) and unpivot them."""

from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The stages of a regular journey, in order, mapped to their timestamp columns.
MILESTONES = {
    "ORDERED": "ordered_ts",
    "PICKED": "picked_ts",
    "PACKED": "packed_ts",
    "SHIPPED": "shipped_ts",
    "IN_TRANSIT": "in_transit_ts",
    "DELIVERED": "delivered_ts",
}


def stage_timestamp(stage: str) -> Column:
    """Return ``event_ts`` if the event's stage matches ``stage`` exactly, otherwise null."""
    return F.expr(f"if(stage = '{stage}', event_ts, NULL)")


def pivot_journeys(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest timestamp of each milestone and the total event count per shipment ID.

    Aggregating before any join reduces a skewed key to one row per input partition. Additional
    ``aggregates`` over each shipment's events are computed in the same pass.
    """
    latest_timestamps = [
        F.max(stage_timestamp(stage)).alias(name) for stage, name in MILESTONES.items()
    ]
    event_count = F.count("*").alias("event_count")
    return events.groupBy("shipment_id").agg(
        *latest_timestamps, event_count, *aggregates
    )


def merge_journeys(partial_journeys: DataFrame) -> DataFrame:
    """Combine journeys that were pivoted from disjoint sets of events."""
    latest_timestamps = [F.max(name).alias(name) for name in MILESTONES.values()]
    return partial_journeys.groupBy("shipment_id").agg(
        *latest_timestamps, F.sum("event_count").alias("event_count")
    )


def build_shipment_journeys(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Build journeys, including incomplete ones, for IDs that exist in ``shipments``."""
    return pivot_journeys(events).join(shipments, "shipment_id", "left_semi")


def is_complete() -> Column:
    """Check whether a journey has exactly six events and was delivered after it shipped.

    Stages can repeat, so a complete journey may still be missing an early milestone.
    """
    return F.expr(f"event_count = {len(MILESTONES)} AND delivered_ts > shipped_ts")


def is_regular() -> Column:
    """Check whether a journey has one event per milestone, in strict time order, and no others."""
    order_checks = (
        F.col(earlier) < F.col(later)
        for earlier, later in pairwise(MILESTONES.values())
    )
    return reduce(and_, order_checks, is_complete())


def milestones_to_events(milestones: DataFrame) -> DataFrame:
    """Unpivot each non-null milestone into an event with ID ``<shipment_id>-<stage number>``."""
    stage_number = F.array_position(F.lit(list(MILESTONES)), F.col("stage"))
    timestamp_columns = [F.col(name).alias(stage) for stage, name in MILESTONES.items()]
    return (
        milestones.unpivot("shipment_id", timestamp_columns, "stage", "event_ts")
        .filter(F.col("event_ts").isNotNull())
        .select(F.concat_ws("-", "shipment_id", stage_number).alias("event_id"), "*")
    )
