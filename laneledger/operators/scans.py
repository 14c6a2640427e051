"""Scan log analysis beyond the milestones: paths, hot keys, activity and clock drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.clock import HOUR, SECOND, date_of, elapsed_micros
from laneledger.functions.columns import is_true, sum_columns
from laneledger.functions.delivery import is_late, lateness_aggregates
from laneledger.functions.exact import mean_duration, ratio, total
from laneledger.operators.journeys import MILESTONES, is_regular, pivot_journeys
from laneledger.operators.orders import join_orders
from laneledger.operators.timelines import Timelines
from laneledger.sources.scratch import materialize

PATH_SEPARATOR = ">"
REGULAR_PATH = PATH_SEPARATOR.join(MILESTONES)

# HyperLogLog sketches of 2**14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def compute_stage_transitions(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the count and duration of each stage transition, grouping orphan scans separately."""
    timelines = _build_timelines(events)
    known_ids = timelines.on_every_piece(
        shipments.select("shipment_id", F.lit(True).alias("known"))
    )
    duration = elapsed_micros("event_ts", "next_event_ts")
    return (
        timelines.with_next()
        .filter(F.isnotnull("next_event_ts"))
        .join(known_ids, ["shipment_id", "piece"], "left")
        .groupBy(
            F.isnotnull("known").alias("known_shipment"),
            F.col("stage").alias("from_stage"),
            F.col("next_stage").alias("to_stage"),
        )
        .agg(
            F.count("*").alias("transitions"),
            mean_duration(duration, HOUR).alias("avg_hours"),
            ratio(F.max(duration), F.lit(HOUR)).alias("max_hours"),
        )
    )


def compute_journey_variants(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Aggregate shipments by their path of stages, collapsing consecutive repeats of a stage.

    Most journeys can be identified as regular from their milestones, without sorting. Those are
    aggregated directly, and only the remaining shipments have their scans sorted.
    """
    irregular_id = F.when(~is_true(is_regular()), F.col("shipment_id")).alias(
        "shipment_id"
    )
    outcomes = materialize(
        shipments.join(pivot_journeys(events), "shipment_id", "left")
        .groupBy(irregular_id)
        .agg(*lateness_aggregates())
    )
    regular_totals = outcomes.filter(F.isnull("shipment_id")).withColumn(
        "path", F.lit(REGULAR_PATH)
    )
    return (
        _with_path(outcomes.dropna(subset="shipment_id"), events)
        .unionByName(regular_totals)
        .groupBy("path")
        .agg(
            *sum_columns(["shipments", "late_shipments"]),
            total("penalty_usd").alias("penalty_usd"),
            (F.col("path") == REGULAR_PATH).alias("regular"),
        )
    )


def find_timestamp_mismatches(
    shipments: DataFrame, orders: DataFrame, journeys: DataFrame
) -> DataFrame:
    """Return shipments whose scan timestamps differ from the recorded order or delivery time."""
    scanned_late = F.col("delivered_ts") > F.col("promised_delivery_ts")
    return (
        join_orders(shipments.join(journeys, "shipment_id"), orders, "left")
        .filter(
            (F.col("ordered_ts") != F.col("order_ts"))
            | (F.col("delivered_ts") != F.col("actual_delivery_ts"))
        )
        .select(
            "shipment_id",
            (elapsed_micros("order_ts", "ordered_ts") / SECOND).alias(
                "order_gap_seconds"
            ),
            (elapsed_micros("actual_delivery_ts", "delivered_ts") / SECOND).alias(
                "delivery_gap_seconds"
            ),
            is_true(scanned_late != is_late()).alias("verdict_differs"),
        )
    )


def find_hot_scan_ids(events: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Return the ids that account for more than ``1 / threshold_divisor`` of all scans.

    The counts are exact. Spark's frequent-items sketch would avoid this small shuffle, but a single
    task would then merge one sketch per input partition, which is slower on a large log.
    """
    return (
        events.groupBy("shipment_id")
        .agg(F.count("*").alias("estimated_events"))
        .withColumn("total_events", events.agg(F.count("*")).scalar())
        .filter(F.col("estimated_events") * threshold_divisor > F.col("total_events"))
    )


def estimate_active_shipments(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """For each day with scans, estimate the distinct parcels scanned in each trailing window.

    The log is read once to build daily HyperLogLog sketches, which are then merged per window.
    """
    age = F.col("age")
    daily_sketches = events.groupBy(date_of("event_ts").alias("day")).agg(
        F.count("*").alias("events"),
        # Hash the ids first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("shipment_id"), _SKETCH_BITS).alias("sketch"),
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(F.sum(F.when(age == 0, F.col("events"))).alias("events"), *estimates)
        .filter(F.col("events").isNotNull())
    )


def _build_timelines(events: DataFrame) -> Timelines:
    """Build each parcel's timeline of scans, ordered by timestamp and then event id."""
    return Timelines(
        events, "shipment_id", order=["event_ts", "event_id"], carry=["stage"]
    )


def _with_path(parcels: DataFrame, events: DataFrame) -> DataFrame:
    """Add each parcel's ``path``. Consecutive repeats are dropped first to avoid buffering them."""
    timelines = _build_timelines(events)
    steps = timelines.with_next().filter(
        ~F.col("stage").eqNullSafe(F.col("next_stage"))
    )
    return (
        timelines.on_every_piece(parcels)
        .join(steps, ["shipment_id", "piece"], "left")
        .groupBy(*parcels.columns, "piece")
        .agg(_concat_path("stage", order="event_ts, event_id").alias("path"))
        .groupBy(*parcels.columns)
        .agg(F.coalesce(_concat_path("path", order="piece"), F.lit("")).alias("path"))
    )


def _concat_path(column: str, order: str) -> Column:
    return F.expr(
        f"listagg({column}, '{PATH_SEPARATOR}') WITHIN GROUP (ORDER BY {order})"
    )
