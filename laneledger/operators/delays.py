"""Late delivery analysis: root cause attribution, transit outliers and disruption incidents."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY, HOUR, elapsed_micros, week_start
from laneledger.functions.delivery import is_late
from laneledger.functions.exact import mean_duration, total
from laneledger.operators import totals
from laneledger.operators.components import connected_components
from laneledger.operators.quantiles import compute_exact_quantiles
from laneledger.sources.scratch import materialize

_ROUTE_WEEK_KEY = ("week_start", "warehouse_id", "dest_region")
_LANE_CARRIER_KEY = ("lane_id", "carrier_id")


def attribute_delays(lifecycle: DataFrame) -> DataFrame:
    """Aggregate late shipments and their penalties by warehouse, carrier and cause.

    The cause is PROMISE if the lane's baseline transit time exceeds the time from order to promised
    delivery, WAREHOUSE if it exceeds the time remaining at shipping, and TRANSIT otherwise.
    """
    cause = (
        F.when(durations.allowance() < durations.baseline(), "PROMISE")
        .when(
            elapsed_micros("shipped_ts", "promised_delivery_ts") < durations.baseline(),
            "WAREHOUSE",
        )
        .otherwise("TRANSIT")
    )
    return (
        lifecycle.filter(is_late())
        .groupBy("warehouse_id", "carrier_id", cause.alias("cause"))
        .agg(
            F.count("*").alias("late_shipments"),
            total("late_penalty_cost").alias("penalty_usd"),
            mean_duration(durations.breach(), DAY).alias("avg_days_late"),
        )
    )


def find_transit_outliers(lifecycle: DataFrame) -> DataFrame:
    """Return shipments whose transit time exceeds Q3 + 1.5 * IQR for their lane and carrier.

    Shipments with a null carrier form one group per lane.
    """
    transit_times = materialize(
        lifecycle.select(
            "shipment_id", *_LANE_CARRIER_KEY, durations.transit().alias("transit")
        )
    )
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    join_key = F.struct(*_LANE_CARRIER_KEY).alias("service")
    stats = compute_exact_quantiles(
        transit_times, _LANE_CARRIER_KEY, "transit", quartiles, bucket_width=HOUR
    )
    transit = F.col("transit")
    q1 = F.col("q1")
    q3 = F.col("q3")
    return (
        transit_times.select("*", join_key)
        .join(materialize(stats.select(join_key, q1, q3)), "service")
        .filter(2 * (transit - q3) > 3 * (q3 - q1))
        .select(
            "shipment_id",
            *_LANE_CARRIER_KEY,
            (transit / DAY).alias("transit_days"),
            (q1 / DAY).alias("q1_days"),
            (q3 / DAY).alias("q3_days"),
        )
    )


def find_slow_weeks(
    lifecycle: DataFrame, factor: Decimal = Decimal("1.4")
) -> DataFrame:
    """Find weeks with transit time over ``factor`` times the expected, per warehouse and region.

    A shipment's expected transit time is the mean for its lane and carrier.
    """
    with_week = lifecycle.withColumn("week_start", week_start("order_ts"))
    window = Window.partitionBy(*_LANE_CARRIER_KEY)
    expected = (
        F.col("shipments")
        * F.sum("transit").over(window)
        / F.sum("shipments").over(window)
    )
    # Expected times are accurate to 1e-6 microseconds; round so that exact ties aren't flagged.
    excess = F.round(F.sum("transit") - F.sum("usual") * factor, 3)
    return (
        totals.aggregate_by(with_week, *_ROUTE_WEEK_KEY, *_LANE_CARRIER_KEY)
        .withColumn("usual", expected)
        .groupBy(*_ROUTE_WEEK_KEY)
        .agg(*totals.rollup_aggregates(), excess.alias("excess"))
        .filter(F.col("excess") > 0)
        .select(*_ROUTE_WEEK_KEY, "shipments", "penalties")
    )


def group_disruption_incidents(cells: DataFrame) -> DataFrame:
    """Group ``find_slow_weeks`` rows (cells) into incidents, each keyed by its earliest cell.

    Cells are connected if they share a warehouse or region in the same or consecutive weeks. To
    avoid a self-join, each streak of consecutive slow weeks for a warehouse or region becomes a
    graph node, and each cell is an edge between its warehouse streak and its region streak.
    """
    cells = materialize(
        cells.transform(_with_streak_start, "warehouse_id", "node").transform(
            _with_streak_start, "dest_region", "other"
        )
    )
    return (
        cells.join(connected_components(cells), "node")
        .groupBy("component")
        .agg(
            F.min(F.struct(*_ROUTE_WEEK_KEY)).alias("first"),
            F.max("week_start").alias("last_week_start"),
            F.count("*").alias("cells"),
            F.sum("shipments").alias("shipments"),
            total("penalties").alias("penalty_usd"),
        )
        .select("first.*", "last_week_start", "cells", "shipments", "penalty_usd")
    )


def _with_streak_start(cells: DataFrame, place: str, name: str) -> DataFrame:
    """Add column ``name``, keying each streak of consecutive weeks per ``place`` by its start."""
    week = F.col("week_start")
    window = Window.partitionBy(place).orderBy("week_start")
    is_consecutive = F.datediff(week, F.lag(week).over(window)) <= 7
    start_week = F.max(F.when(is_consecutive, None).otherwise(week)).over(window)
    streak_id = F.struct(
        start_week.alias("since"),
        F.lit(place).alias("kind"),
        F.col(place).alias("place"),
    )
    return cells.withColumn(name, streak_id)
