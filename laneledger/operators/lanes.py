"""Lane analysis: performance, misrouted shipments, carrier selection and multi-leg routing."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY, HOUR
from laneledger.functions.delivery import is_late, lateness_aggregates
from laneledger.functions.exact import duration_per, percent, ratio, round_decimal
from laneledger.operators import totals
from laneledger.operators.orders import select_direct_lanes, join_orders
from laneledger.operators.quantiles import compute_exact_quantiles
from laneledger.sources.scratch import materialize, materialize_with_metric

_ROUTE_ENDPOINT_COLUMNS = ("warehouse_id", "origin_region", "dest_region")


def find_misrouted_shipments(
    shipments: DataFrame, orders: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Aggregate shipments and costs where the lane doesn't match the order's warehouse or region."""
    route_key = ["warehouse_id", "dest_region"]
    direct_routes = select_direct_lanes(lanes).select(
        *route_key, F.lit(True).alias("direct_lane_exists")
    )
    return (
        join_orders(shipments, orders)
        .join(lanes.withColumnRenamed("dest_region", "lane_region"), "lane_id")
        .filter(
            (F.col("origin_warehouse_id") != F.col("warehouse_id"))
            | (F.col("lane_region") != F.col("dest_region"))
        )
        .groupBy(*route_key, "lane_id")
        .agg(*lateness_aggregates())
        .join(direct_routes, route_key, "left")
        .fillna(False, "direct_lane_exists")
    )


def find_best_carrier_per_lane(
    lifecycle: DataFrame, min_shipments: int = 10
) -> DataFrame:
    """Find each lane's cheapest carrier by mean cost, including penalties, and the potential saving.

    Only carriers with at least ``min_shipments`` on the lane are considered.
    """
    shipments = F.col("shipments")
    cost = F.col("cost")
    is_candidate = F.col("carrier_id").isNotNull() & (shipments >= min_shipments)
    carrier_stats = F.struct(
        (cost / shipments).alias("mean"), "carrier_id", cost, shipments
    )
    lane_stats = (
        totals.aggregate_by(lifecycle, "lane_id", "carrier_id")
        .withColumn("cost", totals.total_cost())
        .groupBy("lane_id")
        .agg(
            F.sum(shipments).alias("shipments"),
            F.sum(cost).alias("cost"),
            F.min(F.when(is_candidate, carrier_stats)).alias("best"),
        )
    )
    best_cost = F.col("best.cost")
    best_shipments = F.col("best.shipments")
    return lane_stats.select(
        "lane_id",
        shipments,
        ratio(cost, shipments).alias("avg_total_cost"),
        F.col("best.carrier_id").alias("best_carrier_id"),
        ratio(best_cost, best_shipments).alias("best_avg_total_cost"),
        ratio(cost * best_shipments - best_cost * shipments, best_shipments).alias(
            "saving_usd"
        ),
    )


def compute_lane_otd_confidence(lifecycle: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute each lane's on-time rate from delivery timestamps, with a Wilson score interval.

    A lane is flagged as worse than the network only if its upper bound is below the network rate.
    """
    shipments = F.col("shipments")
    on_time = F.col("on_time")
    lane_counts = lifecycle.groupBy("lane_id").agg(
        F.count("*").alias("shipments"), F.count_if(~is_late()).alias("on_time")
    )
    lower_bound, upper_bound = _wilson_interval(on_time, shipments, z)
    global_window = Window.partitionBy()
    network_rate = F.sum(on_time).over(global_window) / F.sum(shipments).over(
        global_window
    )
    return lane_counts.select(
        "lane_id",
        shipments,
        percent(on_time, shipments).alias("on_time_pct"),
        round_decimal(lower_bound * 100).alias("low_pct"),
        round_decimal(upper_bound * 100).alias("high_pct"),
        ((on_time < shipments) & (upper_bound < network_rate)).alias(
            "worse_than_network"
        ),
    )


def lane_baseline_review(lifecycle: DataFrame) -> DataFrame:
    """Compute each lane's share of shipments within baseline, and its median and p90 transit times.

    Pricing and delay attribution both depend on the baseline, so a stale one distorts them.
    """
    lane_key = ["lane_id", "baseline_transit_days"]
    transit_times = materialize(
        lifecycle.select(*lane_key, durations.transit().alias("transit"))
    )
    counts = transit_times.groupBy(lane_key).agg(
        F.count("*").alias("shipments"),
        F.count_if(F.col("transit") <= durations.baseline()).alias("within"),
    )
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    return counts.join(
        compute_exact_quantiles(transit_times, lane_key, "transit", quantiles, HOUR),
        lane_key,
    ).select(
        *lane_key,
        "shipments",
        percent("within", "shipments").alias("within_baseline_pct"),
        ratio("median", F.lit(DAY)).alias("median_transit_days"),
        ratio("p90", F.lit(DAY)).alias("p90_transit_days"),
    )


def compute_direct_legs(lifecycle: DataFrame) -> DataFrame:
    """Compute ``direct_hours`` for the fastest lane used from each warehouse to each region.

    The duration is the warehouse's mean dwell time plus the lane's mean transit time, each rounded
    as in its mart. Lanes with a null or non-positive duration are excluded.
    """
    window = Window.partitionBy("warehouse_id")
    total_dwell = F.sum("dwell").over(window)
    timed_shipments = F.sum("timed_shipments").over(window)
    hours = totals.avg_transit_days() * 24 + duration_per(
        total_dwell, timed_shipments, HOUR
    )
    return (
        totals.aggregate_by(lifecycle, *_ROUTE_ENDPOINT_COLUMNS, "lane_id")
        .withColumn("hours", round_decimal(hours))
        .filter(F.col("hours") > 0)
        .groupBy(*_ROUTE_ENDPOINT_COLUMNS)
        .agg(F.min("hours").alias("direct_hours"))
    )


def find_fastest_relay_routes(legs: DataFrame) -> DataFrame:
    """Find the shortest path, in hours, from each warehouse to each reachable region.

    ``legs`` comes from ``compute_direct_legs``. A leg may be followed by one from any warehouse in
    its destination region. Each iteration self-joins the best routes so far, doubling the limit on
    the number of legs. Subpaths of a shortest path are also shortest paths, so once no route
    reaches the limit, no longer route can be faster.
    """
    routes = materialize(legs).withColumns(
        {"best_hours": F.col("direct_hours"), "legs": F.lit(1)}
    )
    leg_limit = max_legs_found = 1
    while max_legs_found == leg_limit:
        routes, max_legs_found = materialize_with_metric(
            _extend_routes(routes), F.max("legs")
        )
        leg_limit *= 2
    return routes.drop("origin_region")


def _extend_routes(routes: DataFrame) -> DataFrame:
    """Self-join routes and keep the fastest existing or combined route per warehouse and region."""
    best_route = F.min(F.struct("best_hours", "legs"))
    onward_routes = routes.groupBy(
        F.col("origin_region").alias("relay"),
        F.col("dest_region").alias("final_region"),
    ).agg(best_route.alias("onward"))
    extended_routes = routes.join(
        onward_routes, F.col("dest_region") == F.col("relay")
    ).select(
        "warehouse_id",
        "origin_region",
        F.col("final_region").alias("dest_region"),
        round_decimal(F.col("best_hours") + F.col("onward.best_hours")).alias(
            "best_hours"
        ),
        (F.col("legs") + F.col("onward.legs")).alias("legs"),
    )
    return (
        routes.unionByName(extended_routes, allowMissingColumns=True)
        .groupBy(*_ROUTE_ENDPOINT_COLUMNS)
        .agg(best_route.alias("best"), F.min("direct_hours").alias("direct_hours"))
        .select(*_ROUTE_ENDPOINT_COLUMNS, "best.*", "direct_hours")
    )


def _wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    return (centre - margin) / (trials + z * z), (centre + margin) / (trials + z * z)
