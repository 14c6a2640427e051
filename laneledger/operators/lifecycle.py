"""The lifecycle table: one validated, denormalized row per shipment, and the source of all KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY, HOUR, year_month
from laneledger.functions.exact import round_decimal, total
from laneledger.operators import totals
from laneledger.operators.journeys import MILESTONES, is_complete
from laneledger.operators.orders import join_orders
from laneledger.sources.network import Network

_COPIED_COLUMNS = (
    "shipment_id",
    "order_id",
    "order_ts",
    "product_category",
    "order_value",
    "units",
    "warehouse_id",
    "warehouse_name",
    "origin_region",
    "carrier_id",
    "carrier_name",
    "service_level",
    "sla_days",
    "lane_id",
    "dest_region",
    "baseline_transit_days",
    *MILESTONES.values(),
    "promised_delivery_ts",
    "actual_delivery_ts",
    "on_time_flag",
    "shipping_cost",
    "late_penalty_cost",
)


def with_complete_journey(shipments: DataFrame, journeys: DataFrame) -> DataFrame:
    """Keep shipments that have a complete journey and add their milestone timestamps."""
    return shipments.join(journeys.filter(is_complete()), "shipment_id")


def clean_shipments(
    completed_shipments: DataFrame, orders: DataFrame, network: Network
) -> DataFrame:
    """Filter ``with_complete_journey`` output to valid shipments, joined to orders and dimensions.

    Valid shipments have a known order, warehouse and lane, and were delivered after they were
    ordered. The carrier may be missing. The origin is the order's warehouse, but the destination
    comes from the lane.
    """
    return _with_network(_with_earlier_order(completed_shipments, orders), network)


def order_lifecycle(
    shipments: DataFrame, orders: DataFrame, journeys: DataFrame, network: Network
) -> DataFrame:
    """Return valid shipments with their durations and total cost. Flags are not recomputed."""
    # The table joined first is shuffled twice, so join orders before the wider journey rows.
    completed_shipments = with_complete_journey(
        _with_earlier_order(shipments, orders), journeys
    )
    return _with_network(completed_shipments, network).select(
        *_COPIED_COLUMNS,
        (durations.dwell() / HOUR).alias("warehouse_dwell_hours"),
        (durations.transit() / DAY).alias("transit_days"),
        (durations.fulfilment() / DAY).alias("total_fulfilment_days"),
        (durations.breach() / DAY).alias("sla_breach_days"),
        round_decimal(F.col("shipping_cost") + F.col("late_penalty_cost")).alias(
            "total_shipment_cost"
        ),
    )


def lifecycle_summary(lifecycle: DataFrame) -> DataFrame:
    """Return a one-row summary for verifying the lifecycle table. Spend here includes penalties."""
    return totals.aggregate_by(lifecycle).select(
        F.col("shipments").alias("total_shipments_clean"),
        totals.on_time_pct(scale=1).alias("on_time_pct"),
        totals.avg_transit_days().alias("avg_transit_days"),
        totals.avg_dwell_hours(scale=1).alias("avg_warehouse_dwell_hours"),
        round_decimal(totals.total_cost(), 0).alias("total_logistics_spend"),
        round_decimal("penalties", 0).alias("total_late_penalties"),
    )


def find_lifecycle_exclusions(
    shipments: DataFrame, orders: DataFrame, journeys: DataFrame, network: Network
) -> DataFrame:
    """Return shipments excluded from the lifecycle table, with the first reason that applies."""
    return (
        _with_exclusion_reason(shipments, orders, journeys, network)
        .filter(F.col("reason").isNotNull())
        .select(
            "shipment_id",
            "reason",
            F.zeroifnull("event_count").alias("event_count"),
            "late_penalty_cost",
        )
    )


def reconcile_marts(
    shipments: DataFrame, orders: DataFrame, journeys: DataFrame, network: Network
) -> DataFrame:
    """Break down each order month's billed shipments and penalties by which marts include them."""
    is_valid = F.col("reason").isNull()
    has_carrier = F.col("carrier_id").isNotNull()
    group_conditions = {
        "billed": F.lit(True),
        "excluded": ~is_valid,
        "no_carrier": is_valid & ~has_carrier,
        "carrier_mart": is_valid & has_carrier,
    }
    aggregates = []
    for name, condition in group_conditions.items():
        aggregates.append(F.count_if(condition).alias(f"{name}_shipments"))
        aggregates.append(
            total(F.when(condition, F.col("late_penalty_cost"))).alias(
                f"{name}_penalty"
            )
        )
    month = F.coalesce(year_month("order_ts"), F.lit("UNKNOWN")).alias("year_month")
    return (
        _with_exclusion_reason(shipments, orders, journeys, network)
        .groupBy(month)
        .agg(*aggregates)
    )


def _delivered_after_order() -> Column:
    return F.col("actual_delivery_ts") > F.col("order_ts")


def _with_earlier_order(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    return join_orders(shipments, orders.drop("dest_region")).filter(
        _delivered_after_order()
    )


def _with_network(shipments_with_orders: DataFrame, network: Network) -> DataFrame:
    warehouses = network.warehouses.withColumnRenamed("region", "origin_region")
    return (
        shipments_with_orders.join(warehouses, "warehouse_id")
        .join(network.lanes, "lane_id")
        .join(network.carriers, "carrier_id", "left")
    )


def _with_exclusion_reason(
    shipments: DataFrame, orders: DataFrame, journeys: DataFrame, network: Network
) -> DataFrame:
    """Add an exclusion ``reason`` to every shipment, null if and only if the shipment is valid."""
    warehouses = network.warehouses.select(
        "warehouse_id", F.lit(True).alias("known_warehouse")
    )
    lanes = network.lanes.select("lane_id", F.lit(True).alias("known_lane"))
    event_count = F.col("event_count")
    shipped_ts = F.col("shipped_ts")
    delivered_ts = F.col("delivered_ts")
    reason = (
        F.when(F.col("order_ts").isNull(), "UNKNOWN_ORDER")
        .when(F.col("known_warehouse").isNull(), "UNKNOWN_WAREHOUSE")
        .when(F.col("known_lane").isNull(), "UNKNOWN_LANE")
        .when(event_count.isNull(), "NO_EVENTS")
        .when(event_count < len(MILESTONES), "TOO_FEW_EVENTS")
        .when(event_count > len(MILESTONES), "TOO_MANY_EVENTS")
        .when(shipped_ts.isNull() | delivered_ts.isNull(), "MISSING_STAGE")
        .when(delivered_ts <= shipped_ts, "NOT_AFTER_SHIPPED")
        .when(~_delivered_after_order(), "NOT_AFTER_ORDER")
    )
    return (
        join_orders(shipments.join(journeys, "shipment_id", "left"), orders, "left")
        .join(warehouses, "warehouse_id", "left")
        .join(lanes, "lane_id", "left")
        .withColumn("reason", reason)
    )
