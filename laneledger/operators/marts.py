"""KPI marts: the lifecycle table aggregated by day, carrier, warehouse and lane.

Each mart takes one partial and one final aggregation, so skewed keys add no extra cost. Mart sizes
scale with the date range and the dimension tables, not the number of shipments.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY, date_of, year_month
from laneledger.functions.exact import duration_per, percent, ratio, round_decimal
from laneledger.operators import totals

_CARRIER = ("carrier_id", "carrier_name", "service_level", "sla_days")
_WAREHOUSE = ("warehouse_id", "warehouse_name", "origin_region")
_LANE = ("lane_id", "dest_region", "baseline_transit_days")

# The lifecycle columns that the four marts read.
INPUT_COLUMNS = ("order_ts", *_CARRIER, *_WAREHOUSE, *_LANE, *totals.INPUT_COLUMNS)


class Marts(NamedTuple):
    """The four KPI marts."""

    kpi_daily: DataFrame
    carrier_performance: DataFrame
    warehouse_performance: DataFrame
    lane_performance: DataFrame


def order_date() -> Column:
    """Return the order date, which is used as a shipment's reporting date."""
    return date_of("order_ts").alias("order_date")


def filter_has_carrier(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``carrier_id``, even if it isn't in the carriers table."""
    return df.dropna(subset="carrier_id")


def kpi_daily(lifecycle: DataFrame) -> DataFrame:
    """Compute KPIs by order date. A split order's units and value are counted once per shipment."""
    return daily_figures(totals.aggregate_by(lifecycle, order_date()))


def carrier_performance(lifecycle: DataFrame) -> DataFrame:
    """Compute KPIs by carrier. This is the only mart that excludes shipments without a carrier."""
    return _build_carrier_mart(totals.aggregate_by(lifecycle, *_CARRIER))


def warehouse_performance(lifecycle: DataFrame) -> DataFrame:
    """Compute KPIs by the order's warehouse."""
    return _build_warehouse_mart(totals.aggregate_by(lifecycle, *_WAREHOUSE))


def lane_performance(lifecycle: DataFrame) -> DataFrame:
    """Compute KPIs by lane and the order's warehouse. A lane used by two warehouses has two rows."""
    return _build_lane_mart(totals.aggregate_by(lifecycle, *_LANE, *_WAREHOUSE))


def compute_mart_totals(lifecycle: DataFrame) -> DataFrame:
    """Compute, in a single pass, the exact daily and route totals that feed all four marts."""
    route_columns = [*_CARRIER, *_WAREHOUSE, *_LANE]
    return (
        lifecycle.select("*", order_date())
        .groupingSets([["order_date"], route_columns], "order_date", *route_columns)
        .agg(*totals.row_aggregates(), (F.grouping("order_date") == 0).alias("is_day"))
    )


def update_mart_totals(
    mart_totals: DataFrame, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Update totals incrementally: subtract the lifecycle rows in ``old_df`` and add ``new_df``."""
    combined_df = mart_totals.unionByName(
        totals.negate(compute_mart_totals(old_df))
    ).unionByName(compute_mart_totals(new_df))
    grouped = combined_df.groupBy(
        "is_day", "order_date", *_CARRIER, *_WAREHOUSE, *_LANE
    )
    return (
        grouped.agg(*totals.rollup_aggregates())
        .filter(F.col("shipments") > 0)
        .to(mart_totals.schema)
    )


def all_marts(mart_totals: DataFrame) -> Marts:
    """Build the four marts from the materialized output of ``compute_mart_totals``."""

    def aggregate_routes_by(*keys: str) -> DataFrame:
        return (
            mart_totals.filter("NOT is_day")
            .groupBy(*keys)
            .agg(*totals.rollup_aggregates())
        )

    return Marts(
        daily_figures(mart_totals.filter("is_day")),
        _build_carrier_mart(aggregate_routes_by(*_CARRIER)),
        _build_warehouse_mart(aggregate_routes_by(*_WAREHOUSE)),
        _build_lane_mart(aggregate_routes_by(*_LANE, *_WAREHOUSE)),
    )


def kpi_drilldown(lifecycle: DataFrame) -> DataFrame:
    """Compute KPIs for all 16 grouping sets of month, warehouse, carrier and product category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1 respectively), which
    distinguishes a null carrier from the total for all carriers. Only the carrier can vary within
    an order, so two additive counts (orders and order-carrier pairs) give the exact distinct order
    count for every grouping set. The cube therefore expands a few pre-aggregated rows instead of
    every shipment.
    """
    dimensions = ["year_month", "warehouse_id", "carrier_id", "product_category"]
    with_month = lifecycle.withColumn("year_month", year_month("order_ts"))
    is_first_in_order = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("carrier_id")) == 1
    )
    base_totals = (
        totals.aggregate_by(with_month, "order_id", *dimensions)
        .withColumn("first_of_order", is_first_in_order)
        .groupBy(dimensions)
        .agg(
            *totals.rollup_aggregates(),
            F.count("*").alias("pairs"),
            F.count_if("first_of_order").alias("orders"),
        )
    )
    order_count = F.when(F.grouping("carrier_id") == 1, F.sum("orders")).otherwise(
        F.sum("pairs")
    )
    return (
        base_totals.cube(dimensions)
        .agg(
            *totals.rollup_aggregates(),
            order_count.alias("order_count"),
            F.grouping_id().alias("rolled_up"),
        )
        .select(
            F.col("rolled_up").cast("int"),
            *dimensions,
            "shipments",
            "order_count",
            totals.on_time_pct().alias("on_time_pct"),
            totals.avg_transit_days().alias("avg_transit_days"),
            round_decimal("spend").alias("shipping_spend"),
            round_decimal("penalties").alias("penalty_usd"),
        )
    )


def daily_figures(daily_totals: DataFrame) -> DataFrame:
    """Build the daily mart from totals aggregated by ``order_date``."""
    return daily_totals.select(
        "order_date",
        "shipments",
        "on_time_shipments",
        totals.on_time_pct().alias("on_time_pct"),
        totals.avg_transit_days().alias("avg_transit_days"),
        totals.avg_dwell_hours().alias("avg_dwell_hours"),
        round_decimal("spend").alias("daily_shipping_cost"),
        round_decimal("penalties").alias("daily_penalty_cost"),
        round_decimal(totals.total_cost()).alias("daily_total_cost"),
        F.col("units").alias("units_shipped"),
        round_decimal("revenue").alias("revenue_shipped"),
    )


def _build_carrier_mart(carrier_totals: DataFrame) -> DataFrame:
    return filter_has_carrier(carrier_totals).select(
        *_CARRIER,
        "shipments",
        "on_time_shipments",
        totals.on_time_pct().alias("on_time_pct"),
        totals.avg_transit_days().alias("avg_transit_days"),
        duration_per("breach", "shipments", DAY).alias("avg_breach_days"),
        ratio("spend", "shipments").alias("avg_shipping_cost"),
        round_decimal("spend", 0).alias("total_shipping_spend"),
        round_decimal("penalties", 0).alias("total_penalty_paid"),
        percent("penalties", "spend").alias("penalty_pct_of_spend"),
    )


def _build_warehouse_mart(warehouse_totals: DataFrame) -> DataFrame:
    return warehouse_totals.select(
        "warehouse_id",
        "warehouse_name",
        F.col("origin_region").alias("region"),
        "shipments",
        totals.avg_dwell_hours().alias("avg_dwell_hours"),
        totals.avg_transit_days().alias("avg_transit_days"),
        duration_per("fulfilment", "timed_shipments", DAY).alias(
            "avg_total_fulfilment_days"
        ),
        totals.on_time_pct().alias("on_time_pct"),
        round_decimal("penalties", 0).alias("total_penalty_paid"),
    )


def _build_lane_mart(lane_totals: DataFrame) -> DataFrame:
    excess_transit = F.col("transit") - durations.baseline().cast(
        "decimal(19,0)"
    ) * F.col("shipments")
    return lane_totals.select(
        "lane_id",
        F.col("warehouse_id").alias("origin_warehouse_id"),
        F.col("warehouse_name").alias("origin_warehouse"),
        "dest_region",
        "baseline_transit_days",
        "shipments",
        totals.avg_transit_days().alias("avg_transit_days"),
        duration_per(excess_transit, "shipments", DAY).alias("transit_drag_days"),
        totals.on_time_pct().alias("on_time_pct"),
        round_decimal("penalties", 0).alias("total_penalty_paid"),
    )
