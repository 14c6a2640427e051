"""Dashboard metrics. Unpartitioned windows in this module run only over aggregated mart rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import HOUR, SECOND
from laneledger.functions.exact import (
    duration_per,
    percent,
    ratio,
    round_decimal,
    percent_of_total,
)
from laneledger.operators import totals
from laneledger.operators.findings import headline_impact, monthly_otd_trend
from laneledger.operators.marts import Marts
from laneledger.operators.tables import union_all

_HEADLINE_MEASURES = (
    "total_shipments",
    "overall_otd_pct",
    "total_shipping_spend",
    "total_late_penalties",
    "penalty_pct_of_spend",
)
_WAREHOUSE_MEASURES = ("avg_dwell_hours", "on_time_pct", "avg_total_fulfilment_days")
_CARRIER_MEASURES = (
    "shipments",
    "on_time_pct",
    "avg_breach_days",
    "avg_shipping_cost",
    "total_penalty_paid",
)


def warehouse_vs_fleet(lifecycle: DataFrame) -> DataFrame:
    """Compare each warehouse's dwell time and on-time rate with the network's, which includes it."""
    columns = ("dwell", "timed_shipments", "on_time_shipments", "shipments")
    dwell, timed, on_time, shipments = (
        F.sum(name).over(Window.partitionBy()) for name in columns
    )
    # Scale both means to a common denominator. Use seconds so the products don't overflow.
    scaled_warehouse_mean = F.col("dwell") / SECOND * timed
    scaled_network_mean = dwell / SECOND * F.col("timed_shipments")
    return totals.aggregate_by(lifecycle, "warehouse_id").select(
        "warehouse_id",
        totals.avg_dwell_hours().alias("avg_dwell_hours"),
        duration_per(dwell, timed, HOUR).alias("fleet_dwell_hours"),
        percent(
            scaled_warehouse_mean - scaled_network_mean, scaled_network_mean, 1
        ).alias("dwell_gap_pct"),
        totals.on_time_pct().alias("on_time_pct"),
        percent(on_time, shipments).alias("fleet_on_time_pct"),
    )


def worst_warehouse_by_metric(warehouse_mart: DataFrame) -> DataFrame:
    """Return the worst warehouse for each of dwell time, on-time rate and fulfilment time."""
    value = F.col("value")
    score = F.when(F.col("metric") == "on_time_pct", value).otherwise(-value)
    worst = F.min_by(
        F.struct("warehouse_id", "warehouse_name", "value"),
        F.struct(score, "warehouse_id"),
    )
    return (
        warehouse_mart.unpivot(
            ["warehouse_id", "warehouse_name"], _WAREHOUSE_MEASURES, "metric", "value"
        )
        .filter(value.isNotNull())
        .groupBy("metric")
        .agg(worst.alias("worst"))
        .select("metric", "worst.*")
    )


def warehouse_penalty_share(warehouse_mart: DataFrame) -> DataFrame:
    """Compute each warehouse's share of total penalties and flag the top two."""
    rank = F.row_number().over(
        Window.orderBy(F.desc("total_penalty_paid"), "warehouse_id")
    )
    return warehouse_mart.select(
        "warehouse_id",
        "warehouse_name",
        F.col("total_penalty_paid").alias("penalty_usd"),
        percent_of_total("total_penalty_paid").alias("pct_of_total"),
        (rank <= 2).alias("top_two"),
    )


def lowest_otd_lanes(lane_mart: DataFrame, limit: int = 5) -> DataFrame:
    """Return the lanes with the lowest on-time rate, regardless of shipment volume."""
    worst_lanes = lane_mart.orderBy(
        "on_time_pct", "lane_id", "origin_warehouse_id"
    ).limit(limit)
    return worst_lanes.select(
        "lane_id",
        "origin_warehouse_id",
        "dest_region",
        "shipments",
        "on_time_pct",
        "total_penalty_paid",
    )


def carrier_premium(carrier_mart: DataFrame) -> DataFrame:
    """Compute each carrier's cost and on-time rate as multiples of the cheapest carrier's."""
    metrics = F.struct("avg_shipping_cost", "carrier_id", "on_time_pct")
    cheapest = F.col("cheapest")
    return carrier_mart.withColumn(
        "cheapest", F.min(metrics).over(Window.partitionBy())
    ).select(
        "carrier_id",
        "avg_shipping_cost",
        "on_time_pct",
        cheapest["carrier_id"].alias("cheapest_carrier_id"),
        ratio("avg_shipping_cost", cheapest["avg_shipping_cost"]).alias("cost_ratio"),
        ratio("on_time_pct", cheapest["on_time_pct"]).alias("otd_ratio"),
    )


def build_dashboard_metrics(marts: Marts, lifecycle: DataFrame) -> DataFrame:
    """Return all dashboard metrics in long format, one value per row.

    Page 1 is the executive summary, page 2 warehouse operations, page 3 carriers and lanes.
    """
    headline = headline_impact(lifecycle)
    trend = monthly_otd_trend(marts.kpi_daily)
    warehouses = marts.warehouse_performance
    carriers = marts.carrier_performance
    lanes = lowest_otd_lanes(marts.lane_performance).withColumnRenamed(
        "on_time_pct", "worst_lane_on_time_pct"
    )
    lane_key = F.concat_ws("/", "lane_id", "origin_warehouse_id")
    return union_all(
        [
            _unpivot_measures(1, headline, F.lit("ALL"), *_HEADLINE_MEASURES),
            _unpivot_measures(1, trend, F.col("year_month"), "otd_pct"),
            _unpivot_measures(
                1, warehouses, F.col("warehouse_id"), "total_penalty_paid"
            ),
            _unpivot_measures(
                2, warehouses, F.col("warehouse_id"), *_WAREHOUSE_MEASURES
            ),
            _unpivot_measures(3, carriers, F.col("carrier_id"), *_CARRIER_MEASURES),
            _unpivot_measures(3, lanes, lane_key, "worst_lane_on_time_pct"),
        ]
    )


def _unpivot_measures(
    page: int, df: DataFrame, member: Column, *measures: str
) -> DataFrame:
    values = [round_decimal(name).alias(name) for name in measures]
    return df.unpivot(member.alias("member"), values, "measure", "value").select(
        F.lit(page).alias("page"), "measure", "member", "value"
    )
