"""Recurring business reports and dashboard comparisons."""

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import dashboard, findings
from laneledger.plans.kpis import (
    mart_carrier_performance,
    mart_kpi_daily,
    mart_lane_performance,
    mart_warehouse_performance,
    order_lifecycle,
)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by on-time rate, highest first, with their penalty costs."""
    return findings.carrier_scorecard(mart_carrier_performance(spark, data_dir)).drop(
        "position"
    )


def warehouse_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouses by handling time, slowest first."""
    warehouse_mart = mart_warehouse_performance(spark, data_dir)
    return findings.warehouse_bottlenecks(warehouse_mart).drop("position")


def service_level_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and on-time rate across service levels."""
    carrier_mart = mart_carrier_performance(spark, data_dir)
    return findings.service_level_comparison(carrier_mart).drop("position")


def top_penalty_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lanes with the highest penalties."""
    return findings.top_penalty_lanes(mart_lane_performance(spark, data_dir)).drop(
        "position"
    )


def lane_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total penalties incurred by the worst 20% of lanes."""
    return findings.lane_pareto(mart_lane_performance(spark, data_dir)).drop("position")


def monthly_otd_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate and penalties by month."""
    return findings.monthly_otd_trend(mart_kpi_daily(spark, data_dir)).drop("position")


def headline_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide on-time rate, spend, penalties and annual penalty run rate."""
    return findings.headline_impact(order_lifecycle(spark, data_dir)).drop("position")


def warehouse_vs_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse's handling time and on-time rate with the network average."""
    return dashboard.warehouse_vs_fleet(order_lifecycle(spark, data_dir))


def worst_warehouse_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the worst warehouse for each of handling time, on-time rate and fulfilment time."""
    return dashboard.worst_warehouse_by_metric(
        mart_warehouse_performance(spark, data_dir)
    )


def warehouse_penalty_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's share of total penalties."""
    return dashboard.warehouse_penalty_share(
        mart_warehouse_performance(spark, data_dir)
    )


def lowest_otd_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lanes with the lowest on-time rate."""
    return dashboard.lowest_otd_lanes(mart_lane_performance(spark, data_dir))


def carrier_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's price and on-time rate with those of the cheapest carrier."""
    return dashboard.carrier_premium(mart_carrier_performance(spark, data_dir))
