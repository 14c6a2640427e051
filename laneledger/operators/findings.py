"""Standard business reports (findings) built from the marts.

Findings use the marts' rounded values as is, so that the two stay consistent. Unpartitioned windows
run only over mart rows, never over shipments. Each finding is sorted and has a ``position`` column
that preserves the sort order after it is written.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import SECOND, YEAR, elapsed_seconds, year_month
from laneledger.functions.columns import ColumnOrName
from laneledger.functions.exact import (
    mean,
    percent,
    ratio,
    round_decimal,
    percent_of_total,
    total,
)
from laneledger.operators import totals
from laneledger.operators.marts import Marts
from laneledger.operators.tables import union_all

# (label column, key metric column) for each finding. Single-row findings have no label column.
_KEY_METRICS = {
    "carrier_scorecard": ("carrier_name", "otd_pct"),
    "warehouse_bottlenecks": ("warehouse_name", "avg_dwell_hours"),
    "service_level_comparison": ("service_level", "avg_otd_pct"),
    "top_penalty_lanes": ("origin_warehouse", "penalty_usd"),
    "lane_pareto": ("lane_group", "penalty_usd"),
    "monthly_otd_trend": ("year_month", "otd_pct"),
    "headline_impact": (None, "annualized_penalty_run_rate"),
}


def carrier_scorecard(carrier_mart: DataFrame) -> DataFrame:
    """Rank carriers by on-time rate, highest first. Early deliveries lower ``avg_days_late``."""
    return _with_rank(carrier_mart, F.desc("on_time_pct"), "carrier_id").select(
        "position",
        "carrier_name",
        "service_level",
        "shipments",
        F.col("on_time_pct").alias("otd_pct"),
        F.col("avg_breach_days").alias("avg_days_late"),
        F.col("total_penalty_paid").alias("penalty_usd"),
        F.col("penalty_pct_of_spend").alias("penalty_pct"),
    )


def warehouse_bottlenecks(warehouse_mart: DataFrame) -> DataFrame:
    """Rank warehouses by average dwell time, descending with nulls first."""
    slowest_first = F.desc_nulls_first("avg_dwell_hours")
    return _with_rank(warehouse_mart, slowest_first, "warehouse_id").drop(
        "warehouse_id"
    )


def service_level_comparison(carrier_mart: DataFrame) -> DataFrame:
    """Compare cost and on-time rate by service level, using unweighted averages across carriers."""
    service_levels = carrier_mart.groupBy("service_level").agg(
        F.count("*").alias("carriers"),
        F.sum("shipments").alias("total_shipments"),
        mean("on_time_pct").alias("avg_otd_pct"),
        mean("avg_shipping_cost").alias("avg_cost_per_shipment"),
        total("total_penalty_paid", 0).alias("total_penalty_paid"),
    )
    return _with_rank(
        service_levels, F.desc("avg_otd_pct"), F.asc_nulls_last("service_level")
    )


def top_penalty_lanes(lane_mart: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` lanes by penalty, with their share of penalties across all lanes."""
    return (
        _with_rank(lane_mart, *_lane_penalty_sort_order())
        .select(
            "position",
            "origin_warehouse",
            "dest_region",
            "shipments",
            "avg_transit_days",
            F.col("transit_drag_days").alias("days_over_baseline"),
            "on_time_pct",
            F.col("total_penalty_paid").alias("penalty_usd"),
            percent_of_total("total_penalty_paid").alias("pct_of_total_penalty"),
        )
        .filter(F.col("position") <= count)
    )


def lane_pareto(lane_mart: DataFrame, buckets: int = 5) -> DataFrame:
    """Split lanes into ``buckets`` equal groups by penalty and compare the top one to the rest."""
    top_share = round(100 / buckets)
    bucket = F.ntile(buckets).over(Window.orderBy(*_lane_penalty_sort_order()))
    group_label = F.when(bucket == 1, f"Top {top_share}% of lanes (worst)").otherwise(
        f"Other {100 - top_share}% of lanes"
    )
    group_totals = (
        lane_mart.withColumn("lane_group", group_label)
        .groupBy("lane_group")
        .agg(
            F.count("*").alias("lane_count"),
            total("total_penalty_paid", 0).alias("penalty_usd"),
        )
        .withColumn("pct_of_total", percent_of_total("penalty_usd", scale=1))
    )
    return _with_rank(group_totals, F.desc("penalty_usd"), "lane_group")


def monthly_otd_trend(daily_mart: DataFrame) -> DataFrame:
    """Compute the volume-weighted on-time rate and total penalties by month."""
    monthly_totals = daily_mart.groupBy(
        year_month("order_date").alias("year_month")
    ).agg(
        F.sum("shipments").alias("shipments"),
        percent(F.sum("on_time_shipments"), F.sum("shipments")).alias("otd_pct"),
        total("daily_penalty_cost", 0).alias("monthly_penalty"),
    )
    return _with_rank(monthly_totals, "year_month")


def headline_impact(lifecycle: DataFrame) -> DataFrame:
    """Return one row of network-wide KPIs, with penalties annualized from the order period."""
    period_seconds = elapsed_seconds(F.min("order_ts"), F.max("order_ts")).alias(
        "seconds"
    )
    run_rate = ratio(F.col("penalties") * (YEAR // SECOND), "seconds", 0)
    return lifecycle.agg(*totals.row_aggregates(), period_seconds).select(
        F.lit(1).alias("position"),
        F.col("shipments").alias("total_shipments"),
        totals.on_time_pct(scale=1).alias("overall_otd_pct"),
        round_decimal("spend", 0).alias("total_shipping_spend"),
        round_decimal("penalties", 0).alias("total_late_penalties"),
        percent("penalties", "spend", 1).alias("penalty_pct_of_spend"),
        run_rate.alias("annualized_penalty_run_rate"),
    )


def build_all_findings(marts: Marts, lifecycle: DataFrame) -> dict[str, DataFrame]:
    """Build all seven findings, keyed by name."""
    return {
        "carrier_scorecard": carrier_scorecard(marts.carrier_performance),
        "warehouse_bottlenecks": warehouse_bottlenecks(marts.warehouse_performance),
        "service_level_comparison": service_level_comparison(marts.carrier_performance),
        "top_penalty_lanes": top_penalty_lanes(marts.lane_performance),
        "lane_pareto": lane_pareto(marts.lane_performance),
        "monthly_otd_trend": monthly_otd_trend(marts.kpi_daily),
        "headline_impact": headline_impact(lifecycle),
    }


def summarize_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Union the key metric from every row of the given findings into one table."""

    def select_key_metric(name: str) -> DataFrame:
        label_column, metric_column = _KEY_METRICS[name]
        return findings[name].select(
            F.lit(name).alias("finding"),
            "position",
            (F.col(label_column) if label_column else F.lit("ALL")).alias("label"),
            round_decimal(metric_column).alias("value"),
        )

    return union_all(map(select_key_metric, findings))


def _lane_penalty_sort_order() -> list[ColumnOrName]:
    return [F.desc("total_penalty_paid"), "lane_id", "origin_warehouse_id"]


def _with_rank(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.select(position.alias("position"), "*").orderBy("position")
