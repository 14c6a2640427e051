"""Reports for root cause analysis of late deliveries."""

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import (
    carriers,
    delays,
    lanes,
    priorities,
    scans,
    unfinished,
    warehouses,
)
from laneledger.plans.dataset import Dataset


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stage transitions in the scan log and their durations."""
    data = Dataset(spark, data_dir)
    return scans.compute_stage_transitions(data.events, data.shipments)


def journey_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct shipment stage sequences and how often each was delivered late."""
    data = Dataset(spark, data_dir)
    return scans.compute_journey_variants(data.events, data.shipments)


def clock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose scan timestamps do not match their order or shipment records."""
    data = Dataset(spark, data_dir)
    return scans.find_timestamp_mismatches(data.shipments, data.orders, data.journeys)


def heavy_scan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: IDs that account for more than 0.1% of all scans."""
    return scans.find_hot_scan_ids(Dataset(spark, data_dir).events)


def approx_active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct parcels scanned per day and over trailing 7-day and 28-day windows."""
    return scans.estimate_active_shipments(Dataset(spark, data_dir).events)


def undelivered_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scanned parcels with no shipment record by last stage and time since last scan."""
    data = Dataset(spark, data_dir)
    return unfinished.summarize_undelivered_parcels(data.events, data.shipments)


def delivery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's delivered share by day, accounting for in-flight parcels."""
    data = Dataset(spark, data_dir)
    return unfinished.compute_delivery_curves(data.events, data.shipments)


def fix_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank slow warehouses and lanes by potential savings in late penalties."""
    return priorities.fix_priorities(Dataset(spark, data_dir).lifecycle)


def stage_duration_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile duration of each journey leg by warehouse."""
    return warehouses.compute_stage_duration_stats(Dataset(spark, data_dir).lifecycle)


def warehouse_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's end-of-day shipment backlog."""
    return warehouses.compute_daily_warehouse_backlog(
        Dataset(spark, data_dir).lifecycle
    )


def carrier_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's peak number of parcels concurrently in transit."""
    return carriers.carrier_peak_load(Dataset(spark, data_dir).lifecycle)


def rolling_carrier_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's on-time rate over a rolling four-week window."""
    return carriers.rolling_carrier_otd(Dataset(spark, data_dir).lifecycle)


def otd_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly on-time rate changes into carrier performance and volume mix effects."""
    return carriers.otd_change_breakdown(Dataset(spark, data_dir).lifecycle)


def sla_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each carrier's on-time rate and penalties under SLAs of 1 to 14 days."""
    return carriers.sla_what_if(Dataset(spark, data_dir).lifecycle)


def approx_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transit time by carrier and month."""
    return carriers.transit_percentiles(Dataset(spark, data_dir).lifecycle)


def best_carrier_per_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost carrier for each lane, including penalties."""
    return lanes.find_best_carrier_per_lane(Dataset(spark, data_dir).lifecycle)


def lane_otd_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each lane's on-time rate is significantly below the network rate."""
    return lanes.compute_lane_otd_confidence(Dataset(spark, data_dir).lifecycle)


def lane_baseline_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lane's baseline transit time with its actual transit times."""
    return lanes.lane_baseline_review(Dataset(spark, data_dir).lifecycle)


def relay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest route from each warehouse to each region, allowing multi-hop routes."""
    return lanes.find_fastest_relay_routes(
        lanes.compute_direct_legs(Dataset(spark, data_dir).lifecycle)
    )


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute penalties to an infeasible SLA, slow handling or slow transit."""
    return delays.attribute_delays(Dataset(spark, data_dir).lifecycle)


def transit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with unusually long transit times for their lane and carrier."""
    return delays.find_transit_outliers(Dataset(spark, data_dir).lifecycle)


def disruption_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group slow weeks on related routes into incidents, with the total cost of each."""
    return delays.group_disruption_incidents(
        delays.find_slow_weeks(Dataset(spark, data_dir).lifecycle)
    )
