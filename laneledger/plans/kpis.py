"""Reports for the order lifecycle table and the KPI marts derived from it."""

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import journeys, lifecycle, marts, updates
from laneledger.plans.dataset import Dataset


def event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot scan events into milestone timestamps per shipment, including incomplete journeys."""
    data = Dataset(spark, data_dir)
    return journeys.build_shipment_journeys(data.events, data.shipments)


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per shipment, with its order, route, milestones and durations."""
    return Dataset(spark, data_dir).lifecycle


def lifecycle_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipments excluded from the lifecycle table, with the reason for each."""
    data = Dataset(spark, data_dir)
    return lifecycle.find_lifecycle_exclusions(
        data.shipments, data.orders, data.journeys, data.network
    )


def mart_kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, on-time rate, journey durations, cost and revenue by order date."""
    return marts.kpi_daily(order_lifecycle(spark, data_dir))


def mart_carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, on-time rate, spend and penalties by carrier."""
    return marts.carrier_performance(order_lifecycle(spark, data_dir))


def mart_warehouse_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate handling time, transit time, on-time rate and penalties by warehouse."""
    return marts.warehouse_performance(order_lifecycle(spark, data_dir))


def mart_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transit time versus baseline, on-time rate and penalties by lane."""
    return marts.lane_performance(order_lifecycle(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly billed shipments and penalties, split by which marts include them."""
    data = Dataset(spark, data_dir)
    return lifecycle.reconcile_marts(
        data.shipments, data.orders, data.journeys, data.network
    )


def kpi_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube over month, warehouse, carrier and product category."""
    return marts.kpi_drilldown(order_lifecycle(spark, data_dir))


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly KPIs before and after the pending shipment updates."""
    data = Dataset(spark, data_dir)
    return updates.kpi_restatement(
        data.shipments,
        data.read("shipment_updates"),
        data.orders,
        data.journeys,
        data.network,
    )
