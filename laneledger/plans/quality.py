"""Data quality reports for the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import constraints, landing, orders, profiling, quality
from laneledger.plans.dataset import Dataset
from laneledger.sources.schema import ORDERS

# Expected number of failing rows per data quality rule; unlisted rules default to zero.
KNOWN_DEFECTS = {"T1": 8, "T2": 10, "T3": 6, "T4": 12}


def orders_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, keeping the earliest version of each."""
    return Dataset(spark, data_dir).orders


def dq_report(
    spark: SparkSession,
    data_dir: str,
    expected_failures: Mapping[str, int] = KNOWN_DEFECTS,
) -> DataFrame:
    """Evaluate the seven data quality rules against their expected failure counts."""
    data = Dataset(spark, data_dir)
    return quality.build_quality_report(
        data.orders, data.shipments, data.events, expected_failures
    )


def dq_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders and classify them as exact duplicates or conflicting versions."""
    return orders.find_duplicate_orders(Dataset(spark, data_dir).read("raw_orders"))


def dq_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scanned IDs with no matching shipment."""
    data = Dataset(spark, data_dir)
    return quality.find_orphan_events(data.events, data.shipments)


def dq_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs whose delivered scan precedes their shipped scan."""
    return quality.find_out_of_order_scans(Dataset(spark, data_dir).events)


def dq_shipment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments that fail a data quality rule before or after on-time flag repair."""
    data = Dataset(spark, data_dir)
    return quality.find_shipment_failures(data.shipments, data.orders)


def flag_repair_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the on-time flags that a repair would change."""
    return quality.preview_flag_repair(Dataset(spark, data_dir).shipments)


def flag_repair_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate the on-time flag rule against the repaired shipments."""
    return quality.recheck_flags(
        quality.repair_flags(Dataset(spark, data_dir).shipments)
    )


def raw_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the shipments before any cleaning."""
    return quality.summarize_raw_shipments(Dataset(spark, data_dir).shipments)


def fact_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every column of the three fact tables."""
    data = Dataset(spark, data_dir)
    table_names = ("raw_orders", "shipments", "stage_events")
    return profiling.profile_columns({name: data.read(name) for name in table_names})


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of the canonical region, category and stage values."""
    data = Dataset(spark, data_dir)
    columns = [
        ("raw_orders", "dest_region"),
        ("raw_orders", "product_category"),
        ("stage_events", "stage"),
    ]
    return profiling.spelling_variants(
        {name: data.read(name) for name, _ in columns}, columns
    )


def base_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each declared constraint after deduplicating orders."""
    data = Dataset(spark, data_dir)
    return constraints.build_constraint_report(
        data.extracts() | {"orders": data.orders}
    )


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order files in all landing drops and return the valid lines as typed rows."""
    lines = Dataset(spark, data_dir).read("landing_lines")
    return landing.select_valid_rows(landing.parse_file(lines, ORDERS))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and foreign key violations in each landing drop."""
    data = Dataset(spark, data_dir)
    return landing.count_constraint_violations(data.read("landing_lines"), data.network)
