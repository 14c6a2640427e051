"""Entry points for running the batch jobs on a directory of Parquet tables.

Each job publishes to the store at ``target``. If ``target`` is omitted, the job performs a dry
run against a scratch store that exists for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from laneledger.jobs import corrections, drops, load, reporting
from laneledger.operators import marts, profiling, updates
from laneledger.operators.lifecycle import order_lifecycle
from laneledger.operators.tables import union_all
from laneledger.plans.dataset import Dataset
from laneledger.sources.extracts import (
    CORRUPT_RECORD_COLUMN,
    get_extract_path,
    read_extract,
)
from laneledger.sources.schema import ORDERS
from laneledger.sources.scratch import (
    open_persistent_store,
    materialize,
    create_scratch_store,
)
from laneledger.sources.store import Store


def build_reporting_layer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the lifecycle table with unrepaired on-time flags and return a summary."""
    with _store(spark, target).transaction() as tx:
        return reporting.build_reporting_layer(
            tx, Dataset(spark, data_dir).unrepaired_lifecycle
        )


def remediate_flags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write shipments to the store, repair their on-time flags and return the updated table."""
    store = _store(spark, target)
    with store.transaction() as tx:
        tx.replace("shipments", Dataset(spark, data_dir).shipments)
        corrections.reset_updates(tx)
    with store.transaction() as tx:
        reporting.remediate_flags(tx)
    return store.read("shipments")


def build_kpi_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the four KPI marts and return their row counts."""
    store = _store(spark, target)
    with store.transaction() as tx:
        row_counts = reporting.build_kpi_marts(tx, Dataset(spark, data_dir).lifecycle)
    store.publish_as_files(reporting.MART_TABLES)
    return row_counts


def strategic_findings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the marts and the seven findings, and return the findings' key metrics."""
    lifecycle = _build_kpi_input(spark, data_dir)
    with _store(spark, target).transaction() as tx:
        reporting.build_kpi_marts(tx, lifecycle)
        return reporting.publish_findings(tx, lifecycle)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the marts, then publish and return the metrics for the three dashboard pages."""
    lifecycle = _build_kpi_input(spark, data_dir)
    with _store(spark, target).transaction() as tx:
        reporting.build_kpi_marts(tx, lifecycle)
        return reporting.refresh_dashboard(tx, lifecycle)


def export_csv_extracts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the six tables as CSV and read the orders back with timestamps as raw strings."""
    with _store(spark, target).transaction() as tx:
        export_dir = load.export_extracts(tx, Dataset(spark, data_dir).extracts())
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name == "order_ts" else f
            for f in ORDERS.schema
        ]
    )
    return read_extract(spark, get_extract_path(export_dir, ORDERS), read_schema).drop(
        CORRUPT_RECORD_COLUMN
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid lines from the landing drops, each with its rejection reason."""
    with _store(spark, target).transaction() as tx:
        return drops.quarantine_bad_lines(
            tx, Dataset(spark, data_dir).read("landing_lines")
        )


def load_landing_drops(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load landing drops that pass validation, reject the rest and report the status of each."""
    data = Dataset(spark, data_dir)
    with _store(spark, target).transaction() as tx:
        return drops.load_drops(tx, data.read("landing_lines"), data.network)


def load_error_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the file, line, column and value of every validation error in the rejected drops."""
    data = Dataset(spark, data_dir)
    with _store(spark, target).transaction() as tx:
        return drops.report_validation_errors(
            tx, data.read("landing_lines"), data.network
        )


def publish_named_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the marts to fixed paths, republish after corrections and profile the output files.

    Each mart is written to ``<target>/<mart>.parquet``. The default location is Spark's warehouse.
    """
    data = Dataset(spark, data_dir)
    store = open_persistent_store(spark, target, "marts")
    corrected = updates.apply_updates(data.shipments, data.read("shipment_updates"))
    for shipments in (data.shipments, corrected):
        with store.transaction() as tx:
            lifecycle = order_lifecycle(
                shipments, data.orders, data.journeys, data.network
            )
            reporting.build_kpi_marts(tx, lifecycle)
        store.publish_as_files(reporting.MART_TABLES)
    return union_all(
        profiling.compute_column_totals(
            name, spark.read.parquet(store.named_file(name))
        )
        for name in reporting.MART_TABLES
    )


def shipment_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 shipment history, with a validity interval for each version."""
    data = Dataset(spark, data_dir)
    with _store(spark, target).transaction() as tx:
        return corrections.write_history(
            tx, data.shipments, data.read("shipment_updates")
        )


def _store(spark: SparkSession, target: str | None) -> Store:
    return Store(spark, target) if target else create_scratch_store(spark, "dry-run")


def _build_kpi_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize only the columns the marts and headline KPIs need, so the joins run once."""
    return materialize(Dataset(spark, data_dir).lifecycle.select(*marts.INPUT_COLUMNS))
