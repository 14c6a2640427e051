"""Publish the order lifecycle table, the KPI marts and the reports derived from them."""

from pyspark.sql import DataFrame

from laneledger.functions.delivery import REPAIRED_FLAG
from laneledger.operators.dashboard import build_dashboard_metrics
from laneledger.operators.findings import build_all_findings, summarize_findings
from laneledger.operators.lifecycle import lifecycle_summary
from laneledger.operators.marts import (
    Marts,
    all_marts,
    update_mart_totals,
    compute_mart_totals,
)
from laneledger.operators.quality import (
    preview_flag_repair,
    recheck_flags,
    repair_flags,
)
from laneledger.operators.tables import count_table_rows
from laneledger.sources.store import Snapshot, Transaction

LIFECYCLE_TABLE = "order_lifecycle"
MART_TABLES = tuple(f"mart_{name}" for name in Marts._fields)
_MART_TOTALS_TABLE = "mart_totals"


def build_reporting_layer(tx: Transaction, lifecycle: DataFrame) -> DataFrame:
    """Write the lifecycle table, register it as a temp view, then write and return its summary."""
    published_df = tx.replace(LIFECYCLE_TABLE, lifecycle)
    published_df.createOrReplaceTempView(LIFECYCLE_TABLE)
    return tx.replace("lifecycle_summary", lifecycle_summary(published_df))


def remediate_flags(tx: Transaction) -> DataFrame:
    """Repair the stored shipment flags, save a preview and return the post-repair check.

    The lifecycle table, if present, holds the same flags and dates. From the same commit onward
    its flags are repaired on read, which avoids a join or a rewrite.
    """
    shipments_df = tx.read_in_bulk("shipments")
    preview_df = preview_flag_repair(shipments_df)
    written_tables = tx.replace_all(
        {"shipments": repair_flags(shipments_df), "flag_repair_preview": preview_df}
    )
    if LIFECYCLE_TABLE in tx:
        tx.derive(
            LIFECYCLE_TABLE, "on_time_flag", REPAIRED_FLAG
        ).createOrReplaceTempView(LIFECYCLE_TABLE)
    return tx.replace("flag_repair_recheck", recheck_flags(written_tables["shipments"]))


def build_kpi_marts(tx: Transaction, lifecycle: DataFrame) -> DataFrame:
    """Replace the four marts and return their row counts.

    Flags are repaired first in case the repair stage hasn't run yet. Each mart is written as one
    file, sorted by its first column for lookups by date or id.
    """
    return _write_marts(tx, compute_mart_totals(repair_flags(lifecycle)))


def update_kpi_marts(
    tx: Transaction, removed_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Incrementally update the marts from removed and added lifecycle rows with repaired flags."""
    return _write_marts(
        tx, update_mart_totals(tx.read(_MART_TOTALS_TABLE), removed_df, added_df)
    )


def _write_marts(tx: Transaction, totals_df: DataFrame) -> DataFrame:
    marts = (
        mart_df.coalesce(1).sortWithinPartitions(mart_df.columns[0])
        for mart_df in all_marts(tx.replace(_MART_TOTALS_TABLE, totals_df))
    )
    return count_table_rows(tx.replace_all(dict(zip(MART_TABLES, marts)))).toDF(
        "mart", "rows"
    )


def read_marts(snapshot: Snapshot) -> Marts:
    """Read the four marts from a snapshot."""
    return Marts(*map(snapshot.read, MART_TABLES))


def publish_findings(tx: Transaction, lifecycle: DataFrame) -> DataFrame:
    """Write each of the seven findings to its own table and return their summary."""
    return summarize_findings(
        tx.replace_all(build_all_findings(read_marts(tx), lifecycle))
    )


def refresh_dashboard(tx: Transaction, lifecycle: DataFrame) -> DataFrame:
    """Rebuild and return the dashboard metrics table from the stored marts and the lifecycle."""
    metrics_df = build_dashboard_metrics(read_marts(tx), lifecycle)
    return tx.replace("dashboard_figures", metrics_df.coalesce(1))
