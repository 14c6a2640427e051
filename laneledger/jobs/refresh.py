"""Full refresh pipeline: build validated tables, marts and findings from six CSV extracts."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.functions.clock import year_month
from laneledger.functions.exact import round_decimal, total
from laneledger.jobs import reporting
from laneledger.jobs.load import load_star_schema
from laneledger.operators.journeys import pivot_journeys
from laneledger.operators.lifecycle import order_lifecycle
from laneledger.operators.orders import join_orders
from laneledger.operators.quality import resolve_expected_failures, build_quality_report
from laneledger.operators.tables import union_all
from laneledger.session import scale_shuffle_partitions
from laneledger.sources.extracts import get_extract_path
from laneledger.sources.files import SharedPath
from laneledger.sources.network import Network
from laneledger.sources.schema import STAR_SCHEMA
from laneledger.sources.store import Snapshot, Store, Transaction

logger = logging.getLogger(__name__)

STAGES = ("load", "lifecycle", "quality", "repair", "marts", "findings")

# Shipment count, on-time count and penalty columns for each published table.
_CONTROL_COLUMNS = {
    "shipments": (None, "on_time_flag", "late_penalty_cost"),
    "order_lifecycle": (None, "on_time_flag", "late_penalty_cost"),
    "mart_kpi_daily": ("shipments", "on_time_shipments", "daily_penalty_cost"),
    "mart_carrier_performance": (
        "shipments",
        "on_time_shipments",
        "total_penalty_paid",
    ),
    "mart_warehouse_performance": ("shipments", None, "total_penalty_paid"),
    "mart_lane_performance": ("shipments", None, "total_penalty_paid"),
}


def full_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    expected_failures: Mapping[str, int] | None = None,
    line_breaks: bool = True,
    until: str = STAGES[-1],
) -> Snapshot:
    """Rebuild everything in the store at ``target`` from the extracts in ``source``.

    Each stage commits its tables and its completion checkpoint atomically. A refresh that failed,
    or was stopped early with ``until``, resumes at the next stage if its inputs are unchanged.
    Any other run starts from the load stage. Data quality failures don't stop the refresh; a
    constraint violation raises ``LoadRejected`` and leaves the store unchanged.
    Each mart is also copied to ``<target>/<mart>.parquet`` for downstream tools.
    """
    stage_funcs = {"load": lambda tx: load_star_schema(tx, source, line_breaks)}
    stage_funcs |= _build_post_load_stages(expected_failures)
    store = Store(spark, target)
    inputs = {
        "extracts": _fingerprint_extracts(spark, source),
        "expected": resolve_expected_failures(expected_failures),
    }
    completed_stages = _get_completed_stages(store.snapshot(), inputs)
    for stage in STAGES[len(completed_stages) : STAGES.index(until) + 1]:
        logger.info("refreshing %s: %s", target, stage)
        with store.transaction() as tx:
            stage_funcs[stage](tx)
            completed_stages.append(stage)
            tx.notes["refresh"] = {"inputs": inputs, "finished": completed_stages}
    if "marts" in completed_stages:
        store.publish_as_files(reporting.MART_TABLES)
    return store.snapshot()


def rerun_stages(
    spark: SparkSession,
    target: str,
    first_stage: str = STAGES[1],
    last_stage: str = STAGES[-1],
    *,
    expected_failures: Mapping[str, int] | None = None,
) -> Snapshot:
    """Rerun post-load stages on the stored tables to propagate corrections to the marts.

    All stages publish in a single commit. A stage with a missing input table raises
    ``MissingTableError`` and leaves the store unchanged.
    """
    stages = STAGES[STAGES.index(first_stage) : STAGES.index(last_stage) + 1]
    stage_funcs = _build_post_load_stages(expected_failures)
    store = Store(spark, target)
    if not stages or first_stage not in stage_funcs:
        raise ValueError(
            f"{first_stage} to {last_stage} is not a run of the stages {', '.join(stage_funcs)}"
        )
    with store.transaction() as tx:
        for stage in stages:
            logger.info("refreshing %s: %s", target, stage)
            stage_funcs[stage](tx)
        # Clear the checkpoint: an incomplete refresh can't resume once its outputs have changed.
        tx.notes.pop("refresh", None)
    if "marts" in stages:
        store.publish_as_files(reporting.MART_TABLES)
    return store.snapshot()


def get_published_metrics(snapshot: Snapshot) -> DataFrame:
    """Return each mart row's count, on-time rate and penalties, and each rule's bad row count."""

    def select_metrics(name: str, key_cols: list[str]) -> DataFrame:
        return snapshot.read(name).select(
            F.lit(name).alias("table_name"),
            F.concat_ws("/", *key_cols).alias("member"),
            F.col("shipments").alias("row_count"),
            "on_time_pct",
            round_decimal(_CONTROL_COLUMNS[name][2]).alias("penalty_usd"),
        )

    mart_keys = (
        ["order_date"],
        ["carrier_id"],
        ["warehouse_id"],
        ["lane_id", "origin_warehouse_id"],
    )
    quality_df = snapshot.read("dq_report").select(
        F.lit("dq_report"), "test_id", "bad_rows"
    )
    marts_df = union_all(map(select_metrics, reporting.MART_TABLES, mart_keys))
    return marts_df.unionByName(
        quality_df.toDF(*marts_df.columns[:3]), allowMissingColumns=True
    )


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return each table's row, shipment, on-time and penalty totals for reconciliation."""

    def compute_totals(name: str) -> DataFrame:
        shipments_col, on_time_col, penalty_col = _CONTROL_COLUMNS[name]
        shipment_count = (
            F.zeroifnull(F.sum(shipments_col)) if shipments_col else F.count("*")
        )
        on_time_count = (
            F.zeroifnull(F.sum(on_time_col))
            if on_time_col
            else F.lit(None).cast("bigint")
        )
        return snapshot.read_in_bulk(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            shipment_count.alias("shipments"),
            on_time_count.alias("on_time_shipments"),
            total(penalty_col).alias("penalty_usd"),
        )

    return union_all(map(compute_totals, _CONTROL_COLUMNS))


def monthly_control_totals(snapshot: Snapshot) -> DataFrame:
    """Aggregate the daily mart by month, with the count of repaired flags per order month."""
    repair_counts_df = (
        join_orders(snapshot.read("flag_repair_preview"), snapshot.read("orders"))
        .groupBy(year_month("order_ts").alias("year_month"))
        .agg(F.count("*").alias("flags_repaired"))
    )
    return (
        snapshot.read("mart_kpi_daily")
        .groupBy(year_month("order_date").alias("year_month"))
        .agg(
            F.count("*").alias("days"),
            F.sum("shipments").alias("shipments"),
            F.sum("on_time_shipments").alias("on_time_shipments"),
            F.sum("units_shipped").alias("units_shipped"),
            total("daily_penalty_cost").alias("penalty_usd"),
        )
        .join(repair_counts_df, "year_month", "left")
        .fillna(0, "flags_repaired")
    )


def _build_post_load_stages(
    expected_failures: Mapping[str, int] | None,
) -> dict[str, Callable[[Transaction], object]]:
    return {
        "lifecycle": _build_lifecycle,
        "quality": lambda tx: _report_quality(tx, expected_failures),
        "repair": reporting.remediate_flags,
        "marts": lambda tx: reporting.build_kpi_marts(
            tx, tx.read(reporting.LIFECYCLE_TABLE)
        ),
        "findings": lambda tx: reporting.publish_findings(
            tx, tx.read(reporting.LIFECYCLE_TABLE)
        ),
    }


def _build_lifecycle(tx: Transaction) -> None:
    with _fact_join_context(tx) as (orders_df, shipments_df, events_df):
        journeys_df = pivot_journeys(events_df)
        network = Network.read(tx.read)
        reporting.build_reporting_layer(
            tx, order_lifecycle(shipments_df, orders_df, journeys_df, network)
        )


def _report_quality(
    tx: Transaction, expected_failures: Mapping[str, int] | None
) -> None:
    with _fact_join_context(tx) as tables:
        tx.replace("dq_report", build_quality_report(*tables, expected_failures))


@contextmanager
def _fact_join_context(tx: Transaction) -> Iterator[list[DataFrame]]:
    """Yield orders, shipments and stage events, with shuffle partitions sized for joining them."""
    table_names = ("orders", "shipments", "stage_events")
    with scale_shuffle_partitions(tx.spark, sum(map(tx.count_at_most, table_names))):
        yield [tx.read_in_bulk(name) for name in table_names]


def _fingerprint_extracts(spark: SparkSession, source: str) -> dict[str, list[int]]:
    """Return each extract's size and modification time, used to detect changes on restart."""
    paths = [
        SharedPath(spark, get_extract_path(source, table))
        for table in STAR_SCHEMA.values()
    ]
    if missing := [str(path) for path in paths if not path.exists()]:
        raise FileNotFoundError(f"missing extracts: {', '.join(missing)}")
    return {str(path): [path.size(), path.modified()] for path in paths}


def _get_completed_stages(snapshot: Snapshot, inputs: dict[str, Any]) -> list[str]:
    """Return the stages already completed by an unfinished refresh with the same inputs."""
    checkpoint = snapshot.notes.get("refresh")
    if (
        checkpoint
        and checkpoint["inputs"] == inputs
        and len(checkpoint["finished"]) < len(STAGES)
    ):
        return checkpoint["finished"]
    return []
