"""Incrementally load accepted drops into a refreshed store, updating KPIs without a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.jobs import reporting
from laneledger.jobs.drops import validate_drops
from laneledger.jobs.refresh import control_totals
from laneledger.operators.journeys import pivot_journeys
from laneledger.operators.lifecycle import order_lifecycle
from laneledger.operators.orders import deduplicate_orders
from laneledger.operators.quality import repair_flags
from laneledger.operators.tables import (
    create_literal_df,
    lookup_by_keys,
    build_key_prefilter,
    build_key_prefix_filter,
    union_all,
)
from laneledger.session import run_concurrently
from laneledger.sources.network import Network
from laneledger.sources.schema import FACTS, STAR_SCHEMA, Table
from laneledger.sources.store import TOMBSTONE_COLUMN, Snapshot, Transaction

_SHIPMENT_KEY = ["shipment_id"]


def append_drops(tx: Transaction, lines: DataFrame) -> DataFrame:
    """Merge accepted drops into the base tables, lifecycle and marts; return each drop's verdict.

    Orders keep their earliest version. For other keys, rows from the full load take precedence,
    then the lowest ``drop_id``, so batches are idempotent and order-independent. Only shipments
    affected by the batch are recomputed.
    """
    verdicts, incoming, _ = validate_drops(lines, Network.read(tx.read))
    incoming["shipments"] = repair_flags(incoming["shipments"])

    def merge_table(name: str) -> DataFrame:
        if name == "orders":
            return _merge_orders(tx, incoming[name])
        return _merge_by_precedence(tx, STAR_SCHEMA[name], incoming[name])

    affected_ids = tx.materialize(
        union_all(run_concurrently(tx.spark, merge_table, incoming).values()).distinct()
    )
    if not affected_ids.isEmpty():
        _refresh_affected_shipments(tx, affected_ids)
    return verdicts


def compare_snapshots(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare fact, lifecycle and mart row counts, adding the control totals from ``after``."""
    names = [
        *(table.name for table in FACTS),
        reporting.LIFECYCLE_TABLE,
        *reporting.MART_TABLES,
    ]
    row_counts = run_concurrently(
        after.spark, lambda name: (before.count(name), after.count(name)), names
    )
    schema = "table_name string, rows_before bigint, rows_after bigint"
    counts_df = create_literal_df(
        after.spark, [(name, *counts) for name, counts in row_counts.items()], schema
    )
    mart_shipments = F.when(
        F.col("table_name").isin(*reporting.MART_TABLES), F.col("shipments")
    )
    totals_df = (
        control_totals(after).drop("row_count").withColumn("shipments", mart_shipments)
    )
    return counts_df.join(totals_df, "table_name", "left")


def _merge_orders(tx: Transaction, incoming: DataFrame) -> DataFrame:
    """Upsert new orders and earlier versions; return the shipment ids of replaced orders."""
    shipments = tx.read("shipments")
    incoming = tx.materialize(incoming.drop("drop_id"))
    existing = tx.materialize(lookup_by_keys(tx.read("orders"), incoming, "order_id"))
    earliest = deduplicate_orders(existing.unionByName(incoming))
    changed = tx.upsert("orders", earliest.exceptAll(existing), ["order_id"])
    replaced = changed.join(existing, "order_id", "left_semi")
    return lookup_by_keys(shipments, replaced, "order_id").select(_SHIPMENT_KEY)


def _merge_by_precedence(
    tx: Transaction, table: Table, incoming: DataFrame
) -> DataFrame:
    """Upsert rows that take precedence by key; return shipment ids of new and replaced rows."""
    key = table.key
    origins_table = f"{table.name}_origins"
    min_drop_row = F.min(F.struct("drop_id", *table.columns[1:])).alias("row")
    candidates = tx.materialize(
        incoming.groupBy(key).agg(min_drop_row).select(key, "row.*")
    )
    prefix_filter = build_key_prefix_filter(candidates, key)
    existing = retained = tx.read(table.name).filter(prefix_filter)
    if origins_table in tx:
        conflicts = (
            tx.read(origins_table)
            .filter(prefix_filter)
            .withColumnRenamed("drop_id", "rival")
            .join(candidates, key)
        )
        retained = existing.join(conflicts.filter("drop_id < rival"), key, "left_anti")
    upserts = tx.materialize(candidates.join(retained, key, "left_anti"))
    if origins_table in tx and upserts.isEmpty():
        return upserts.select(_SHIPMENT_KEY)
    tx.upsert(origins_table, upserts.select(key, "drop_id"), [key])
    tx.upsert(table.name, upserts.drop("drop_id"), [key])
    return upserts.select(_SHIPMENT_KEY).union(
        existing.join(upserts, key, "left_semi").select(_SHIPMENT_KEY)
    )


def _refresh_affected_shipments(tx: Transaction, affected_ids: DataFrame) -> None:
    prefilter = build_key_prefilter(affected_ids, *_SHIPMENT_KEY)
    join_keys = {"orders": "order_id", "stage_events": "shipment_id"}

    def read_affected_rows(name: str) -> DataFrame:
        return tx.materialize(
            tx.read_part(name, prefilter).join(affected_ids, _SHIPMENT_KEY, "left_semi")
        )

    def read_related_rows(name: str) -> DataFrame:
        return tx.read_part(name, build_key_prefilter(shipments, join_keys[name]))

    shipments, old_lifecycle = run_concurrently(
        tx.spark, read_affected_rows, ("shipments", reporting.LIFECYCLE_TABLE)
    ).values()
    # Only ids with a shipment need their scans. Scans for a placeholder id span the whole log.
    orders, events = run_concurrently(tx.spark, read_related_rows, join_keys).values()
    journeys = pivot_journeys(events)
    new_lifecycle = order_lifecycle(
        repair_flags(shipments), orders, journeys, Network.read(tx.read)
    )
    changes = new_lifecycle.join(
        old_lifecycle.select(_SHIPMENT_KEY), _SHIPMENT_KEY, "full"
    )
    changes = changes.withColumn(TOMBSTONE_COLUMN, F.isnull("order_id"))
    reporting.update_kpi_marts(
        tx, old_lifecycle, tx.upsert(reporting.LIFECYCLE_TABLE, changes, _SHIPMENT_KEY)
    )
