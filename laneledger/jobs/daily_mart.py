"""Incrementally maintain the daily mart in a dedicated store.

The store holds each shipment's journey instead of its raw scans, and exact daily totals alongside
the rounded metrics. A batch subtracts the old versions of affected shipments from the totals and
adds the new versions, so the scan log is never reread and no date is re-aggregated from scratch.
Every table is sorted by key, and a batch reads only the Parquet pages containing its keys. Even
when those keys are scattered, it shuffles little more than the matching rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.jobs.corrections import merge_updates, reset_updates
from laneledger.operators import totals
from laneledger.operators.journeys import merge_journeys, pivot_journeys
from laneledger.operators.lifecycle import clean_shipments, with_complete_journey
from laneledger.operators.marts import daily_figures, order_date
from laneledger.operators.quality import repair_flags
from laneledger.operators.tables import build_key_prefilter, union_all
from laneledger.session import run_concurrently
from laneledger.sources.network import Network
from laneledger.sources.store import TOMBSTONE_COLUMN, Snapshot, Store, Transaction

DAILY_MART_TABLE = "mart_kpi_daily"
_TOTALS_TABLE = "daily_totals"
_JOURNEYS_TABLE = "journeys"
_SEEN_EVENTS_TABLE = "seen_events"


def build_daily_mart(
    store: Store,
    orders: DataFrame,
    shipments: DataFrame,
    events: DataFrame,
    network: Network,
) -> None:
    """Write the initial mart and the state tables needed for incremental batches."""
    tables = {
        "orders": orders,
        "shipments": shipments,
        _JOURNEYS_TABLE: pivot_journeys(events),
        _SEEN_EVENTS_TABLE: events.select("event_id"),
        **network._asdict(),
    }
    with store.transaction() as tx:
        sorted_tables = {
            name: df.sortWithinPartitions(df.columns[0]) for name, df in tables.items()
        }
        stored = tx.replace_all(sorted_tables)
        shipment_journeys = with_complete_journey(
            stored["shipments"], stored[_JOURNEYS_TABLE]
        )
        clean_df = _build_clean_rows(tx, shipment_journeys, stored["orders"])
        tx.replace(
            DAILY_MART_TABLE,
            daily_figures(
                tx.replace(_TOTALS_TABLE, totals.aggregate_by(clean_df, "order_date"))
            ),
        )
        reset_updates(tx)


def apply_batch(
    store: Store, events: DataFrame | None = None, updates: DataFrame | None = None
) -> bool:
    """Apply late-arriving scans and shipment updates, upserting only the affected order dates.

    Scans with a previously seen ``event_id`` and superseded updates are ignored, whichever batch
    they arrive in. Returns whether any changes were applied.
    """
    inputs_by_step = {_merge_new_events: events, merge_updates: updates}
    steps = [step for step, df in inputs_by_step.items() if df is not None]
    if not steps:
        raise ValueError("a batch needs events, updates or both")
    before = store.snapshot()
    with store.transaction() as tx:
        changed = run_concurrently(
            tx.spark, lambda step: step(tx, inputs_by_step[step]), steps
        )
        affected_ids = union_all(df.select("shipment_id") for df in changed.values())
        if affected_ids.isEmpty():
            return False
        prefilter = build_key_prefilter(affected_ids, "shipment_id")
        old, new = (
            _read_shipments_with_journeys(snapshot, affected_ids, prefilter)
            for snapshot in (before, tx)
        )
        signed_changes = tx.materialize(totals.build_signed_changes(old, new))
        orders = tx.read_part("orders", build_key_prefilter(signed_changes, "order_id"))
        _upsert_daily_mart(tx, _build_clean_rows(tx, signed_changes, orders))
    return True


def _merge_new_events(tx: Transaction, events: DataFrame) -> DataFrame:
    """Merge new scan events into the stored journeys and return the updated journeys."""
    events = tx.materialize(events)
    seen_ids = tx.read_part(_SEEN_EVENTS_TABLE, build_key_prefilter(events, "event_id"))
    new_events = tx.materialize(
        events.dropDuplicates(["event_id"]).join(seen_ids, "event_id", "left_anti")
    )
    tx.append(
        _SEEN_EVENTS_TABLE,
        new_events.select("event_id").sortWithinPartitions("event_id"),
    )
    candidates = tx.read_part(
        _JOURNEYS_TABLE, build_key_prefilter(new_events, "shipment_id")
    )
    existing = candidates.join(
        new_events.select("shipment_id").distinct(), "shipment_id"
    )
    journeys = merge_journeys(pivot_journeys(new_events).unionByName(existing))
    return tx.upsert(_JOURNEYS_TABLE, journeys, ["shipment_id"])


def _read_shipments_with_journeys(
    snapshot: Snapshot,
    shipment_ids: DataFrame,
    prefilter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read the shipments with the given ids, joined to their complete journeys."""
    shipments, journeys = (
        snapshot.read_part(name, prefilter) for name in ("shipments", _JOURNEYS_TABLE)
    )
    return with_complete_journey(
        shipments.join(shipment_ids, "shipment_id", "left_semi"), journeys
    )


def _build_clean_rows(
    snapshot: Snapshot, shipment_journeys: DataFrame, orders: DataFrame
) -> DataFrame:
    clean_df = clean_shipments(shipment_journeys, orders, Network.read(snapshot.read))
    return repair_flags(clean_df).select("*", order_date())


def _upsert_daily_mart(tx: Transaction, changes: DataFrame) -> None:
    key = ["order_date"]
    daily_totals = tx.upsert(
        _TOTALS_TABLE, totals.apply_changes(tx.read(_TOTALS_TABLE), changes, *key), key
    )
    tx.upsert(
        DAILY_MART_TABLE,
        daily_figures(daily_totals).withColumn(
            TOMBSTONE_COLUMN, F.col("shipments") == 0
        ),
        key,
    )
