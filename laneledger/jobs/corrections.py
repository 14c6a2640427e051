"""Apply the shipment corrections feed to stored tables."""

from pyspark.sql import DataFrame

from laneledger.operators import updates as feed
from laneledger.sources.schema import SHIPMENTS
from laneledger.sources.store import TOMBSTONE_COLUMN, Transaction

APPLIED_UPDATES_TABLE = "applied_updates"
REJECTED = "rejected_updates"


def reset_updates(tx: Transaction) -> None:
    """Clear the record of applied updates. Call this when ``shipments`` is fully overwritten."""
    tx.forget(APPLIED_UPDATES_TABLE)


def merge_updates(tx: Transaction, updates: DataFrame) -> DataFrame:
    """Merge a batch of updates into the stored ``shipments`` and return those applied.

    ``applied_updates`` tracks the latest update for each shipment, including deletes. Only newer
    updates are applied, so batches are idempotent and order-independent. Invalid updates are
    written to ``rejected_updates``.
    """
    if APPLIED_UPDATES_TABLE in tx:
        latest_updates = feed.get_newer_updates(updates, tx.read(APPLIED_UPDATES_TABLE))
    else:
        latest_updates = feed.get_latest_updates(updates)
    latest_updates = tx.upsert(APPLIED_UPDATES_TABLE, latest_updates, ["shipment_id"])
    changes = latest_updates.select(
        *SHIPMENTS.columns, feed.is_deletion().alias(TOMBSTONE_COLUMN)
    )
    tx.upsert("shipments", changes, ["shipment_id"])
    tx.upsert(REJECTED, feed.get_rejected_updates(updates), ["update_id"])
    return latest_updates


def write_history(
    tx: Transaction, shipments: DataFrame, updates: DataFrame
) -> DataFrame:
    """Overwrite ``shipment_history`` with every version of each shipment and return it."""
    return tx.replace(
        "shipment_history", feed.build_shipment_history(shipments, updates)
    )
