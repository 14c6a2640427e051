"""Alerts that are raised as event time advances, and retracted when a late scan invalidates them.

The current time is the latest ``event_ts`` seen, so results don't depend on processing time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger.functions.clock import date_of, elapsed_micros
from laneledger.functions.columns import integer_divide, is_true
from laneledger.operators.journeys import stage_timestamp
from laneledger.operators.tables import (
    lookup_by_keys,
    build_key_prefix_filter,
    union_all,
)
from laneledger.sources.store import TOMBSTONE_COLUMN, Store, Transaction
from laneledger.streaming.feeds import (
    advance_clock,
    pin_period,
    start_transactional_stream,
    get_or_create_static_table,
)

ALERTS = "promise_alerts"
STALLS = "stalled_shipments"
_FIRST_DELIVERIES = "first_deliveries"
_SLOTS = "scan_slots"
_OPEN_SLOTS = "open_scan_slots"

# No further scan is expected after these stages.
FINAL_STAGES = ("DELIVERED", "RETURNED", "CANCELLED", "LOST")


def maintain_promise_alerts(
    events: DataFrame, shipments: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``promise_alerts``: shipments past their promised time with no on-time delivery.

    Each batch evaluates only the shipments that became due or were scanned in that batch. To look
    them up, the first batch stores two copies of the promises, sorted by due date and by shipment.
    """
    promises = shipments.select("shipment_id", "carrier_id", "promised_delivery_ts")
    promised_ts = F.col("promised_delivery_ts")
    with_due_date = promises.withColumn("due_date", date_of(promised_ts))
    is_on_time = is_true(F.col("delivered_ts") <= promised_ts)

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        scanned = tx.upsert(_FIRST_DELIVERIES, batch_df, ["shipment_id"])
        clock = advance_clock(tx, ALERTS, scanned, "last_event_ts")
        was_due = is_true(promised_ts < clock.before)
        by_id = get_or_create_static_table(
            tx, "promises_by_id", promises, "shipment_id"
        )
        by_date = get_or_create_static_table(
            tx, "promises_by_date", with_due_date, "due_date"
        )
        in_date_range = by_date.filter(clock.passed_day("due_date")).drop("due_date")
        candidates = in_date_range.filter(~was_due & (promised_ts < clock.now))
        deliveries = tx.read(_FIRST_DELIVERIES).drop("last_event_ts")
        if ALERTS in tx:
            rescanned = lookup_by_keys(by_id, scanned, "shipment_id").filter(was_due)
            candidates = tx.materialize(candidates.unionByName(rescanned))
            deliveries = lookup_by_keys(deliveries, candidates, "shipment_id")
        changes = candidates.join(deliveries, "shipment_id", "left").filter(
            was_due | ~is_on_time
        )
        tx.upsert(
            ALERTS, changes.withColumn(TOMBSTONE_COLUMN, is_on_time), ["shipment_id"]
        )

    delivery_status = events.groupBy("shipment_id").agg(
        F.min(stage_timestamp("DELIVERED")).alias("delivered_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return start_transactional_stream(
        delivery_status, store, ALERTS, apply_batch, every
    )


def maintain_stalls(
    events: DataFrame,
    store: Store,
    silence: timedelta = timedelta(hours=168),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``stalled_shipments``: non-final scans followed by a gap longer than ``silence``.

    Scans are bucketed into tumbling windows (slots) of length ``silence``, so a stall can only run
    from the last scan of one slot to the first scan of a later one. Only those two scans are stored
    per shipment and slot. ``silence`` must therefore stay the same for the lifetime of the store.
    """
    timeout_micros = silence // timedelta(microseconds=1)
    stall_key = ["shipment_id", "event_id"]

    def get_slot(ts: Column) -> Column:
        return integer_divide(
            elapsed_micros(F.lit("0001-01-01").cast("timestamp_ntz"), ts),
            timeout_micros,
        )

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        pin_period(tx, STALLS, silence)
        updated_slots = tx.upsert(_SLOTS, batch_df, ["shipment_id", "slot"])
        clock = advance_clock(tx, STALLS, updated_slots, "event_ts")
        open_slot_changes = updated_slots.withColumn(
            TOMBSTONE_COLUMN, F.col("stage").isin(*FINAL_STAGES)
        )
        tx.upsert(
            _OPEN_SLOTS,
            open_slot_changes.drop("first_ts", "event_id"),
            ["slot", "shipment_id"],
        )
        if STALLS not in tx:
            tx.replace_sorted(
                STALLS,
                _find_stalls(updated_slots, clock.now, timeout_micros),
                *stall_key
            )
            return
        first_slot = F.zeroifnull(get_slot(clock.before)) - 1
        last_slot = get_slot(clock.now) - 1
        expiring = tx.read(_OPEN_SLOTS).filter(
            F.col("slot").between(first_slot, last_slot)
        )
        timed_out = _is_stalled_at(clock.now, timeout_micros) & ~_is_stalled_at(
            clock.before, timeout_micros
        )
        id_dfs = (
            df.select("shipment_id")
            for df in (updated_slots, expiring.filter(timed_out))
        )
        candidates = tx.materialize(union_all(id_dfs).distinct())
        prefix_filter = build_key_prefix_filter(candidates, "shipment_id")
        existing_stalls, slots = (
            tx.read(name)
            .filter(prefix_filter)
            .join(candidates, "shipment_id", "left_semi")
            for name in (STALLS, _SLOTS)
        )
        changes = _find_stalls(slots, clock.now, timeout_micros).join(
            existing_stalls.select(stall_key), stall_key, "full"
        )
        tx.upsert(
            STALLS,
            changes.withColumn(TOMBSTONE_COLUMN, F.isnull("silent_since")),
            stall_key,
        )

    slot_summaries = (
        events.groupBy("shipment_id", get_slot(F.col("event_ts")).alias("slot"))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max(F.struct("event_ts", "event_id", "stage")).alias("last"),
        )
        .select("shipment_id", "slot", "first_ts", "last.*")
    )
    return start_transactional_stream(slot_summaries, store, STALLS, apply_batch, every)


def _is_stalled_at(ts: Column, timeout_micros: int) -> Column:
    """Return whether a slot's last scan is stalled as of ``ts``, assuming no scan in between."""
    return ~F.col("stage").isin(*FINAL_STAGES) & (
        elapsed_micros("event_ts", ts) > timeout_micros
    )


def _find_stalls(slots: DataFrame, now: Column, timeout_micros: int) -> DataFrame:
    resumed_ts = F.lead("first_ts").over(
        Window.partitionBy("shipment_id").orderBy("slot")
    )
    return (
        slots.withColumn("resumed_ts", resumed_ts)
        .filter(_is_stalled_at(F.coalesce("resumed_ts", now), timeout_micros))
        .withColumnRenamed("event_ts", "silent_since")
        .select("event_id", "shipment_id", "stage", "silent_since", "resumed_ts")
    )
