"""Streaming tables of orders and their delivery status."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger.functions.clock import date_of
from laneledger.operators.orders import deduplicate_orders, join_orders
from laneledger.operators.tables import lookup_by_keys, build_key_prefix_filter
from laneledger.sources.store import Store, Transaction
from laneledger.streaming.feeds import (
    advance_clock,
    pin_period,
    start_transactional_stream,
    maintain_aggregate,
)

LIVE_ORDERS = "live_orders"
OUTCOMES = "order_outcomes"
_DELIVERIES = "order_deliveries"
_DEADLINES = "order_deadlines"

_ORDER_COLUMNS = ["order_id", "order_ts"]
_DELIVERY_COLUMNS = ["shipment_id", "order_id", "actual_delivery_ts"]


def maintain_orders(
    raw_orders: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the earliest version of each order in ``live_orders``, even if it arrives late."""
    orders = deduplicate_orders(raw_orders, F.count("*").alias("rows_seen"))
    return maintain_aggregate(orders, store, LIVE_ORDERS, "order_id", every)


def maintain_order_outcomes(
    raw_orders: DataFrame,
    shipments: DataFrame,
    store: Store,
    within: timedelta = timedelta(days=14),
    every: str | None = None,
) -> StreamingQuery:
    """Match the order and shipment streams to maintain delivery status in ``order_outcomes``.

    An order's deadline is its timestamp plus ``within``. It is DELIVERED if delivered by then.
    Otherwise it is PENDING until any order's delivery is later than that deadline, then OVERDUE.

    A stream-stream join can't express this: an earlier version of an order moves its deadline and
    may invalidate a match. Instead, each micro-batch recomputes only the orders it references and
    those due on the days it advances event time through.
    """
    deadline = F.col("order_ts") + F.make_dt_interval(
        secs=F.lit(within.total_seconds())
    )

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        pin_period(tx, OUTCOMES, within)
        delivery_key = ["order_id", "shipment_id"]
        new_deliveries = tx.upsert(
            _DELIVERIES, batch_df.select(_DELIVERY_COLUMNS).dropna(), delivery_key
        )
        clock = advance_clock(tx, OUTCOMES, new_deliveries, "actual_delivery_ts")
        is_overdue = deadline < clock.now
        deliveries = tx.read(_DELIVERIES)
        affected_ids = batch_df.select("order_id")
        if _DEADLINES in tx:
            expiring_orders = tx.read(_DEADLINES).filter(clock.passed_day("due_date"))
            affected_ids = affected_ids.unionByName(expiring_orders.select("order_id"))
        orders = tx.materialize(_get_affected_orders(tx, batch_df, affected_ids))
        if OUTCOMES in tx:
            deliveries = deliveries.filter(build_key_prefix_filter(orders, "order_id"))
        outcomes = _compute_outcomes(orders, deliveries, deadline, is_overdue)
        pending_orders = tx.upsert(OUTCOMES, outcomes, ["order_id"]).filter(
            F.col("status") == "PENDING"
        )
        due_dates = pending_orders.select(
            date_of(deadline).alias("due_date"), "order_id"
        )
        tx.upsert(_DEADLINES, due_dates, due_dates.columns)

    combined_stream = raw_orders.select(_ORDER_COLUMNS).unionByName(
        shipments.select(_DELIVERY_COLUMNS), allowMissingColumns=True
    )
    return start_transactional_stream(
        combined_stream, store, OUTCOMES, apply_batch, every
    )


def _get_affected_orders(
    tx: Transaction, batch_df: DataFrame, affected_ids: DataFrame
) -> DataFrame:
    """Return the affected orders received so far, each with its earliest timestamp."""
    versions = batch_df.select(_ORDER_COLUMNS).dropna()
    if OUTCOMES in tx:
        stored_orders = lookup_by_keys(tx.read(OUTCOMES), affected_ids, "order_id")
        versions = stored_orders.select(_ORDER_COLUMNS).unionByName(versions)
    return versions.groupBy("order_id").agg(F.min("order_ts").alias("order_ts"))


def _compute_outcomes(
    orders: DataFrame, deliveries: DataFrame, deadline: Column, is_overdue: Column
) -> DataFrame:
    delivery_ts = F.col("actual_delivery_ts")
    matches = (
        join_orders(deliveries, orders)
        .filter((delivery_ts > F.col("order_ts")) & (delivery_ts <= deadline))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("matched_shipments"),
            F.min(delivery_ts).alias("first_delivery_ts"),
        )
    )
    status = (
        F.when(F.col("matched_shipments") > 0, "DELIVERED")
        .when(is_overdue, "OVERDUE")
        .otherwise("PENDING")
    )
    orders_with_matches = orders.join(matches, "order_id", "left").fillna(
        0, "matched_shipments"
    )
    return orders_with_matches.withColumn("status", status)
