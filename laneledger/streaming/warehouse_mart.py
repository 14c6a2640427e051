"""Warehouse KPIs updated incrementally from the scan event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger.functions.exact import round_decimal
from laneledger.operators import totals
from laneledger.operators.journeys import MILESTONES, pivot_journeys
from laneledger.operators.lifecycle import clean_shipments, with_complete_journey
from laneledger.operators.quality import repair_flags
from laneledger.operators.tables import build_key_prefix_filter
from laneledger.sources.network import Network
from laneledger.sources.store import Store, Transaction
from laneledger.streaming.feeds import (
    start_transactional_stream,
    get_or_create_static_table,
)

LIVE_MART = "live_warehouse_mart"
_CANDIDATES = "live_mart_shipments"
_JOURNEYS = "live_journeys"
_TOTALS = "live_warehouse_totals"


def maintain_warehouse_mart(
    events: DataFrame,
    shipments: DataFrame,
    orders: DataFrame,
    network: Network,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain warehouse KPIs in ``live_warehouse_mart`` for all scans received so far.

    A shipment can qualify on its sixth scan and must be retracted on a seventh. Each micro-batch
    therefore subtracts the previous versions of changed journeys from the exact warehouse totals
    and adds the current versions. The static tables are joined once, in the store's first batch;
    later batches only look up their shipments in that result.
    """
    enriched_shipments = clean_shipments(repair_flags(shipments), orders, network)
    input_columns = [
        name for name in totals.INPUT_COLUMNS if name in enriched_shipments.columns
    ]
    enriched_shipments = enriched_shipments.select(
        "shipment_id", "warehouse_id", *input_columns
    )

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        candidates = get_or_create_static_table(
            tx, _CANDIDATES, enriched_shipments, "shipment_id"
        )
        previous_snapshot = tx.read(_JOURNEYS) if _JOURNEYS in tx else None
        new_journeys = tx.upsert(_JOURNEYS, batch_df, ["shipment_id"])
        if previous_snapshot is None:
            updated_totals = totals.aggregate_by(
                with_complete_journey(candidates, new_journeys), "warehouse_id"
            )
        else:
            prefix_filter = build_key_prefix_filter(new_journeys, "shipment_id")
            old_journeys = previous_snapshot.filter(prefix_filter).join(
                new_journeys, "shipment_id", "left_semi"
            )
            changes = with_complete_journey(
                candidates.filter(prefix_filter),
                totals.build_signed_changes(old_journeys, new_journeys),
            )
            updated_totals = totals.apply_changes(
                tx.read(_TOTALS), changes, "warehouse_id"
            )
        tx.upsert(_TOTALS, updated_totals, ["warehouse_id"])
        tx.replace(LIVE_MART, _compute_warehouse_metrics(tx.read(_TOTALS)))

    journeys = (
        pivot_journeys(events)
        .filter(F.col("event_count") >= len(MILESTONES))
        .select(
            "shipment_id", "ordered_ts", "shipped_ts", "delivered_ts", "event_count"
        )
    )
    return start_transactional_stream(journeys, store, LIVE_MART, apply_batch, every)


def _compute_warehouse_metrics(warehouse_totals: DataFrame) -> DataFrame:
    return warehouse_totals.filter(F.col("shipments") > 0).select(
        "warehouse_id",
        "shipments",
        totals.avg_dwell_hours().alias("avg_dwell_hours"),
        totals.avg_transit_days().alias("avg_transit_days"),
        totals.on_time_pct().alias("on_time_pct"),
        round_decimal("penalties", 0).alias("total_penalty_paid"),
    )
