"""Score shipments for anomalies that the data quality rules may miss.

Based on the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). It needs one
counting pass and no pairwise comparisons, and each score decomposes into named signals.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY, HOUR, elapsed_micros
from laneledger.functions.delivery import PenaltyTerms, rated_cost
from laneledger.operators.journeys import MILESTONES, pivot_journeys, stage_timestamp
from laneledger.operators.orders import join_orders
from laneledger.operators.quality import violates_shipment_rule
from laneledger.sources.network import Network
from laneledger.sources.scratch import materialize

_PEER_COLUMNS = ["carrier_id", "warehouse_id"]


class _Signal(NamedTuple):
    """An expression to score a shipment on, and the column that defines its peer group."""

    value: Column
    peers: str = "carrier_id"


def journey_anomaly_scores(
    shipments: DataFrame, orders: DataFrame, events: DataFrame, network: Network
) -> DataFrame:
    """Score every shipment, including those excluded from the lifecycle for data quality.

    ``anomaly_score`` is the total surprisal of all signals in bits, so several small deviations can
    outweigh one large one. ``main_signal`` names the largest contributor, and ``caught_by_rules``
    flags the shipments that the quality rules already report.
    """
    signals = _build_signals()
    signal_values = _enrich_shipments(shipments, orders, events, network).withColumns(
        {name: signal.value for name, signal in signals.items()}
    )
    bins = [_histogram_bin(F.col(name)).alias(name) for name in signals]
    scored = materialize(
        signal_values.select("shipment_id", "caught_by_rules", *_PEER_COLUMNS, *bins)
    )
    surprisal = materialize(_compute_surprisal(scored, signals))
    for name, signal in signals.items():
        histogram = surprisal.filter(F.col("signal") == name).select(
            "peers", "bin", "bits"
        )
        join_keys = [signal.peers, name]
        scored = scored.join(
            histogram.toDF(*join_keys, f"{name}_bits"), join_keys, "left"
        )

    bits = {name: F.zeroifnull(f"{name}_bits") for name in signals}
    main_signal = F.greatest(
        *(
            F.struct(value.alias("bits"), F.lit(name).alias("name"))
            for name, value in bits.items()
        )
    )
    return scored.select(
        "shipment_id",
        sum(bits.values()).alias("anomaly_score"),
        F.when(main_signal["bits"] > 0, main_signal["name"]).alias("main_signal"),
        main_signal["bits"].alias("main_signal_bits"),
        "caught_by_rules",
    )


def _enrich_shipments(
    shipments: DataFrame, orders: DataFrame, events: DataFrame, network: Network
) -> DataFrame:
    """Left-join shipments to their journey, order, lane and carrier, and flag rule violations."""
    is_out_of_order = F.min(stage_timestamp("DELIVERED")) < F.max(
        stage_timestamp("SHIPPED")
    )
    journeys = pivot_journeys(events, is_out_of_order.alias("out_of_order"))
    has_violation = violates_shipment_rule() | F.col("out_of_order").eqNullSafe(True)
    return (
        join_orders(shipments.join(journeys, "shipment_id", "left"), orders, "left")
        .join(network.lanes.drop("dest_region"), "lane_id", "left")
        .join(network.carriers, "carrier_id", "left")
        .withColumn("caught_by_rules", has_violation)
        .fillna("", _PEER_COLUMNS)
    )


def _build_signals() -> dict[str, _Signal]:
    """Return the anomaly signals by name. A null signal adds nothing to a shipment's score."""
    penalty_due = PenaltyTerms().cents_due(durations.breach()) / 100
    overbilled = F.round(F.col("late_penalty_cost") - penalty_due, 1)
    return {
        "scan_count": _Signal(F.zeroifnull("event_count") - len(MILESTONES)),
        "missing_stages": _Signal(_count_nulls(*MILESTONES.values())),
        "unknown_ids": _Signal(_count_nulls("order_ts", "baseline_transit_days")),
        "dwell": _Signal(durations.dwell() / HOUR, peers="warehouse_id"),
        "transit": _Signal(
            F.try_divide(durations.transit(), durations.baseline()) * 100
        ),
        "order_clock": _Signal(
            elapsed_micros("order_ts", "ordered_ts") / DAY, peers="warehouse_id"
        ),
        "delivery_clock": _Signal(
            elapsed_micros("actual_delivery_ts", "delivered_ts") / DAY
        ),
        "promise": _Signal(durations.allowance() / DAY - F.col("sla_days")),
        "charge": _Signal(
            F.try_divide("shipping_cost", rated_cost().cast("double")) * 100
        ),
        "penalty": _Signal(overbilled / 10),
    }


def _count_nulls(*columns: str) -> Column:
    return sum(F.isnull(name).cast("int") for name in columns)


def _histogram_bin(value: Column) -> Column:
    """Return a value's signed log-scale bin. Zero has its own bin, and widths double outwards."""
    return (F.signum(value) * F.ceil(F.log2(1 + F.abs(value)))).cast("int")


def _compute_surprisal(binned: DataFrame, signals: Mapping[str, _Signal]) -> DataFrame:
    """Compute each bin's surprisal in ``bits``, relative to the mode of its peer group.

    One bit is added per bin of distance from the mode.
    """
    stack_args = [
        arg
        for name, signal in signals.items()
        for arg in (F.lit(name), signal.peers, name)
    ]
    mode = F.max(F.struct("count", "bin")).over(Window.partitionBy("signal", "peers"))
    surprisal = F.log2(mode["count"] / F.col("count"))
    return (
        binned.select(
            F.stack(F.lit(len(signals)), *stack_args).alias("signal", "peers", "bin")
        )
        .dropna(subset="bin")
        .groupBy("signal", "peers", "bin")
        .count()
        .withColumn("bits", surprisal + F.abs(F.col("bin") - mode["bin"]))
    )
