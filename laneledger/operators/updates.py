"""Operators for the shipment change data capture (CDC) feed of upserts and deletes.

Updates are delivered at least once and may arrive out of order. They are sequenced by
``issued_ts``, then ``update_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.clock import year_month
from laneledger.functions.columns import sum_columns
from laneledger.functions.exact import percent, total
from laneledger.operators.constraints import lacks_required_value
from laneledger.operators.lifecycle import clean_shipments, with_complete_journey
from laneledger.operators.quality import repair_flags
from laneledger.operators.tables import lookup_by_keys
from laneledger.operators.timelines import Timelines
from laneledger.sources.network import Network
from laneledger.sources.schema import SHIPMENTS
from laneledger.sources.scratch import materialize

ISSUE_ORDER = ("issued_ts", "update_id")
_CHANGE_COLUMNS = (*ISSUE_ORDER, "change_kind", *SHIPMENTS.columns[1:])


def rejection_reason() -> Column:
    """Return the reason an update is invalid, or null if it is valid."""
    change_kind = F.col("change_kind")
    return (
        F.when(change_kind == "DELETE", None)
        .when(~change_kind.eqNullSafe("UPSERT"), "UNKNOWN_KIND")
        .when(lacks_required_value(SHIPMENTS), "MISSING")
    )


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return all deletes, plus the upserts that have every required value."""
    return updates.filter(rejection_reason().isNull()).select(
        "shipment_id", *_CHANGE_COLUMNS
    )


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return invalid updates with their rejection ``reason``, deduplicated by ``update_id``."""
    rejected = updates.withColumn("reason", rejection_reason()).dropna(subset="reason")
    return rejected.dropDuplicates(["update_id"])


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each shipment."""
    latest = (
        get_valid_updates(updates)
        .groupBy("shipment_id")
        .agg(F.max(F.struct(*_CHANGE_COLUMNS)).alias("u"))
    )
    return latest.select("shipment_id", "u.*")


def get_newer_updates(updates: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each shipment's latest valid update if it is newer than any already ``applied``."""
    sequence_key = F.struct(*ISSUE_ORDER)
    previous = applied.select("shipment_id", sequence_key.alias("previous"))
    return (
        get_latest_updates(updates)
        .join(lookup_by_keys(previous, updates, "shipment_id"), "shipment_id", "left")
        .filter(F.col("previous").isNull() | (sequence_key > F.col("previous")))
        .drop("previous")
    )


def is_deletion() -> Column:
    """Return a null-safe predicate that matches DELETE updates."""
    return F.col("change_kind").eqNullSafe("DELETE")


def apply_updates(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the latest valid upsert or delete for each shipment into ``shipments``."""
    return (
        _flag_before_and_after(shipments, updates)
        .filter("after")
        .select(SHIPMENTS.columns)
    )


def build_shipment_history(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 shipment history, with each version valid until the next update.

    The stored row is the first version and has a null ``valid_from``. A delete closes a version
    without opening a new one, so rows with a null ``valid_to`` are the current shipments.
    """
    changes = materialize(get_valid_updates(updates).distinct())
    change_log = shipments.unionByName(changes, allowMissingColumns=True)
    timelines = Timelines(change_log, "shipment_id", ISSUE_ORDER)
    return (
        timelines.with_running_count(timelines.with_next(), "version", ~is_deletion())
        .filter(~is_deletion())
        .select(
            *SHIPMENTS.columns,
            F.col("version").cast("int"),
            "update_id",
            F.col("issued_ts").alias("valid_from"),
            F.col("next_issued_ts").alias("valid_to"),
        )
    )


def kpi_restatement(
    shipments: DataFrame,
    updates: DataFrame,
    orders: DataFrame,
    journeys: DataFrame,
    network: Network,
) -> DataFrame:
    """Compare lifecycle rows and KPIs before and after the updates, by order month.

    Old and new versions go through the lifecycle joins in a single pass. Only updated shipments
    are then compared row by row; the rest are aggregated.
    """
    versions = repair_flags(_flag_before_and_after(shipments, updates))
    pairs = _pair_versions(
        clean_shipments(with_complete_journey(versions, journeys), orders, network)
    )
    is_unchanged = F.isnotnull("rows_after") & (F.col("contents") == 1)
    return pairs.groupBy("year_month").agg(
        F.count_if(F.isnull("rows_before")).alias("added"),
        F.count_if(F.isnull("rows_after")).alias("removed"),
        F.count_if(F.col("contents") == 2).alias("changed"),
        F.zeroifnull(F.sum(F.when(is_unchanged, F.col("rows_before")))).alias(
            "unchanged"
        ),
        percent(F.sum("on_time_before"), F.sum("rows_before")).alias("otd_pct_before"),
        percent(F.sum("on_time_after"), F.sum("rows_after")).alias("otd_pct_after"),
        total("penalty_before").alias("penalty_before"),
        total("penalty_after").alias("penalty_after"),
    )


def _flag_before_and_after(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Union stored and upserted rows, flagging which exist ``before`` and ``after`` the updates."""
    latest = get_latest_updates(updates)
    superseded = latest.select("shipment_id", F.lit(False).alias("after"))
    stored = shipments.join(superseded, "shipment_id", "left").fillna(True, "after")
    upserted = latest.filter(~is_deletion()).select(
        *SHIPMENTS.columns, F.lit(True).alias("after")
    )
    return stored.withColumn("before", F.lit(True)).unionByName(
        upserted.withColumn("before", F.lit(False))
    )


def _pair_versions(versions: DataFrame) -> DataFrame:
    """Aggregate each month to one row per updated shipment and one row for all other shipments.

    Each row holds the before and after row counts, on-time counts and penalties, which are null
    for a side with no rows. ``contents`` counts an updated shipment's distinct versions.
    """
    is_updated = ~(F.col("before") & F.col("after"))
    agg_exprs = {}
    for side in ("before", "after"):
        agg_exprs[f"rows_{side}"] = F.sum(F.when(F.col(side), 1))
        agg_exprs[f"on_time_{side}"] = F.sum(F.when(F.col(side), F.col("on_time_flag")))
        agg_exprs[f"penalty_{side}"] = F.sum(
            F.when(F.col(side), F.col("late_penalty_cost"))
        )
    return (
        versions.groupBy(
            year_month("order_ts").alias("year_month"),
            F.when(is_updated, F.col("shipment_id")).alias("updated_id"),
            F.when(is_updated, F.struct(*SHIPMENTS.columns)).alias("content"),
        )
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .groupBy("year_month", "updated_id")
        .agg(F.count("*").alias("contents"), *sum_columns(agg_exprs))
    )
