"""Exact, additive totals of lifecycle rows, and the canonical KPI definitions built on them.

Unlike rates and means, totals can be rolled up and updated as rows are added or removed, so the
batch marts, the drill-down and the incrementally maintained marts all share these definitions.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY, HOUR
from laneledger.functions.columns import ColumnOrName, sum_columns
from laneledger.functions.exact import duration_per, percent, total_duration

# Column marking whether a row is added to the totals (1) or retracted from them (-1).
SIGN = "sign"

# Lifecycle columns required to compute the totals.
INPUT_COLUMNS = (
    "ordered_ts",
    "shipped_ts",
    "delivered_ts",
    "promised_delivery_ts",
    "actual_delivery_ts",
    "on_time_flag",
    "shipping_cost",
    "late_penalty_cost",
    "units",
    "order_value",
)


@cache
def _build_aggregates() -> dict[str, Column]:
    """Return the aggregates by name. Spark prunes unused ones, but they are slow to build."""
    aggregates = {
        "shipments": F.count("*"),
        "on_time_shipments": F.sum("on_time_flag"),
        "timed_shipments": F.count("ordered_ts"),
        "dwell": total_duration(durations.dwell()),
        "transit": total_duration(durations.transit()),
        "fulfilment": total_duration(durations.fulfilment()),
        "breach": total_duration(durations.breach()),
        "spend": F.sum("shipping_cost"),
        "penalties": F.sum("late_penalty_cost"),
        "units": F.sum("units"),
        "revenue": F.sum("order_value"),
    }
    return {name: aggregate.alias(name) for name, aggregate in aggregates.items()}


def row_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute totals from lifecycle rows."""
    return list(_build_aggregates().values())


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up finer-grained totals."""
    return sum_columns(_build_aggregates())


def aggregate_by(lifecycle: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute totals of lifecycle rows per group, or grand totals if no keys are given."""
    return lifecycle.groupBy(*keys).agg(*row_aggregates())


def build_signed_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union the rows to retract and the rows to add, marking each with a ``SIGN``."""
    return old_df.withColumn(SIGN, F.lit(-1)).unionByName(
        new_df.withColumn(SIGN, F.lit(1))
    )


def negate(totals: DataFrame) -> DataFrame:
    """Negate every total, so that adding the result cancels the original."""
    return totals.withColumns({name: -F.col(name) for name in _build_aggregates()})


def apply_changes(current_totals: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply lifecycle rows with a ``SIGN`` and return the updated totals of each affected ``key``.

    A group that loses all its rows is returned with 0 shipments.
    """
    deltas = aggregate_by(changes, key, SIGN).selectExpr(
        key, SIGN, *(f"{SIGN} * {name} AS {name}" for name in _build_aggregates())
    )
    return (
        current_totals.unionByName(deltas, allowMissingColumns=True)
        .groupBy(key)
        .agg(*rollup_aggregates(), F.count(SIGN).alias("changes"))
        .filter(F.col("changes") > 0)
        .to(current_totals.schema)
    )


def on_time_pct(scale: int = 2) -> Column:
    """Return the percentage of shipments flagged as on time."""
    return percent("on_time_shipments", "shipments", scale)


def avg_dwell_hours(scale: int = 2) -> Column:
    """Return the mean dwell time in hours, over the shipments that have one."""
    return duration_per("dwell", "timed_shipments", HOUR, scale)


def avg_transit_days() -> Column:
    """Return the mean transit time in days."""
    return duration_per("transit", "shipments", DAY)


def total_cost() -> Column:
    """Return shipping spend plus penalties."""
    return F.col("spend") + F.col("penalties")
