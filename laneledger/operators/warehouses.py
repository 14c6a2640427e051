"""Warehouse bottleneck and backlog metrics."""

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import HOUR, MINUTE, date_of, elapsed_micros
from laneledger.functions.exact import duration_per, ratio, total_duration
from laneledger.operators.journeys import MILESTONES
from laneledger.operators.quantiles import compute_exact_quantiles
from laneledger.sources.scratch import materialize


def compute_stage_duration_stats(lifecycle: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile duration of each journey leg by warehouse.

    Legs are identified by their end stage. Null durations are excluded; negative ones are kept.
    """
    duration_columns = [
        elapsed_micros(MILESTONES[start], MILESTONES[end]).alias(end)
        for start, end in pairwise(MILESTONES)
    ]
    legs = (
        materialize(lifecycle.select("warehouse_id", *duration_columns))
        .unpivot("warehouse_id", None, "to_stage", "length")
        .filter(F.col("length").isNotNull())
    )
    keys = ["warehouse_id", "to_stage"]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    totals = legs.groupBy(keys).agg(
        F.count("*").alias("legs"), total_duration(F.col("length")).alias("total")
    )
    stage_window = Window.partitionBy("to_stage")
    network_mean = duration_per(
        F.sum("total").over(stage_window), F.sum("legs").over(stage_window), HOUR
    )
    return totals.join(
        compute_exact_quantiles(legs, keys, "length", quantiles, 10 * MINUTE), keys
    ).select(
        *keys,
        "legs",
        duration_per("total", "legs", HOUR).alias("avg_hours"),
        ratio("median", F.lit(HOUR)).alias("median_hours"),
        ratio("p90", F.lit(HOUR)).alias("p90_hours"),
        network_mean.alias("fleet_avg_hours"),
    )


def compute_daily_warehouse_backlog(lifecycle: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and end-of-day backlog by warehouse, filling date gaps.

    Shipments are pre-aggregated to daily counts, so the running sum is over days.
    """
    day, milestone = F.col("day"), F.col("move")
    daily_counts = (
        lifecycle.filter(F.col("ordered_ts") <= F.col("shipped_ts"))
        .unpivot("warehouse_id", ["ordered_ts", "shipped_ts"], "move", "moment")
        .groupBy("warehouse_id", date_of("moment").alias("day"))
        .agg(
            F.count_if(milestone == "ordered_ts").alias("entered"),
            F.count_if(milestone == "shipped_ts").alias("shipped"),
        )
    )
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("day")
    has_activity = F.col("calendar_date") == day
    return (
        daily_counts.withColumns(
            {
                "backlog": F.sum(F.col("entered") - F.col("shipped")).over(
                    warehouse_window
                ),
                "quiet_until": F.coalesce(
                    F.date_sub(F.lead(day).over(warehouse_window), 1), day
                ),
            }
        )
        .withColumn("calendar_date", F.explode(F.sequence(day, "quiet_until")))
        .select(
            "warehouse_id",
            "calendar_date",
            F.when(has_activity, F.col("entered")).otherwise(0).alias("entered"),
            F.when(has_activity, F.col("shipped")).otherwise(0).alias("shipped"),
            "backlog",
        )
    )
