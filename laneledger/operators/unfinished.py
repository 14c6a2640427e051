"""Analysis of undelivered parcels, which are excluded from the lifecycle and all its KPIs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import DAY, elapsed_micros, year_month
from laneledger.functions.columns import integer_divide
from laneledger.functions.exact import mean_duration, round_double
from laneledger.operators.journeys import pivot_journeys

# Stages that end a journey without a delivery.
_FAILURE_STAGES = ("RETURNED", "CANCELLED", "LOST")


def summarize_undelivered_parcels(
    events: DataFrame, shipments: DataFrame, idle_threshold_days: int = 7
) -> DataFrame:
    """Summarize scanned parcels with no shipment row by last stage: cancelled, lost or in progress.

    Idle time runs from a parcel's last scan to the latest scan in the log. ``quiet_parcels`` counts
    those idle for more than ``idle_threshold_days``.
    """
    latest_event = F.max(F.struct("event_ts", "event_id", "stage")).alias("latest")
    idle_time = F.col("silence")
    return (
        events.groupBy("shipment_id")
        .agg(latest_event)
        .join(shipments, "shipment_id", "left_anti")
        .withColumn("silence", elapsed_micros("latest.event_ts", _max_event_ts(events)))
        .groupBy(F.col("latest.stage").alias("last_stage"))
        .agg(
            F.count("*").alias("parcels"),
            F.count_if(idle_time > idle_threshold_days * DAY).alias("quiet_parcels"),
            mean_duration(idle_time, DAY).alias("avg_silent_days"),
        )
    )


def compute_delivery_curves(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the cumulative percentage delivered by each day in transit, per shipping month.

    The delivery time comes from the delivery scan or, if none follows the shipping scan, from the
    shipment row. A parcel with a shipment row but no delivery time after shipping is excluded. Any
    other undelivered parcel counts as ``failed`` once scanned as lost, returned or cancelled, or
    else stays ``on_the_road`` until it is censored at the end of the log. The percentage is the
    Aalen-Johansen estimate, so neither failed parcels nor slow recent ones bias it upward. Day 1 is
    the first 24 hours; days with no delivery or failure have no row.
    """
    shipped_ts = F.col("shipped_ts")

    def keep_if_after_shipping(name: str) -> Column:
        return F.when(F.col(name) > shipped_ts, F.col(name))

    delivery_ts = F.coalesce(
        keep_if_after_shipping("delivered_ts"),
        keep_if_after_shipping("actual_delivery_ts"),
    )
    failure_ts = F.when(
        delivery_ts.isNull() & (F.col("failed_ts") >= shipped_ts), F.col("failed_ts")
    )
    last_failure_scan_ts = F.max(
        F.when(F.col("stage").isin(*_FAILURE_STAGES), F.col("event_ts"))
    ).alias("failed_ts")
    scans = events.filter(F.col("stage").isin("SHIPPED", "DELIVERED", *_FAILURE_STAGES))
    observation_end_ts = F.coalesce(delivery_ts, failure_ts, _max_event_ts(events))
    daily_counts = (
        pivot_journeys(scans, last_failure_scan_ts)
        .dropna(subset="shipped_ts")
        .join(shipments, "shipment_id", "left")
        .filter(delivery_ts.isNotNull() | F.isnull("actual_delivery_ts"))
        .withColumn(
            "day",
            integer_divide(elapsed_micros(shipped_ts, observation_end_ts), DAY) + 1,
        )
        .groupBy(year_month(shipped_ts).alias("year_month"), "day")
        .agg(
            F.count("*").alias("ended"),
            F.count(delivery_ts).alias("delivered"),
            F.count(failure_ts).alias("failed"),
        )
    )
    month_window = Window.partitionBy("year_month")
    running_window = month_window.orderBy("day")
    delivered, failed, in_transit = map(F.col, ("delivered", "failed", "on_the_road"))
    survival = F.product(1 - (delivered + failed) / in_transit)
    prior_survival = F.coalesce(
        survival.over(running_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(1),
    )
    return (
        daily_counts.withColumn(
            "on_the_road", F.sum("ended").over(month_window.orderBy(F.desc("day")))
        )
        .filter(delivered + failed > 0)
        .withColumn("arriving", prior_survival * delivered / in_transit)
        .withColumn(
            "delivered_pct", round_double(100 * F.sum("arriving").over(running_window))
        )
        .select("year_month", "day", in_transit, delivered, failed, "delivered_pct")
    )


def _max_event_ts(events: DataFrame) -> Column:
    return events.agg(F.max("event_ts")).scalar()
