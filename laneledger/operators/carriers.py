"""Carrier performance trends, peak load and SLA what-if analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY, date_of, hour_start, year_month
from laneledger.functions.delivery import PenaltyTerms, cents_to_dollars
from laneledger.functions.exact import percent, round_decimal, round_double
from laneledger.operators import totals
from laneledger.operators.marts import order_date, filter_has_carrier

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def carrier_peak_load(lifecycle: DataFrame) -> DataFrame:
    """Compute each carrier's peak number of in-transit shipments and when it was first reached.

    A shipment is in transit over ``[shipped_ts, delivered_ts)``. The running count is computed per
    hour and offset by the total of earlier hours, so no task scans all of a carrier's events.
    """
    is_departure = F.col("move") == "shipped_ts"
    load_changes = (
        filter_has_carrier(lifecycle)
        .unpivot("carrier_id", ["shipped_ts", "delivered_ts"], "move", "moment")
        .groupBy("carrier_id", "moment")
        .agg(
            F.count_if(is_departure).alias("shipments"),
            F.sum(F.when(is_departure, 1).otherwise(-1)).alias("change"),
        )
        .withColumn("hour", hour_start("moment"))
    )
    within_hour = Window.partitionBy("carrier_id", "hour").orderBy("moment")
    across_hours = Window.partitionBy("carrier_id").orderBy("hour")
    peak_aggregates = [
        F.sum("shipments").alias("shipments"),
        F.max("load").alias("load"),
        F.min_by("moment", F.struct(-F.col("load"), "moment")).alias("moment"),
    ]
    hourly_peaks = (
        load_changes.withColumn("load", F.sum("change").over(within_hour))
        .groupBy("carrier_id", "hour")
        .agg(*peak_aggregates, F.sum("change").alias("change"))
    )
    opening_load = F.sum("change").over(across_hours) - F.col("change")
    return (
        hourly_peaks.withColumn("load", opening_load + F.col("load"))
        .groupBy("carrier_id")
        .agg(*peak_aggregates)
        .withColumnsRenamed({"load": "peak_in_transit", "moment": "peak_ts"})
    )


def rolling_carrier_otd(lifecycle: DataFrame) -> DataFrame:
    """Compute rolling 28-day metrics and the prior period's on-time rate by carrier and order date."""
    daily_totals = totals.aggregate_by(
        filter_has_carrier(lifecycle), "carrier_id", order_date()
    )
    date_window = Window.partitionBy("carrier_id").orderBy(F.unix_date("order_date"))
    current = date_window.rangeBetween(-27, 0)
    prior = date_window.rangeBetween(-55, -28)
    shipments = F.sum("shipments")
    on_time = F.sum("on_time_shipments")
    return daily_totals.select(
        "carrier_id",
        "order_date",
        shipments.over(current).alias("shipments_28d"),
        percent(on_time.over(current), shipments.over(current)).alias(
            "on_time_pct_28d"
        ),
        round_decimal(F.sum("penalties").over(current)).alias("penalty_28d"),
        percent(on_time.over(prior), shipments.over(prior)).alias("prior_on_time_pct"),
    )


def otd_change_breakdown(lifecycle: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in on-time rate into rate and mix effects per carrier.

    ``performance_points`` come from the carrier's own rate changing, and ``mix_points`` from volume
    moving to or from a carrier that is better or worse than the network. Before rounding, they sum
    over all carriers, including the null carrier, to the network change in percentage points.
    """
    month = F.trunc(date_of("order_ts"), "month").alias("month")
    periods = F.posexplode(F.lit(["now", "before"])).alias("age", "side")
    pivoted = (
        totals.aggregate_by(lifecycle, month, "carrier_id")
        .select("*", periods)
        .groupBy(F.add_months("month", "age").alias("month"), "carrier_id")
        .pivot("side", ["now", "before"])
        .agg(
            F.sum("shipments").alias("shipments"),
            F.sum("on_time_shipments").alias("on_time"),
        )
    )
    share, rate, network_rate = _period_metrics("now")
    prior_share, prior_rate, prior_network_rate = _period_metrics("before")
    # A carrier absent from one of the two months contributes only a mix effect.
    rate, prior_rate = F.coalesce(rate, prior_rate), F.coalesce(prior_rate, rate)
    avg_rate_gap = (rate - network_rate + prior_rate - prior_network_rate) / 2
    return pivoted.select(
        year_month("month").alias("year_month"),
        "carrier_id",
        round_double(network_rate - prior_network_rate).alias("network_points"),
        round_double((share + prior_share) / 2 * (rate - prior_rate)).alias(
            "performance_points"
        ),
        round_double((share - prior_share) * avg_rate_gap).alias("mix_points"),
    ).dropna(subset="network_points")


def sla_what_if(
    lifecycle: DataFrame,
    candidate_days: Sequence[int] = range(1, 15),
    terms: PenaltyTerms = PenaltyTerms(),
) -> DataFrame:
    """Simulate each carrier's on-time rate and penalties for each SLA in ``candidate_days``."""
    lateness = F.col("lead_time") - F.col("candidate_days") * DAY
    return (
        filter_has_carrier(lifecycle)
        .select("carrier_id", durations.lead_time().alias("lead_time"))
        .withColumn("candidate_days", F.explode(F.lit(list(candidate_days))))
        .groupBy("carrier_id", "candidate_days")
        .agg(
            F.count("*").alias("shipments"),
            percent(F.count_if(lateness <= 0), F.count("*")).alias("on_time_pct"),
            cents_to_dollars(F.sum(terms.cents_due(lateness))).alias("penalty_usd"),
        )
    )


def transit_percentiles(lifecycle: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 transit days per carrier, by order month and overall (``ALL``)."""
    percentiles = F.percentile_approx(
        "transit_days", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        filter_has_carrier(lifecycle)
        .withColumn("period", F.explode(F.array(year_month("order_ts"), F.lit("ALL"))))
        .groupBy("carrier_id", "period")
        .agg(
            F.count("*").alias("shipments"),
            percentiles[0].alias("p50_days"),
            percentiles[1].alias("p90_days"),
            percentiles[2].alias("p99_days"),
        )
    )


def _period_metrics(period: str) -> tuple[Column, Column, Column]:
    """Return a month's carrier volume share, carrier on-time rate and network on-time rate."""
    shipments = F.col(f"{period}_shipments")
    on_time = F.col(f"{period}_on_time")
    month_window = Window.partitionBy("month")
    volume = F.sum(shipments).over(month_window)
    network_rate = 100 * F.sum(on_time).over(month_window) / volume
    return F.zeroifnull(shipments) / volume, 100 * on_time / shipments, network_rate
