"""Audit promised delivery dates and billed amounts against carrier terms."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY, add_days, year_month
from laneledger.functions.delivery import (
    DISTANCE_RATE,
    PenaltyTerms,
    cents_to_dollars,
    is_late,
    rated_cost,
)
from laneledger.functions.exact import round_decimal, total
from laneledger.operators.marts import filter_has_carrier
from laneledger.operators.orders import join_orders

_SAMPLE_SALT_BUCKETS = 64


def sla_assessment(
    shipments: DataFrame, orders: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Check deliveries against current carrier SLAs; null if the carrier or order is missing."""
    due_ts = add_days("order_ts", "sla_days")
    return (
        join_orders(shipments, orders, "left")
        .join(carriers, "carrier_id", "left")
        .select(
            "shipment_id",
            "carrier_id",
            due_ts.alias("due_ts"),
            (F.col("actual_delivery_ts") <= due_ts).cast("int").alias("on_time"),
            (F.col("promised_delivery_ts") == due_ts).alias("promise_matches"),
        )
    )


def late_penalties(
    shipments: DataFrame, terms: PenaltyTerms = PenaltyTerms()
) -> DataFrame:
    """Compute each shipment's penalty from its dates and compare it with the billed penalty."""
    penalty_due = cents_to_dollars(terms.cents_due(durations.breach()))
    return shipments.select(
        "shipment_id",
        (F.greatest(durations.breach(), F.lit(0)) / DAY).alias("days_late"),
        penalty_due.alias("penalty_due"),
        F.col("late_penalty_cost").alias("penalty_billed"),
        round_decimal(F.col("late_penalty_cost") - penalty_due).alias("overbilled"),
    )


def shipment_rating(
    shipments: DataFrame,
    carriers: DataFrame,
    lanes: DataFrame,
    distance_rate: Decimal = DISTANCE_RATE,
) -> DataFrame:
    """Compute each shipment's list price and surcharge; null if the carrier or lane is missing."""
    price = rated_cost(distance_rate)
    return (
        shipments.join(carriers, "carrier_id", "left")
        .join(lanes, "lane_id", "left")
        .select(
            "shipment_id",
            price.alias("rated_cost"),
            "shipping_cost",
            round_decimal(F.col("shipping_cost") - price).alias("surcharge"),
        )
    )


def carrier_terms(revisions: DataFrame) -> DataFrame:
    """Build SCD Type 2 carrier terms, valid from ``effective_ts`` until ``expiry_ts`` (null if open).

    If two revisions have the same ``effective_ts``, the later revision supersedes the earlier one.
    """
    revision_window = Window.partitionBy("carrier_id").orderBy(
        "effective_ts", "revision_id"
    )
    periods = revisions.withColumn(
        "expiry_ts", F.lead("effective_ts").over(revision_window)
    )
    return periods.filter(~F.col("effective_ts").eqNullSafe(F.col("expiry_ts")))


def with_terms_in_force(shipments: DataFrame, revisions: DataFrame) -> DataFrame:
    """Join the carrier's terms as of ``order_ts``; null before its first terms take effect.

    Validity periods don't overlap, so this point-in-time lookup neither duplicates nor sorts rows.
    """
    terms = carrier_terms(revisions).withColumnRenamed("carrier_id", "terms_carrier_id")
    join_conditions = [
        F.col("carrier_id") == F.col("terms_carrier_id"),
        F.col("effective_ts") <= F.col("order_ts"),
        F.col("expiry_ts").isNull() | (F.col("order_ts") < F.col("expiry_ts")),
    ]
    return shipments.join(terms, join_conditions, "left").drop("terms_carrier_id")


def carrier_invoice_audit(
    shipments: DataFrame,
    orders: DataFrame,
    lanes: DataFrame,
    revisions: DataFrame,
    allowed_surcharge: Decimal = Decimal("6"),
) -> DataFrame:
    """Audit each carrier's monthly charges and promised dates against its terms at order time.

    Shipments with no terms in effect are counted but excluded from the other metrics.
    """
    enriched = join_orders(
        filter_has_carrier(shipments), orders.select("order_id", "order_ts")
    ).join(lanes, "lane_id")
    has_terms = F.col("effective_ts").isNotNull()
    overcharge = F.col("shipping_cost") - rated_cost(surcharge=allowed_surcharge)
    promise_mismatch = F.col("promised_delivery_ts") != add_days("order_ts", "sla_days")
    return (
        with_terms_in_force(enriched, revisions)
        .groupBy("carrier_id", year_month("order_ts").alias("year_month"))
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(~has_terms).alias("without_terms"),
            total(F.when(has_terms, F.col("shipping_cost"))).alias("billed_usd"),
            total(rated_cost()).alias("rated_usd"),
            F.count_if(overcharge > 0).alias("overbilled_shipments"),
            total(F.when(overcharge > 0, overcharge)).alias("overbilled_usd"),
            F.count_if(promise_mismatch).alias("promise_mismatches"),
        )
    )


def audit_sample(
    shipments: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``per_stratum`` shipments per carrier and late status.

    Selects the lowest seeded hashes of the shipment id, so the result doesn't depend on row order
    or file layout. ``weight`` is the number of shipments each sampled row represents. The top-N
    runs per salt bucket first and then per stratum, so no task ranks a whole stratum.
    """
    stratified = shipments.withColumn(
        "stratum", F.struct("carrier_id", is_late().alias("late"))
    )
    stratum_sizes = stratified.groupBy("stratum").agg(
        F.count("*").alias("stratum_rows")
    )
    sampled = stratified.withColumn("ticket", F.xxhash64(F.lit(seed), "shipment_id"))
    for partition_cols in (
        ["stratum", F.pmod("ticket", _SAMPLE_SALT_BUCKETS)],
        ["stratum"],
    ):
        rank = F.row_number().over(
            Window.partitionBy(partition_cols).orderBy("ticket", "shipment_id")
        )
        sampled = sampled.withColumn("place", rank).filter(
            F.col("place") <= per_stratum
        )
    stratum_size = F.col("stratum_rows")
    return sampled.join(stratum_sizes, "stratum").select(
        "shipment_id",
        "stratum.*",
        "shipping_cost",
        "late_penalty_cost",
        stratum_size,
        (stratum_size / F.least(stratum_size, F.lit(per_stratum))).alias("weight"),
    )
