"""Order deduplication and joins to shipments and lanes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.delivery import is_late
from laneledger.functions.exact import round_decimal
from laneledger.operators.constraints import (
    SHARE,
    repartition_with_salt,
    estimate_num_partitions,
)
from laneledger.operators.tables import apply_bloom_filter
from laneledger.sources.schema import ORDERS

# Versions of an order are ranked by these columns in ascending order.
_DEDUP_SORT_COLUMNS = ORDERS.columns[1:]


def deduplicate_orders(
    raw_orders: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the earliest version of each order, breaking ties by the remaining columns ascending.

    The ``within`` columns are added to the deduplication key.

    Using an aggregation combines duplicates before the shuffle and computes ``aggregates`` over all
    of an order's rows in the same pass. The two most used columns are derived from only the sort
    columns they depend on, so Spark can prune the rest for the many queries that need just those.
    """
    earliest = F.min(F.struct(*_DEDUP_SORT_COLUMNS))
    return raw_orders.groupBy(*within, "order_id").agg(
        F.min("order_ts").alias("order_ts"),
        F.min(F.struct("order_ts", "warehouse_id"))["warehouse_id"].alias(
            "warehouse_id"
        ),
        *(earliest[name].alias(name) for name in _DEDUP_SORT_COLUMNS[2:]),
        *aggregates,
    )


def deduplicate_orders_by_ids(
    raw_orders: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Apply ``deduplicate_orders``, given all ``duplicate_ids`` and the ``count`` of each.

    Few other orders are shuffled. The counts are summed eagerly to choose how many partitions sort
    the duplicates, so an extract that was sent twice needs no extra memory.
    """
    unique_orders = apply_bloom_filter(
        raw_orders, duplicate_ids, "order_id", how="left_anti"
    )
    candidates = apply_bloom_filter(raw_orders, duplicate_ids, "order_id")
    (row_count,) = duplicate_ids.agg(F.zeroifnull(F.sum("count"))).first()
    if (num_partitions := estimate_num_partitions(row_count)) > 1:
        salted = deduplicate_orders(
            repartition_with_salt(candidates, ["order_id"], num_partitions),
            within=[SHARE],
        )
        candidates = salted.drop(SHARE).repartition(num_partitions, "order_id")
    return unique_orders.unionByName(deduplicate_orders(candidates))


def join_orders(
    shipments: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join shipments to their orders, allowing for skew on the order id.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle.
    Freshly deduplicated orders are already partitioned by id and would skip theirs, so a copy of
    the id is used as the join key.
    """
    return shipments.join(
        orders.withColumn("order_id", F.concat("order_id")), "order_id", how
    )


def find_duplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Return orders with multiple rows; ``versions`` is 1 if the rows are exact duplicates."""
    versions = raw_orders.groupBy(ORDERS.columns).agg(F.count("*").alias("copies"))
    orders = deduplicate_orders(
        versions,
        F.sum("copies").alias("raw_rows"),
        F.count("*").alias("versions"),
        F.max("order_ts").alias("last_order_ts"),
        F.sum(F.col("order_value") * F.col("copies")).alias("raw_value"),
    )
    return orders.filter(F.col("raw_rows") > 1).select(
        "order_id",
        "raw_rows",
        "versions",
        F.col("order_ts").alias("first_order_ts"),
        "last_order_ts",
        round_decimal(F.col("raw_value") - F.col("order_value")).alias(
            "discarded_value"
        ),
    )


def select_direct_lanes(lanes: DataFrame) -> DataFrame:
    """Select one lane per warehouse and region, taking the lowest id if there are several."""
    return lanes.groupBy(
        F.col("origin_warehouse_id").alias("warehouse_id"), "dest_region"
    ).agg(
        F.min("lane_id").alias("lane_id"),
        F.min_by("baseline_transit_days", "lane_id").alias("baseline_transit_days"),
    )


def assign_lanes(orders: DataFrame, lanes: DataFrame) -> DataFrame:
    """Assign each order a shipment id and a lane. The lane is null if none serves the route."""
    return orders.join(
        select_direct_lanes(lanes), ["warehouse_id", "dest_region"], "left"
    ).select(
        "order_id",
        F.replace("order_id", F.lit("ORD"), F.lit("SHP")).alias("shipment_id"),
        "warehouse_id",
        "dest_region",
        "lane_id",
        "baseline_transit_days",
    )


def assess_order_fulfilment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute each order's outcome. An order is on time only if all its shipments are."""
    deliveries = shipments.groupBy("order_id").agg(
        F.count("*").alias("shipments"),
        F.count_if(is_late()).alias("late_shipments"),
        F.max("actual_delivery_ts").alias("completed_ts"),
        (F.sum("shipping_cost") + F.sum("late_penalty_cost")).alias("total_cost"),
    )
    outcome = (
        F.when(F.col("shipments").isNull(), "NO_SHIPMENT")
        .when(F.col("late_shipments") > 0, "LATE")
        .otherwise("ON_TIME")
    )
    return orders.join(deliveries, "order_id", "left").select(
        "order_id",
        "order_value",
        F.zeroifnull("shipments").alias("shipments"),
        F.zeroifnull("late_shipments").alias("late_shipments"),
        "completed_ts",
        round_decimal(F.zeroifnull("total_cost")).alias("total_cost"),
        outcome.alias("outcome"),
    )
