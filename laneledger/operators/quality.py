"""The seven data-quality rules, queries for failing rows, and on-time flag repair."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.columns import any_of, is_true
from laneledger.functions.delivery import correct_flag, flag_mismatch, repaired_flag
from laneledger.functions.exact import percent, round_decimal
from laneledger.operators.journeys import MILESTONES, stage_timestamp
from laneledger.operators.orders import join_orders
from laneledger.operators.tables import sort_report, union_all

RULES = {
    "T1": "Every scan belongs to a known shipment",
    "T2": "No parcel is scanned as delivered before it is scanned as shipped",
    "T3": "No shipment is delivered before it was ordered",
    "T4": "Every shipment names a carrier",
    "T5": "Every order id occurs once",
    "T6": "The on-time flag agrees with the delivery dates",
    "T7": "Every shipment flagged late carries a penalty",
}


def resolve_expected_failures(
    expected_failures: Mapping[str, int] | None = None,
) -> dict[str, int]:
    """Return each rule's expected failure count, defaulting to 0. Raises on an unknown rule."""
    expected = dict.fromkeys(RULES, 0) | dict(expected_failures or {})
    if unknown := expected.keys() - RULES.keys():
        raise ValueError(f"no such quality rules: {sorted(unknown)}")
    return expected


def build_quality_report(
    orders: DataFrame,
    shipments: DataFrame,
    events: DataFrame,
    expected_failures: Mapping[str, int] | None = None,
) -> DataFrame:
    """Report the bad row count and pass/fail status of each rule.

    A rule passes only if the count equals the expected number (0 by default): a known defect that
    disappears is as suspect as a new one. Rules on the same rows share a single pass.
    """
    expected = resolve_expected_failures(expected_failures)
    known_ids = shipments.select("shipment_id", F.lit(True).alias("known"))
    scans = _summarize_scans(events).join(known_ids, "shipment_id", "left")
    scan_rules = {
        "T1": F.sum(F.when(F.col("known").isNull(), F.col("events"))),
        "T2": F.count_if(_delivered_before_shipped()),
    }
    order_ids = orders.groupBy("order_id").agg(
        F.min("order_ts").alias("order_ts"), F.count("*").alias("copies")
    )
    shipment_rules = {
        test_id: F.count_if(violation)
        for test_id, violation in _build_shipment_checks().items()
    }
    # Only T3 needs the join to orders, so evaluate it separately and shuffle only its columns.
    order_rule = {"T3": shipment_rules.pop("T3")}
    reports = [
        _evaluate_rules(scans, scan_rules, expected),
        _evaluate_rules(order_ids, {"T5": F.sum(F.col("copies") - 1)}, expected),
        _evaluate_rules(join_orders(shipments, order_ids), order_rule, expected),
        _evaluate_rules(shipments, shipment_rules, expected),
    ]
    return sort_report(union_all(reports), "test_id")


def recheck_flags(shipments: DataFrame) -> DataFrame:
    """Return the quality report row for the on-time flag rule, which must pass after a repair."""
    report = _evaluate_rules(
        shipments, {"T6": F.count_if(flag_mismatch())}, resolve_expected_failures()
    )
    return report.drop("expected_failures")


def find_orphan_events(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return scanned ids with no matching shipment, with their scan counts and time range.

    Milestones are aggregated into one row per id and only other stages get separate rows, so
    counting distinct stages shuffles about one row per parcel rather than one per scan.
    """
    other_stage = F.when(~F.col("stage").isin(*MILESTONES), F.col("stage")).alias(
        "other_stage"
    )
    scan_summary = events.groupBy("shipment_id", other_stage).agg(
        F.count("*").alias("events"),
        sum(
            F.isnotnull(F.max(stage_timestamp(stage))).cast("int")
            for stage in MILESTONES
        ).alias("reached"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return (
        scan_summary.join(shipments, "shipment_id", "left_anti")
        .groupBy("shipment_id")
        .agg(
            F.sum("events").alias("events"),
            (F.sum("reached") + F.count("other_stage")).alias("stages"),
            F.min("first_event_ts").alias("first_event_ts"),
            F.max("last_event_ts").alias("last_event_ts"),
        )
    )


def find_out_of_order_scans(events: DataFrame) -> DataFrame:
    """Return scanned ids with any delivery scan strictly before any shipping scan.

    Comparing the first delivery with the last shipping scan covers every pair without a self-join.
    """
    scans = events.filter(F.col("stage").isin("SHIPPED", "DELIVERED"))
    return _summarize_scans(scans).filter(_delivered_before_shipped()).drop("events")


def find_shipment_failures(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per shipment and rule that fails before or after the flag repair.

    The repair doesn't update penalties, so it can turn a wrong flag into a missing penalty.
    """
    check_results = F.struct(
        *(
            violation.alias(test_id)
            for test_id, violation in _build_shipment_checks().items()
        )
    )
    checked_shipments = (
        join_orders(shipments, orders, "left")
        .withColumn("before", check_results)
        .transform(repair_flags)
        .withColumn("after", check_results)
    )
    outcomes = [
        F.struct(
            F.lit(test_id).alias("test_id"),
            F.col("before")[test_id].alias("fails_before"),
            F.col("after")[test_id].alias("fails_after"),
        )
        for test_id in _build_shipment_checks()
    ]
    return (
        checked_shipments.select(
            "shipment_id", "order_id", F.inline(F.array(*outcomes))
        )
        .filter(F.col("fails_before") | F.col("fails_after"))
        .select("shipment_id", "test_id", "order_id", "fails_before", "fails_after")
    )


def violates_shipment_rule() -> Column:
    """Return whether a shipment, joined with its order, violates any shipment rule."""
    return any_of(_build_shipment_checks().values())


def preview_flag_repair(shipments: DataFrame) -> DataFrame:
    """Return the flags that a repair would change, with the dates that contradict them."""
    return shipments.filter(flag_mismatch()).select(
        "shipment_id",
        F.col("on_time_flag").alias("current_flag"),
        correct_flag().alias("correct_flag"),
        "order_id",
        "actual_delivery_ts",
        "promised_delivery_ts",
    )


def repair_flags(shipments: DataFrame) -> DataFrame:
    """Correct the on-time flags of shipment or lifecycle rows, leaving other columns unchanged."""
    return shipments.withColumn("on_time_flag", repaired_flag())


def summarize_raw_shipments(shipments: DataFrame) -> DataFrame:
    """Compute control totals of raw shipments. The on-time rate excludes those with no carrier."""
    flag = F.when(F.col("carrier_id").isNotNull(), F.col("on_time_flag"))
    return shipments.agg(
        F.count("*").alias("shipments"),
        percent(F.sum(flag), F.count(flag), 1).alias("on_time_pct"),
        round_decimal(F.sum("shipping_cost"), 0).alias("total_shipping_cost"),
        round_decimal(F.sum("late_penalty_cost"), 0).alias("total_late_penalties"),
    )


def _build_shipment_checks() -> dict[str, Column]:
    """Return the violation predicate of each shipment rule. ``order_ts`` may be null."""
    return {
        "T3": is_true(F.col("actual_delivery_ts") < F.col("order_ts")),
        "T4": F.col("carrier_id").isNull(),
        "T6": flag_mismatch(),
        "T7": (F.col("on_time_flag") == 0) & (F.col("late_penalty_cost") == 0),
    }


def _summarize_scans(events: DataFrame) -> DataFrame:
    delivered_ts = stage_timestamp("DELIVERED")
    shipped_ts = stage_timestamp("SHIPPED")
    return events.groupBy("shipment_id").agg(
        F.count("*").alias("events"),
        F.min(delivered_ts).alias("first_delivered_ts"),
        F.max(shipped_ts).alias("last_shipped_ts"),
        F.count(delivered_ts).alias("delivered_events"),
        F.count(shipped_ts).alias("shipped_events"),
    )


def _delivered_before_shipped() -> Column:
    return F.col("first_delivered_ts") < F.col("last_shipped_ts")


def _evaluate_rules(
    df: DataFrame, failure_counts: Mapping[str, Column], expected: Mapping[str, int]
) -> DataFrame:
    """Return one report row for each aggregate in ``failure_counts``."""
    results = [
        F.struct(
            F.lit(test_id).alias("test_id"),
            F.lit(RULES[test_id]).alias("rule"),
            F.zeroifnull(count).alias("bad_rows"),
            F.lit(expected[test_id]).cast("bigint").alias("expected_failures"),
        )
        for test_id, count in failure_counts.items()
    ]
    status = F.when(F.col("bad_rows") == F.col("expected_failures"), "PASS").otherwise(
        "FAIL"
    )
    report = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return report.withColumn("status", status)
