"""Test core results on the 14-shipment example dataset against hand-calculated values."""

from collections import Counter
from decimal import Decimal

import pytest

from laneledger.operators import carriers, findings, journeys, lifecycle, marts, quality
from laneledger.plans import kpis
from laneledger.plans.dataset import Dataset
from laneledger.plans.quality import base_table_constraints
from tests.comparing import collect_multiset, collect_by_key, collect_rows
from tests.examples import with_updated_rows, numbers, build_example_tables


@pytest.fixture
def variant(spark, folder_of):
    """Return a factory that builds the example dataset with one row modified."""

    def build_dataset(table, key, **overrides):
        return Dataset(
            spark,
            folder_of(
                with_updated_rows(build_example_tables(), table, key, **overrides)
            ),
        )

    return build_dataset


def bad_rows(dataset, shipments_df):
    report_df = quality.build_quality_report(
        dataset.orders, shipments_df, dataset.events
    )
    return [count for (count,) in collect_rows(report_df, "bad_rows")]


def test_order_deduplication_keeps_earliest_record(example):
    order_values = collect_by_key(example.orders, "order_id", "order_value")

    assert order_values == {f"ORD{n}": 100 for n in range(1, 15)}


def test_bad_row_counts_before_and_after_flag_repair(example):
    assert bad_rows(example, example.shipments) == [2, 1, 1, 1, 0, 3, 1]
    assert bad_rows(example, quality.repair_flags(example.shipments)) == [
        2,
        1,
        1,
        1,
        0,
        0,
        1,
    ]


def test_rule_passes_only_when_failure_count_equals_expected(example):
    tables = example.read("raw_orders"), example.shipments, example.events
    report_df = quality.build_quality_report(
        *tables, expected_failures={"T1": 3, "T2": 1}
    )

    results = collect_by_key(report_df, "test_id", "bad_rows", "status")

    assert (results["T1"], results["T2"], results["T5"]) == (
        (2, "FAIL"),
        (1, "PASS"),
        (2, "FAIL"),
    )


def test_expected_failures_rejects_unknown_rule(example):
    with pytest.raises(ValueError, match="T9"):
        quality.build_quality_report(
            example.orders, example.shipments, example.events, {"T9": 1}
        )


def test_repair_preview_skips_out_of_range_flags(variant):
    preview_df = quality.preview_flag_repair(
        variant("shipments", "SHP2", on_time_flag=2).shipments
    )

    assert collect_by_key(preview_df, "shipment_id", "correct_flag") == {
        "SHP5": 1,
        "SHP6": 0,
        "SHP9": 1,
    }


def test_lifecycle_includes_six_scan_shipments_with_missing_stages(example):
    dwell_hours = collect_by_key(
        example.lifecycle, "shipment_id", "warehouse_dwell_hours"
    )

    assert [dwell_hours.pop(f"SHP{n}") for n in range(1, 8)] == [
        12,
        12,
        24,
        30,
        9,
        9,
        None,
    ]
    assert not dwell_hours
    assert collect_rows(lifecycle.lifecycle_summary(example.lifecycle)) == [
        numbers("7 57.1 2.73 16.0 119 21")
    ]


def test_every_excluded_shipment_has_exclusion_reason(spark, example_dir):
    assert collect_by_key(
        kpis.lifecycle_exclusions(spark, example_dir), "shipment_id", "reason"
    ) == {
        "SHP8": "NOT_AFTER_SHIPPED",
        "SHP9": "NOT_AFTER_ORDER",
        "SHP10": "NOT_AFTER_SHIPPED",
        "SHP11": "NOT_AFTER_ORDER",
        "SHP12": "TOO_FEW_EVENTS",
        "SHP13": "TOO_MANY_EVENTS",
        "SHP14": "NO_EVENTS",
    }


def test_lifecycle_can_include_shipment_with_out_of_order_scans(variant):
    dataset = variant("stage_events", "EVT004", stage="DELIVERED")

    assert ("SHP1",) in collect_rows(
        quality.find_out_of_order_scans(dataset.events), "shipment_id"
    )
    assert ("SHP1",) in collect_rows(dataset.lifecycle, "shipment_id")


@pytest.mark.parametrize(
    ("mart", "expected"),
    [
        (
            marts.carrier_performance,
            {
                "CR": "3 2 66.67 2.29 -1.29 11.33 34 0 0.00",
                "CS": "1 1 100.00 2.50 -1.50 10.50 11 0 0.00",
                "CX": "2 1 50.00 2.50 1.00 21.01 42 12 28.56",
            },
        ),
        (
            marts.warehouse_performance,
            {"WH1": "5 10.50 2.38 3.16 60.00 12", "WH2": "2 27.00 3.63 4.75 50.00 9"},
        ),
        (
            marts.lane_performance,
            {
                "LN1": "2 2.50 -0.50 50 12",
                "LN2": "2 3.63 1.13 50 9",
                "LN3": "3 2.29 1.04 66.67 0",
            },
        ),
    ],
)
def test_mart_metrics(example, mart, expected):
    mart_df = mart(example.lifecycle)
    metric_columns = mart_df.columns[mart_df.columns.index("shipments") :]

    assert collect_by_key(mart_df, mart_df.columns[0], *metric_columns) == {
        k: numbers(v) for k, v in expected.items()
    }


def test_lane_shared_by_two_warehouses_has_two_rows(variant):
    mart_df = marts.lane_performance(
        variant("raw_orders", "ORD2", warehouse_id="WH2").lifecycle
    )

    assert collect_multiset(mart_df, "lane_id")[("LN1",)] == 2


def test_service_levels_use_unweighted_mean_of_rounded_rates(example):
    service_levels_df = findings.service_level_comparison(
        marts.carrier_performance(example.lifecycle)
    )

    assert collect_rows(service_levels_df) == [
        (1, "Standard", *numbers("2 4 83.34 10.92 0")),
        (2, "Express", *numbers("1 2 50.00 21.01 12")),
    ]


def test_top_lanes_break_ties_by_id_and_report_share_of_total_penalty(variant):
    tied_dataset = variant("shipments", "SHP4", late_penalty_cost=Decimal(12))
    top_lanes_df = findings.top_penalty_lanes(
        marts.lane_performance(tied_dataset.lifecycle), count=1
    )

    assert collect_rows(top_lanes_df, "dest_region", "pct_of_total_penalty") == [
        ("South", 50)
    ]


def test_pareto_labels_reflect_bucket_count(example):
    pareto_df = findings.lane_pareto(
        marts.lane_performance(example.lifecycle), buckets=2
    )

    assert collect_rows(pareto_df) == [
        (1, "Top 50% of lanes (worst)", 2, 21, 100),
        (2, "Other 50% of lanes", 1, 0, 0),
    ]


def test_monthly_otd_trend_and_headline_impact(example):
    assert collect_rows(
        findings.monthly_otd_trend(marts.kpi_daily(example.lifecycle))
    ) == [
        (1, "2024-01", *numbers("3 66.67 12")),
        (2, "2024-02", *numbers("2 50.00 9")),
        (3, "2024-03", *numbers("2 50.00 0")),
    ]
    assert collect_rows(findings.headline_impact(example.lifecycle)) == [
        (1, *numbers("7 57.1 99 21 20.8 108"))
    ]


def test_run_rate_is_null_for_single_order_timestamp(example):
    headline_df = findings.headline_impact(
        example.lifecycle.filter("shipment_id = 'SHP2'")
    )

    assert collect_rows(
        headline_df, "total_late_penalties", "annualized_penalty_run_rate"
    ) == [(12, None)]


def test_milestones_round_trip_through_event_log(awkward):
    milestones_df = awkward.journeys.drop("event_count").dropna(thresh=2)
    events_df = journeys.milestones_to_events(milestones_df)

    assert collect_multiset(
        journeys.pivot_journeys(events_df).drop("event_count")
    ) == collect_multiset(milestones_df)
    assert set(collect_multiset(events_df, "event_id").values()) == {1}


def test_constraint_report_lists_all_constraints_with_violation_counts(
    spark, folder_of
):
    tables = with_updated_rows(
        build_example_tables(), "shipments", "SHP2", shipment_id="SHP1", lane_id="LN9"
    )
    tables = with_updated_rows(
        tables, "raw_orders", "ORD1", units=None, warehouse_id="WAREHOUSE-1"
    )

    report_rows = collect_rows(base_table_constraints(spark, folder_of(tables)))

    assert Counter(violation_type for _, _, violation_type, _ in report_rows) == {
        "MISSING": 32,
        "TOO_LONG": 21,
        "DUPLICATE": 6,
        "UNKNOWN": 5,
    }
    assert sorted(row for row in report_rows if row[-1]) == [
        ("orders", "units", "MISSING", 1),
        ("orders", "warehouse_id", "TOO_LONG", 1),
        ("orders", "warehouse_id", "UNKNOWN", 1),
        ("shipments", "lane_id", "UNKNOWN", 1),
        ("shipments", "shipment_id", "DUPLICATE", 1),
    ]


def test_carrier_contributions_sum_to_network_otd_change(awkward):
    breakdown_df = carriers.otd_change_breakdown(awkward.lifecycle)
    monthly_df = breakdown_df.groupBy("year_month", "network_points").sum(
        *breakdown_df.columns[-2:]
    )

    residuals = [
        abs(change - performance - mix)
        for _, change, performance, mix in collect_rows(monthly_df)
    ]

    assert len(residuals) == 4
    # Each month combines 13 values, each with a rounding error of up to 0.005.
    assert max(residuals) <= Decimal("0.065")
