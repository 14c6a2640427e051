"""Test additional reports on the 14-shipment example dataset against hand-calculated values."""

from decimal import Decimal

import pytest

from laneledger.operators import unfinished
from laneledger.operators.quality import recheck_flags
from laneledger.plans.catalog import REPORTS
from tests.comparing import collect_by_key, collect_rows
from tests.examples import (
    make_timestamp,
    with_updated_rows,
    create_df,
    numbers,
    build_example_tables,
)

EXPECTED_REPORTS = {
    "warehouse_vs_fleet": [
        ("WH1", *numbers("10.50 16 -34.4 60 57.14")),
        ("WH2", *numbers("27 16 68.8 50 57.14")),
    ],
    "worst_warehouse_by_metric": [
        ("avg_dwell_hours", "WH2", "South FC", 27),
        ("avg_total_fulfilment_days", "WH2", "South FC", 4.75),
        ("on_time_pct", "WH2", "South FC", 50),
    ],
    "warehouse_penalty_share": [
        ("WH1", "North FC", *numbers("12 57.14"), True),
        ("WH2", "South FC", *numbers("9 42.86"), True),
    ],
    "lowest_otd_lanes": [
        ("LN1", "WH1", "South", *numbers("2 50 12")),
        ("LN2", "WH2", "North", *numbers("2 50 9")),
        ("LN3", "WH1", "North", *numbers("3 66.67 0")),
    ],
    "carrier_premium": [
        ("CR", *numbers("11.33 66.67"), "CS", *numbers("1.08 0.67")),
        ("CS", *numbers("10.50 100"), "CS", *numbers("1 1")),
        ("CX", *numbers("21.01 50"), "CS", *numbers("2 0.50")),
    ],
    "carrier_peak_load": [
        ("CR", 3, 2, make_timestamp("2024-03-01T09:00")),
        ("CS", 1, 1, make_timestamp("2024-02-01T23:00")),
        ("CX", 2, 2, make_timestamp("2024-01-02T00:00")),
    ],
    "lane_baseline_review": [
        ("LN1", *numbers("3 2 50 1.50 3.50")),
        ("LN2", *numbers("2.50 2 50 2.50 4.75")),
        ("LN3", *numbers("1.25 3 66.67 1.25 4.63")),
    ],
    # Two shipments are one day late, with a penalty of 8.50 each. A 13-hour delay would cost 6.90.
    "fix_priorities": [
        (1, "lane", "WH1", "LN3", *numbers("24.96 3 1 1 8.50")),
        (2, "lane", "WH2", "LN2", *numbers("27.12 2 1 1 8.50")),
        (3, "warehouse", "WH2", None, *numbers("11 2 1 0 1.60")),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, example_dir, name):
    assert (
        sorted(collect_rows(REPORTS[name](spark, example_dir)))
        == EXPECTED_REPORTS[name]
    )


def test_recheck_fails_on_unrepaired_flags(example):
    assert collect_rows(recheck_flags(example.shipments), "bad_rows", "status") == [
        (3, "FAIL")
    ]


def test_kpi_cube_distinguishes_null_carrier_from_grand_total(spark, example_dir):
    cube_df = REPORTS["kpi_drilldown"](spark, example_dir)

    totals_df = cube_df.filter("rolled_up IN (13, 15) AND carrier_id IS NULL")

    assert collect_by_key(totals_df, "rolled_up", *cube_df.columns[5:]) == {
        13: numbers("1 1 0 4.75 12 8.50"),
        15: numbers("7 7 57.14 2.73 98.51 20.50"),
    }


def test_delete_and_penalty_upsert_restate_monthly_kpis(spark, folder_of):
    updated_tables = with_updated_rows(
        build_example_tables(), "shipments", "SHP3", late_penalty_cost=Decimal(1)
    )
    updates = [
        (1, make_timestamp("2024-06-01"), "DELETE", "SHP2", *[None] * 9),
        (
            2,
            make_timestamp("2024-06-01"),
            "UPSERT",
            *updated_tables["shipments"][2],
            None,
        ),
    ]
    folder = folder_of(build_example_tables() | {"shipment_updates": updates})

    monthly_rows = sorted(collect_rows(REPORTS["kpi_restatement"](spark, folder)))

    assert monthly_rows[0] == ("2024-01", *numbers("0 1 1 1 66.67 100 12 1"))
    assert monthly_rows[1] == ("2024-02", *numbers("0 0 0 2 50 50 8.50 8.50"))


def test_invoice_audit_uses_carrier_terms_as_of_order_time(spark, folder_of):
    # Both revisions take effect after the carrier's first order; the second supersedes the first.
    revisions = [
        (n, "CX", make_timestamp("2024-01-01", 6), 3, Decimal(cost))
        for n, cost in ((1, 99), (2, 13))
    ]
    folder = folder_of(build_example_tables() | {"carrier_revisions": revisions})

    audit_df = REPORTS["carrier_invoice_audit"](spark, folder).filter(
        "carrier_id = 'CX'"
    )

    assert sorted(collect_rows(audit_df)) == [
        ("CX", "2024-01", *numbers("2 1 22.01 15.40 1 0.61 1")),
        ("CX", "2024-04", *numbers("1 0 20.00 15.40 0 0 1")),
    ]


def test_spelling_variants_differ_only_by_case_and_separators(spark, folder_of):
    tables = with_updated_rows(
        build_example_tables(), "raw_orders", "ORD3", dest_region=" north"
    )
    tables = with_updated_rows(tables, "raw_orders", "ORD4", product_category="Homes")
    tables = with_updated_rows(tables, "stage_events", "EVT000", stage="IN TRANSIT")

    variants_df = REPORTS["spelling_variants"](spark, folder_of(tables))

    assert collect_by_key(variants_df, "value", "row_count", "usual_value") == {
        " north": (1, "North"),
        "IN TRANSIT": (1, "IN_TRANSIT"),
    }


def test_delivery_curve_handles_lost_unscanned_and_out_of_order_parcels(spark):
    def timestamp_for_hour(hour_offset):
        return make_timestamp("2024-05-01", hour_offset)

    shipment_ids = ("quick", "lost", "unscanned", "out of order", "under way")
    event_rows = [
        (shipment_id, "SHIPPED", timestamp_for_hour(0)) for shipment_id in shipment_ids
    ] + [
        ("quick", "DELIVERED", timestamp_for_hour(10)),
        ("lost", "LOST", timestamp_for_hour(30)),
        ("out of order", "DELIVERED", timestamp_for_hour(-5)),
        ("under way", "IN_TRANSIT", timestamp_for_hour(100)),
    ]
    shipment_rows = [
        (
            shipment_id,
            "O",
            None,
            "L",
            timestamp_for_hour(0),
            timestamp_for_hour(50),
            Decimal(1),
            Decimal(0),
            0,
        )
        for shipment_id in shipment_ids
    ]
    events_df = create_df(
        spark, "stage_events", [(str(n), *row) for n, row in enumerate(event_rows)]
    )

    curve_df = unfinished.compute_delivery_curves(
        events_df, create_df(spark, "shipments", shipment_rows[2:4])
    )

    assert collect_by_key(curve_df, *curve_df.columns[1:]) == {
        1: (5, 1, 0, 20),
        2: (4, 0, 1, 20),
        3: (3, 2, 0, 60),
    }


def test_undelivered_parcels_are_summarized_by_last_stage_and_inactivity(
    spark, example
):
    event_rows = [
        ("1", "A", "SHIPPED", make_timestamp("2024-05-01")),
        ("2", "A", "LOST", make_timestamp("2024-05-03")),
        ("3", "B", "SHIPPED", make_timestamp("2024-05-04")),
        ("4", "C", "SHIPPED", make_timestamp("2024-05-09")),
        ("5", "SHP1", "DELIVERED", make_timestamp("2024-05-11")),
    ]

    summary_df = unfinished.summarize_undelivered_parcels(
        create_df(spark, "stage_events", event_rows), example.shipments
    )

    assert collect_by_key(summary_df, *summary_df.columns) == {
        "LOST": (1, 1, 8),
        "SHIPPED": (2, 0, 4.5),
    }
