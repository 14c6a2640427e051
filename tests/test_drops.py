"""Tests for validating and loading raw CSV drops. Lines are synthetic, many deliberately corrupt."""

from decimal import Decimal

from laneledger.jobs import additions, drops, reporting
from laneledger.operators import landing, marts
from laneledger.operators.journeys import MILESTONES
from laneledger.sources.schema import ORDERS
from tests.comparing import collect_multiset, collect_by_key, collect_rows
from tests.examples import make_timestamp, create_df

VALID_SHIPMENT_LINE = "S1,O1,,LN1,2024-01-03T00:00:00,2024-01-02T00:00:00,9.5,0.0,1"


def make_order_line(
    time="2024-01-01T00:00:00", category="Home", value="1.5", units="1"
):
    return f"O1,{time},WH1,South,{category},{value},{units}"


def create_lines_df(spark, *files):
    """Build a landing DataFrame from (drop ID, file name, data lines), adding a header per file."""
    lines = [
        (drop_id, file_name, line_no, text)
        for drop_id, file_name, data_lines in files
        for line_no, text in enumerate(["header", *data_lines], 1)
    ]
    return create_df(
        spark, "landing_lines", [(n, *line) for n, line in enumerate(lines)]
    )


def test_quarantines_invalid_lines_with_first_matching_reason(spark, store):
    valid_lines = [
        make_order_line(category="𝔚" * 30),
        make_order_line(value="99999999.994", units="-2147483648"),
    ]
    invalid_lines = {
        "": "MALFORMED",
        make_order_line() + ",": "MALFORMED",
        make_order_line(category='27" screens'): "MALFORMED",
        make_order_line(category='"open', units=""): "MALFORMED",
        make_order_line(category=' "padded"'): "MALFORMED",
        make_order_line(category='""', units="x"): "MISSING",
        make_order_line(time="2023-02-29T00:00:00", category="x" * 31): "BAD_VALUE",
        make_order_line(time="2024-01-01 00:00:00"): "BAD_VALUE",
        make_order_line(value="99999999.995"): "BAD_VALUE",
        make_order_line(value='"1,000"'): "BAD_VALUE",
        make_order_line(value="9" * 5000): "BAD_VALUE",
        make_order_line(units="2147483648"): "BAD_VALUE",
        make_order_line(units="1 "): "BAD_VALUE",
        make_order_line(category="𝔚" * 31): "TOO_LONG",
        make_order_line(category='"' + '""a,' * 20_000 + '"'): "TOO_LONG",
    }

    with store.transaction() as tx:
        drops.quarantine_bad_lines(
            tx,
            create_lines_df(spark, (1, "orders.csv", [*valid_lines, *invalid_lines])),
        )

    assert (
        collect_by_key(store.read(drops.QUARANTINE_TABLE), "line_text", "reason")
        == invalid_lines
    )
    assert store.snapshot().notes[drops.QUARANTINE_TABLE] == {
        "good": len(valid_lines),
        "bad": len(invalid_lines),
    }


def test_fields_are_unquoted_and_cast_but_not_trimmed(spark):
    line = make_order_line('"2024-03-10T02:30:00"', '" a,""b""\\"', "-0.005", "007")
    valid_df = landing.select_valid_rows(
        landing.parse_file(create_lines_df(spark, (1, "orders.csv", [line])), ORDERS)
    )

    assert collect_rows(
        valid_df, "order_ts", "product_category", "order_value", "units"
    ) == [(make_timestamp("2024-03-10T02:30"), ' a,"b"\\', Decimal("-0.01"), 7)]


def test_drops_load_atomically_and_are_overwritten_on_reload(spark, example, store):
    def load_and_collect_orders(*files):
        with store.transaction() as tx:
            drops.load_drops(tx, create_lines_df(spark, *files), example.network)
        return sorted(collect_rows(store.read("drop_orders"), "drop_id", "units"))

    assert load_and_collect_orders(
        (1, "orders.csv", [make_order_line(units="2"), make_order_line(units="1")]),
        (1, "shipments.csv", [VALID_SHIPMENT_LINE]),
        (2, "orders.csv", [make_order_line(), "cut,short"]),
        (3, "shipments.csv", [VALID_SHIPMENT_LINE]),
        (4, "orders.csv", [make_order_line(units="4")]),
        (5, "orders.csv", [make_order_line(units="5")]),
    ) == [(1, 1), (4, 4), (5, 5)]
    error_counts = collect_by_key(
        store.read(drops.VERDICTS_TABLE), "drop_id", "bad_lines", "unknown_order"
    )
    assert (error_counts[2], error_counts[3]) == ((1, 0), (0, 1))

    assert load_and_collect_orders(
        (1, "orders.csv", [make_order_line(units="many")]),
        (2, "orders.csv", [make_order_line(units="2")]),
        (4, "orders.csv", [make_order_line(units="4")]),
    ) == [(2, 2), (4, 4), (5, 5)]
    assert store.read("drop_shipments").isEmpty()
    assert collect_rows(store.read("drop_bad_lines"), "drop_id", "reason") == [
        (1, "BAD_VALUE")
    ]
    store.register_views()
    assert collect_rows(spark.sql("SELECT count(*) FROM drop_orders")) == [(3,)]
    assert any("/drop_orders/" in folder for folder in store.unused_folders())


def test_reports_each_validation_error_with_line_column_and_value(
    spark, example, store
):
    unknown_warehouse_line = make_order_line().replace("O1", "O2").replace("WH1", "WH9")
    lines_df = create_lines_df(
        spark,
        (
            1,
            "orders.csv",
            [
                make_order_line(category="", units="x"),
                unknown_warehouse_line,
                unknown_warehouse_line,
                "cut,short",
            ],
        ),
        (
            1,
            "shipments.csv",
            [VALID_SHIPMENT_LINE, VALID_SHIPMENT_LINE.replace("O1", "O2")],
        ),
        (2, "orders.csv", [make_order_line()]),
    )

    with store.transaction() as tx:
        errors_df = drops.report_validation_errors(tx, lines_df, example.network)

    assert collect_multiset(
        errors_df, "file_name", "line_no", "column_name", "reason", "field_text"
    ) == {
        ("orders.csv", 2, "product_category", "MISSING", None): 1,
        ("orders.csv", 2, "units", "BAD_VALUE", "x"): 1,
        ("orders.csv", 3, "warehouse_id", "UNKNOWN_REFERENCE", "WH9"): 1,
        ("orders.csv", 5, None, "MALFORMED", None): 1,
        ("shipments.csv", 2, "order_id", "UNKNOWN_REFERENCE", "O1"): 1,
        ("shipments.csv", 3, "shipment_id", "DUPLICATE_KEY", "S1"): 1,
    }


def test_appended_drops_update_marts_and_lowest_drop_id_takes_precedence(
    spark, example, store
):
    def make_drop(drop_id, cost, order_time, *extra_scans):
        shipment = VALID_SHIPMENT_LINE.replace("9.5,0.0,1", f"{cost},0.0,0")
        scans = [
            f"N{n},S1,{stage},2024-01-01T1{n}:00:00"
            for n, stage in enumerate(MILESTONES)
        ]
        return (
            (drop_id, "orders.csv", [make_order_line(order_time)]),
            (drop_id, "shipments.csv", [shipment, shipment.replace("S1", "SHP1")]),
            (drop_id, "stage_events.csv", [*scans, *extra_scans]),
        )

    high_id_drop = make_drop(
        7, "70", "2023-12-30T00:00:00", "X,SHP3,RETURNED,2024-06-01T00:00:00"
    )
    low_id_drop = make_drop(
        2, "20", "2023-12-31T00:00:00", "X,SHP4,RETURNED,2024-06-01T00:00:00"
    )
    backdated_drop = [
        (
            9,
            "orders.csv",
            [make_order_line("2023-12-29T00:00:00").replace("O1", "ORD2")],
        )
    ]
    rejected_drop = make_drop(1, "10", "2023-12-01T00:00:00", "cut,short")
    with store.transaction() as tx:
        tx.replace_all(example.extracts() | {"orders": example.orders})
        reporting.build_kpi_marts(
            tx, tx.replace(reporting.LIFECYCLE_TABLE, example.lifecycle)
        )
    initial_snapshot = store.snapshot()

    for batch in (
        high_id_drop,
        (*low_id_drop, *backdated_drop, *rejected_drop),
        high_id_drop,
    ):
        with store.transaction() as tx:
            additions.append_drops(tx, create_lines_df(spark, *batch))

    lifecycle_df = store.read(reporting.LIFECYCLE_TABLE)
    rows = collect_by_key(
        lifecycle_df, "shipment_id", "order_ts", "shipping_cost", "on_time_flag"
    )
    assert rows["S1"] == (make_timestamp("2023-12-30"), 20, 1)
    assert rows["SHP1"] == (make_timestamp("2024-01-01"), 20, 1) and rows["SHP2"][
        0
    ] == make_timestamp("2023-12-29")
    assert "SHP3" in rows and "SHP4" not in rows
    for name, rebuilt_df in zip(
        reporting.MART_TABLES, marts.all_marts(marts.compute_mart_totals(lifecycle_df))
    ):
        assert collect_multiset(store.read(name)) == collect_multiset(rebuilt_df)
    snapshot_diff = collect_rows(
        additions.compare_snapshots(initial_snapshot, store.snapshot())
    )
    assert ("stage_events", 80, 87, None, None, None) in snapshot_diff
    assert ("mart_kpi_daily", 6, 7, 7, 5, 12) in snapshot_diff
