"""Tests for exporting and loading CSV extracts."""

from collections import Counter
from decimal import Decimal

import pytest

from laneledger.jobs import load
from laneledger.plans import publishing
from laneledger.sources.extracts import get_extract_path, read_extract, write_extract
from laneledger.sources.schema import STAGE_EVENTS, STAR_SCHEMA
from tests.comparing import collect_multiset, collect_by_key, collect_rows
from tests.examples import (
    make_timestamp,
    with_updated_rows,
    create_df,
    build_example_tables,
    write_extracts,
)

# Synthetic strings that CSV dialects often fail to round-trip.
EDGE_CASE_STRINGS = [
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        'a\\"b',
        "\\n",
        " padded ",
        " ",
        "\t",
        "#x",
        "null",
    ),
    *(
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        "家具 𝔚",
        "\ufeffx",
        "a\u2028b",
        "a\x00b",
        "\x00",
    ),
]


def load_into(store, source, **options):
    with store.transaction() as tx:
        return load.load_star_schema(tx, source, **options)


def test_export_preserves_text_and_truncates_fractional_seconds(spark, folder_of):
    order_ts = make_timestamp("2024-03-10T02:30:59.999")
    expected_ts = "2024-03-10T02:30:59"
    orders = [
        (text, order_ts, *[text] * 3, Decimal("-0.50"), 1)
        for text in [*EDGE_CASE_STRINGS * 2, ""]
    ]

    exported_df = publishing.export_csv_extracts(
        spark, folder_of({"raw_orders": orders})
    )

    assert collect_multiset(exported_df) == Counter(
        (text or None, expected_ts, *[text or None] * 3, value, 1)
        for text, *_, value, _ in orders
    )


def test_export_replaces_previous_export_and_round_trips(example, store):
    for tables in ({"orders": example.orders}, example.extracts()):
        with store.transaction() as tx:
            load.export_extracts(tx, tables)

    load_into(store, load.get_latest_export_path(store.snapshot()))

    expected = example.extracts() | {"orders": example.orders}
    assert all(
        collect_multiset(store.read(name)) == collect_multiset(expected[name])
        for name in STAR_SCHEMA
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_load_is_idempotent(store, tmp_path, line_breaks):
    source = write_extracts(tmp_path / "csv", build_example_tables())
    load_into(store, source, line_breaks=line_breaks)

    assert collect_rows(load_into(store, source, line_breaks=line_breaks)) == [
        ("carriers", 3, 3, "LOADED"),
        ("lanes", 3, 3, "LOADED"),
        ("orders", 16, 14, "LOADED"),
        ("shipments", 14, 14, "LOADED"),
        ("stage_events", 80, 80, "LOADED"),
        ("warehouses", 2, 2, "LOADED"),
    ]
    assert store.read("orders").count() == 14


def test_empty_extracts_load_as_empty_tables(store, tmp_path):
    report = load_into(store, write_extracts(tmp_path / "csv", {}))

    assert set(collect_rows(report, "rows_read", "row_count", "status")) == {
        (0, 0, "LOADED")
    }


def test_rejected_load_reports_all_violations_and_preserves_existing_tables(
    store, tmp_path
):
    load_into(store, write_extracts(tmp_path / "good", build_example_tables()))
    folders_before = {name: store.snapshot().folders(name) for name in STAR_SCHEMA}
    tables = build_example_tables()
    tables["shipments"].append(tables["shipments"][0])
    tables["stage_events"] += [
        ("EVT-SHORT", "SHP1"),
        (*tables["stage_events"].pop(), "extra"),
    ]
    tables = with_updated_rows(
        tables, "shipments", "SHP2", lane_id="LN9", carrier_id="cx", order_id="ORD0"
    )
    tables = with_updated_rows(
        tables, "raw_orders", "ORD3", order_ts=None, warehouse_id="WH9"
    )
    tables = with_updated_rows(tables, "raw_orders", "ORD4", units="many")
    tables = with_updated_rows(tables, "warehouses", "WH1", state="ILL")
    tables = with_updated_rows(tables, "lanes", "LN1", origin_warehouse_id="WH1 ")

    with pytest.raises(load.LoadRejected) as exc_info:
        load_into(store, write_extracts(tmp_path / "bad", tables))

    assert exc_info.value.problems == {
        "warehouses TOO_LONG": 1,
        "lanes.origin_warehouse_id UNKNOWN": 1,
        "orders MISSING": 1,
        "orders UNREADABLE": 1,
        "orders.warehouse_id UNKNOWN": 1,
        "shipments.shipment_id DUPLICATE": 1,
        "shipments.order_id UNKNOWN": 1,
        "shipments.carrier_id UNKNOWN": 1,
        "shipments.lane_id UNKNOWN": 1,
        "stage_events UNREADABLE": 2,
    }
    assert set(
        collect_by_key(exc_info.value.report, "table_name", "status").values()
    ) == {"REJECTED"}
    assert {
        name: store.snapshot().folders(name) for name in STAR_SCHEMA
    } == folders_before


def test_discarded_order_version_is_validated_except_for_foreign_keys(store, tmp_path):
    tables = build_example_tables()
    tables["raw_orders"].append(
        ("ORD1", make_timestamp("2025-01-01"), "WH9", "South", "Home", Decimal(1), 1)
    )
    load_into(store, write_extracts(tmp_path / "unknown", tables))
    tables["raw_orders"].append(
        ("ORD1", make_timestamp("2025-01-01"), "WH1", "S" * 21, "Home", Decimal(1), 1)
    )

    with pytest.raises(load.LoadRejected, match="orders TOO_LONG"):
        load_into(store, write_extracts(tmp_path / "long", tables))


@pytest.mark.parametrize(
    ("record", "column", "reason", "line_breaks"),
    [
        # Deliberately corrupted synthetic records.
        (
            'ORD99,2024-01-01T00:00:00,WH1,South,Home,"12,50",1',
            "order_value",
            "BAD_VALUE",
            False,
        ),
        (
            'ORD99,2024-01-01T00:00:00,WH1,South,Home,"12,50",1',
            "order_value",
            "BAD_VALUE",
            True,
        ),
        ('ORD99,2024-01-01T00:00:00,WH1,South,Home,1,"1', None, "MALFORMED", False),
    ],
)
def test_corrupt_record_fails_load_and_is_reported(
    spark, configure, store, tmp_path, record, column, reason, line_breaks
):
    configure({"spark.sql.files.maxPartitionBytes": "900"})
    source = write_extracts(tmp_path / "csv", build_example_tables())
    with open(f"{source}/orders.csv", "a") as file:
        file.write(f"{record}\r\n")

    with pytest.raises(
        load.LoadRejected, match=f"orders.csv, line 18: {reason}.*ORD99"
    ) as exc_info:
        load_into(store, source, line_breaks=line_breaks)

    errors_df = spark.read.parquet(exc_info.value.faults)
    assert collect_rows(errors_df, "line_no", "column_name", "reason") == [
        (18, column, reason)
    ]
    assert not list(store.snapshot())


def test_large_file_is_split_and_preserves_fractional_seconds(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    scans = [
        (str(n), "SHP1", 'a,"b"', make_timestamp("2024-03-10T02:30:00.000125"))
        for n in range(500)
    ]
    source = write_extracts(tmp_path, {"stage_events": scans})

    result_df = read_extract(
        spark, get_extract_path(source, STAGE_EVENTS), STAGE_EVENTS.schema
    )

    assert len(collect_multiset(result_df.selectExpr("spark_partition_id()"))) > 4
    assert collect_multiset(result_df) == Counter((*scan, None) for scan in scans)


def test_splittable_read_preserves_single_line_edge_case_strings(spark, tmp_path):
    texts = [text for text in EDGE_CASE_STRINGS if not {"\r", "\n"} & set(text)]
    scans = create_df(
        spark,
        "stage_events",
        [(text, text, text, make_timestamp("2024-01-01")) for text in texts],
    )

    write_extract(scans, str(tmp_path / "scans.csv"))

    result_df = read_extract(spark, str(tmp_path / "scans.csv"), scans.schema)
    assert collect_multiset(result_df, *scans.columns) == collect_multiset(scans)
