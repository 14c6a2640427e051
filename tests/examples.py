"""Fourteen synthetic shipments whose expected results can be calculated by hand."""

import csv
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from laneledger.operators.tables import create_literal_df
from laneledger.plans.dataset import TABLES
from laneledger.sources.schema import STAR_SCHEMA

Tables = dict[str, list[tuple]]

WAREHOUSES = [("WH1", "North FC", "North", "IL"), ("WH2", "South FC", "South", "GA")]
CARRIERS = [
    ("CX", "Fast", "Express", 2, Decimal("18.50")),
    ("CS", "Steady", "Standard", 5, Decimal("8.75")),
    ("CR", "Local", "Standard", 4, Decimal("9.90")),
]
LANES = [
    ("LN1", "WH1", "South", Decimal("3.00")),
    ("LN2", "WH2", "North", Decimal("2.50")),
    ("LN3", "WH1", "North", Decimal("1.25")),
]

# Order timestamp, lane, carrier; hour offsets to the shipped scan, delivered scan, actual delivery
# and promised delivery; on-time flag, cost and penalty. The first seven shipments are clean.
_SHIPMENTS = [
    (
        "2024-01-01T00:00",
        "LN1",
        "CX",
        12,
        48,
        48,
        48,
        1,
        "20.00",
        "0",
    ),  # exactly on time
    ("2024-01-01T12:00", "LN1", "CX", 12, 96, 96, 48, 0, "22.01", "12"),  # late
    (
        "2024-01-31T23:00",
        "LN2",
        "CS",
        24,
        84,
        84,
        120,
        1,
        "10.50",
        "0",
    ),  # crosses a month end
    (
        "2024-02-01T00:00",
        "LN2",
        None,
        30,
        144,
        144,
        120,
        0,
        "12.00",
        "8.50",
    ),  # no carrier
    (
        "2024-02-29T00:00",
        "LN3",
        "CR",
        9,
        39,
        39,
        96,
        0,
        "11.00",
        "0",
    ),  # wrongly flagged late
    (
        "2024-03-01T00:00",
        "LN3",
        "CR",
        9,
        120,
        120,
        96,
        1,
        "13.00",
        "0",
    ),  # wrongly flagged on time
    (
        "2024-03-10T02:30",
        "LN3",
        "CR",
        12,
        36,
        36,
        96,
        1,
        "10.00",
        "0",
    ),  # daylight-saving gap
    (
        "2024-04-01T00:00",
        "LN1",
        "CS",
        12,
        -12,
        72,
        120,
        1,
        "10.00",
        "0",
    ),  # scans out of order
    (
        "2024-04-01T00:00",
        "LN1",
        "CX",
        12,
        72,
        -6,
        48,
        0,
        "20.00",
        "8.50",
    ),  # delivered before order
    (
        "2024-04-01T00:00",
        "LN3",
        "CR",
        12,
        12,
        12,
        96,
        1,
        "10.00",
        "0",
    ),  # zero transit time
    (
        "2024-04-01T00:00",
        "LN3",
        "CR",
        12,
        36,
        0,
        96,
        1,
        "10.00",
        "0",
    ),  # delivered at order time
    ("2024-04-01T00:00", "LN3", "CR", 12, 36, 36, 96, 1, "10.00", "0"),  # five scans
    ("2024-04-01T00:00", "LN3", "CR", 12, 36, 36, 96, 1, "10.00", "0"),  # seven scans
    ("2024-04-01T00:00", "LN3", "CR", 12, 36, 36, 96, 1, "10.00", "0"),  # no scans
]

# Irregular pre-shipping scan sequences, keyed by shipment number. Scans are two hours apart.
_HANDLING_STAGES = {
    7: ["PICKED", "PICKED", "PACKED"],
    12: ["ORDERED", "PICKED"],
    13: ["ORDERED", "PICKED", "PICKED", "PACKED"],
}


def build_example_tables() -> Tables:
    """Build the example tables, with two orphan scans, a duplicate order and a resubmitted one."""
    routes = {
        lane_id: (warehouse_id, region) for lane_id, warehouse_id, region, _ in LANES
    }
    orders, shipments, scans = (
        [],
        [],
        [("SHP99", "IN_TRANSIT", make_timestamp("2024-04-02"))] * 2,
    )
    for number, (
        order_time,
        lane_id,
        carrier_id,
        *hour_offsets,
        on_time_flag,
        cost,
        penalty,
    ) in enumerate(_SHIPMENTS, 1):
        order_id, shipment_id = f"ORD{number}", f"SHP{number}"
        shipped_ts, delivered_ts, actual_ts, promised_ts = (
            make_timestamp(order_time, offset) for offset in hour_offsets
        )
        charges = Decimal(cost), Decimal(penalty)
        orders.append(
            (
                order_id,
                make_timestamp(order_time),
                *routes[lane_id],
                "Home",
                Decimal(100),
                1,
            )
        )
        shipments.append(
            (
                shipment_id,
                order_id,
                carrier_id,
                lane_id,
                promised_ts,
                actual_ts,
                *charges,
                on_time_flag,
            )
        )
        if number == 14:
            continue
        handling_stages = _HANDLING_STAGES.get(number, ["ORDERED", "PICKED", "PACKED"])
        scans += [
            (shipment_id, stage, make_timestamp(order_time, 2 * step))
            for step, stage in enumerate(handling_stages)
        ]
        scans.append((shipment_id, "SHIPPED", shipped_ts))
        scans.append((shipment_id, "IN_TRANSIT", shipped_ts + timedelta(hours=1)))
        scans.append((shipment_id, "DELIVERED", delivered_ts))
    resubmitted_order = (
        "ORD2",
        make_timestamp("2024-01-01T13:00"),
        "WH1",
        "South",
        "Home",
        Decimal(999),
        1,
    )
    return {
        "warehouses": list(WAREHOUSES),
        "carriers": list(CARRIERS),
        "lanes": list(LANES),
        "raw_orders": [resubmitted_order, *orders, orders[0]],
        "shipments": shipments,
        "stage_events": [
            (f"EVT{number:03}", *scan) for number, scan in enumerate(scans)
        ],
    }


def make_timestamp(iso_timestamp: str, hours: float = 0) -> datetime:
    """Parse an ISO timestamp and add an offset in hours."""
    return datetime.fromisoformat(iso_timestamp) + timedelta(hours=hours)


def numbers(text: str) -> tuple:
    """Parse space-separated decimals, treating ``-`` as null."""
    return tuple(None if token == "-" else Decimal(token) for token in text.split())


def with_updated_rows(tables: Tables, name: str, key: str, **updates: Any) -> Tables:
    """Return a copy of ``tables`` with updates applied to the rows of ``name`` matching ``key``."""
    columns = TABLES[name].columns
    rows = [
        tuple((dict(zip(columns, row)) | updates).values()) if row[0] == key else row
        for row in tables[name]
    ]
    return tables | {name: rows}


def create_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame using the named table's schema."""
    return create_literal_df(spark, rows, TABLES[name].schema.toDDL())


def write_rows(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    records = [dict(zip(TABLES[name].columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLES[name].schema)), path
    )


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write every declared table as Parquet. Tables not provided are written empty."""
    for name in TABLES:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_extracts(output_dir: Path, tables: Tables) -> str:
    """Write the six CSV extracts as single files, simulating an upstream system."""
    output_dir.mkdir(exist_ok=True)
    for name, table in STAR_SCHEMA.items():
        with open(
            output_dir / table.file_name, "w", newline="", encoding="utf-8"
        ) as file:
            rows = [
                table.columns,
                *tables.get("raw_orders" if name == "orders" else name, []),
            ]
            csv.writer(file).writerows(
                [
                    value.isoformat() if isinstance(value, datetime) else value
                    for value in row
                ]
                for row in rows
            )
    return str(output_dir)
