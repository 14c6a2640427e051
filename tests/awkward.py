"""Small synthetic tables covering edge cases that are rare in realistic data.

Values are sampled from short lists, so ties and exact boundaries are common. The data includes
unknown IDs, hot keys, invalid flags, negative and zero amounts, fractional seconds, timestamps in
a daylight-saving gap, and deliberately corrupted CSV lines.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from laneledger.operators.journeys import MILESTONES
from tests.examples import Tables, make_timestamp

_REGIONS = ["North", "north", "Süd", "𝔚est", "ｗest"]
_CATEGORIES = ["Home", "home ", 'Toys, "Games"', "家具", "a\\b"]
_EDGE_CASE_STAGES = [
    "RETURNED",
    "LOST",
    "CANCELLED",
    "delivered",
    "SHIPPED ",
    "",
    *MILESTONES,
]
_WAREHOUSES = ["W1", "W2", "W3", "w1", "W5"]
_CARRIERS = ["C1", "C2", "C3", "C4"]
_LANES = [f"L{index}" for index in range(12)]

# Malformed and boundary field values that an upstream system might send.
_EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        " ",
        "x" * 400,
        "é" * 10,
        "𝔚" * 15,
        'a"b',
        '"a"b',
        '"a""b"',
        '"a,b"',
        '"open',
    ),
    *(
        "1",
        "-0",
        "+1",
        " 1",
        "1.",
        ".5",
        "1e2",
        "١",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *(
        "0.005",
        "-0.005",
        "999999.994",
        "999999.996",
        "99999999.996",
        "007",
        "1\n",
        "NaN",
    ),
    *(
        "2024-02-29T23:59:59",
        "2023-02-29T00:00:00",
        "2024-03-10T02:30:00",
        "2024-01-01 00:00:00",
    ),
    *(
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "2024-1-1T00:00:00",
        "0000-01-01T00:00:00",
    ),
]


def generate_edge_case_tables(seed: int, num_orders: int = 350) -> Tables:
    """Generate all nine tables deterministically from the seed."""
    rng = Random(seed)
    tables = _generate_network(rng)
    tables["raw_orders"] = [
        row
        for index in range(num_orders)
        for row in _generate_order_versions(rng, index)
    ]
    order_ts_by_id = {row[0]: row[1] for row in tables["raw_orders"]}
    shipment_order_ids = [
        *order_ts_by_id,
        *["ORD0"] * 30,
        "ORD?",
        *rng.sample(sorted(order_ts_by_id), 40),
    ]
    scans, tables["shipments"] = [], []
    for index, order_id in enumerate(shipment_order_ids):
        order_ts = order_ts_by_id.get(order_id) or _generate_timestamp(rng)
        journey = _generate_scans(rng, f"SHP{index}", order_ts)
        scans += journey
        if rng.random() < 0.93:
            delivered_ts = journey[-1][2] if journey else order_ts
            tables["shipments"].append(
                _generate_shipment(rng, f"SHP{index}", order_id, order_ts, delivered_ts)
            )
    for hot_id in ("SHP?", tables["shipments"][0][0]):
        scans += [
            (hot_id, rng.choice(_EDGE_CASE_STAGES), _generate_timestamp(rng))
            for _ in range(400)
        ]
    rng.shuffle(scans)
    tables["stage_events"] = [(f"E{index}", *scan) for index, scan in enumerate(scans)]
    tables["shipment_updates"] = _generate_updates(
        rng, tables["shipments"], len(shipment_order_ids)
    )
    tables["landing_lines"] = _generate_landing_lines(rng, tables)
    return tables


def _generate_network(rng: Random) -> Tables:
    choice = rng.choice
    baselines = [Decimal(days) for days in ("0", "0.5", "1", "2", "2.57")]
    return {
        "warehouses": [
            (warehouse_id, choice("AB"), _REGIONS[n], "XX")
            for n, warehouse_id in enumerate(_WAREHOUSES)
        ],
        "carriers": [
            (
                carrier_id,
                choice("AB"),
                choice(["Express", "Economy"]),
                choice([2, 3]),
                _generate_amount(rng),
            )
            for carrier_id in _CARRIERS
        ],
        "lanes": [
            (lane_id, choice(_WAREHOUSES), choice(_REGIONS), choice(baselines))
            for lane_id in _LANES
        ],
        "carrier_revisions": [
            (
                n,
                choice([*_CARRIERS[1:], "C?"]),
                make_timestamp("2024-02-01T02:30", 480 * choice(range(4))),
            )
            + (choice([2, 3]), _generate_amount(rng))
            for n in range(20)
        ],
    }


def _generate_timestamp(rng: Random) -> datetime:
    hours = rng.choice([0, rng.randrange(-60, 60) * 24, rng.randrange(-240, 240) * 6])
    return make_timestamp("2024-03-10T02:30", hours)


def _generate_amount(rng: Random) -> Decimal:
    return Decimal(rng.choice(["0", "0", "0.50", "8.25", "10.01", "16.40", "-2.50"]))


def _generate_order_versions(rng: Random, order_number: int) -> list[tuple]:
    order_ts = _generate_timestamp(rng)
    choice = rng.choice
    rows = [
        (
            f"ORD{order_number}",
            order_ts + timedelta(hours=choice([0, 0, 6])),
            choice([*_WAREHOUSES * 3, "W?"]),
        )
        + (
            choice(_REGIONS),
            choice(_CATEGORIES),
            _generate_amount(rng),
            choice([1, 2, 2**31 - 1]),
        )
        for _ in range(choice([1, 1, 1, 2, 4]))
    ]
    return rows * choice([1, 1, 1, 2])


def _generate_scans(rng: Random, shipment_id: str, event_ts: datetime) -> list[tuple]:
    intervals = [timedelta(hours=hours) for hours in (0, 6, 6, 12, 12, 24, 24, -6, 168)]
    intervals += [timedelta(seconds=18), timedelta(hours=168, microseconds=1)]
    stages = [
        rng.choice(_EDGE_CASE_STAGES) if rng.random() < 0.05 else milestone
        for milestone in MILESTONES
    ]
    scans = []
    for stage in rng.choice([stages] * 15 + [[], stages[:4], [*stages, "DELIVERED"]]):
        scans.append((shipment_id, stage, event_ts))
        event_ts += rng.choice(intervals)
    return scans


def _generate_shipment(
    rng: Random,
    shipment_id: str,
    order_id: str,
    order_ts: datetime,
    delivered_ts: datetime,
) -> tuple:
    choice = rng.choice
    promised_ts = order_ts + timedelta(days=choice([2, 2, 3, 9]))
    actual_ts = choice(
        [delivered_ts] * 9 + [promised_ts, order_ts, order_ts - timedelta(hours=6)]
    )
    route = choice([*_CARRIERS * 2, "C?", None]), choice([*_LANES, *["L0"] * 8, "L?"])
    on_time_flag = choice([0, 1] * 8 + [-1, 2])
    return (
        shipment_id,
        order_id,
        *route,
        promised_ts,
        actual_ts,
        _generate_amount(rng),
        _generate_amount(rng),
        on_time_flag,
    )


def _generate_updates(
    rng: Random, shipments: list[tuple], num_shipment_ids: int
) -> list[tuple]:
    updates, choice = [], rng.choice
    for update_id in range(240):
        row = list(choice(shipments[:120]))
        col_index = rng.randrange(1, len(row))
        row[col_index] = choice(
            [
                row[col_index],
                choice(shipments)[col_index],
                choice(shipments)[col_index],
                None,
            ]
        )
        row[0] = choice(
            [row[0], row[0], "SHP5", f"SHP{rng.randrange(num_shipment_ids + 9)}"]
        )
        operation = choice(["UPSERT"] * 7 + ["DELETE", "DELETE", "upsert", "HOLD"])
        if operation == "DELETE":
            row[1:] = [None] * 8
        update = (
            update_id,
            make_timestamp("2024-06-01", choice(range(3))),
            operation,
            *row,
            choice([None, "a\nb"]),
        )
        updates += [update] * choice([1, 1, 2])
    rng.shuffle(updates)
    return updates


def _generate_landing_lines(rng: Random, tables: Tables) -> list[tuple]:
    lines = [(90, "orders.csv", 1, "header only"), (91, "notes.txt", 2, "not a table")]
    for drop_id in range(30):
        shipments = rng.sample(tables["shipments"], 2 if drop_id < 20 else 40)
        order_ids = {row[1] for row in shipments}
        rows_by_file = {
            "orders.csv": [row for row in tables["raw_orders"] if row[0] in order_ids],
            "shipments.csv": shipments * (2 if drop_id % 7 == 0 else 1),
            "stage_events.csv": rng.choices(
                tables["stage_events"][:60], k=len(shipments)
            ),
        }
        for file_name, rows in rows_by_file.items():
            csv_lines = [
                "header",
                *(_format_csv_line(rng, row, corrupt=drop_id >= 20) for row in rows),
            ]
            lines += [
                (drop_id, file_name, line_number, text)
                for line_number, text in enumerate(csv_lines, 1)
            ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _format_csv_line(rng: Random, row: tuple, corrupt: bool) -> str:
    fields = []
    for value in row:
        text = (
            value.isoformat(timespec="seconds")
            if isinstance(value, datetime)
            else str(value)
        )
        if '"' in text or rng.random() < 0.1:
            text = '"' + text.replace('"', '""') + '"'
        fields.append("" if value is None else text)
    if corrupt:
        for _ in range(rng.choice([0, 1, 1, 2])):
            fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
        fields = rng.choice([fields] * 12 + [[], fields[:-1], [*fields, ""]])
    return ",".join(fields)
