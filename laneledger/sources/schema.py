"""Table definitions: column types, length limits, nullability and keys."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, ``parent`` names the referenced table."""

    name: str
    data_type: DataType = StringType()
    max_length: int | None = None
    required: bool = True
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition, with fields in file order. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[str]:
        return [field.name for field in self.fields if field.parent]

    @property
    def file_name(self) -> str:
        """The name of this table's CSV extract."""
        return f"{self.name}.csv"

    @property
    def schema(self) -> StructType:
        """The read schema. Readers don't enforce constraints, so every column is nullable."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


WAREHOUSES = Table(
    "warehouses",
    (
        Field("warehouse_id", max_length=10),
        Field("warehouse_name", max_length=50),
        Field("region", max_length=20),
        Field("state", max_length=2),
    ),
)

CARRIERS = Table(
    "carriers",
    (
        Field("carrier_id", max_length=10),
        Field("carrier_name", max_length=50),
        Field("service_level", max_length=20),
        Field("sla_days", IntegerType()),
        Field("base_cost", DecimalType(8, 2)),
    ),
)

LANES = Table(
    "lanes",
    (
        Field("lane_id", max_length=10),
        Field("origin_warehouse_id", max_length=10, parent="warehouses"),
        Field("dest_region", max_length=20),
        Field("baseline_transit_days", DecimalType(5, 2)),
    ),
)

ORDERS = Table(
    "orders",
    (
        Field("order_id", max_length=15),
        Field("order_ts", TimestampNTZType()),
        Field("warehouse_id", max_length=10, parent="warehouses"),
        Field("dest_region", max_length=20),
        Field("product_category", max_length=30),
        Field("order_value", DecimalType(10, 2)),
        Field("units", IntegerType()),
    ),
)

SHIPMENTS = Table(
    "shipments",
    (
        Field("shipment_id", max_length=15),
        Field("order_id", max_length=15, parent="orders"),
        Field("carrier_id", max_length=10, required=False, parent="carriers"),
        Field("lane_id", max_length=10, parent="lanes"),
        Field("promised_delivery_ts", TimestampNTZType()),
        Field("actual_delivery_ts", TimestampNTZType()),
        Field("shipping_cost", DecimalType(8, 2)),
        Field("late_penalty_cost", DecimalType(8, 2)),
        Field("on_time_flag", IntegerType()),
    ),
)

# Scans of undelivered parcels and unreadable labels have no shipment, so there is no foreign key.
STAGE_EVENTS = Table(
    "stage_events",
    (
        Field("event_id", max_length=20),
        Field("shipment_id", max_length=15),
        Field("stage", max_length=20),
        Field("event_ts", TimestampNTZType()),
    ),
)

RAW_ORDERS = Table("raw_orders", ORDERS.fields)

SHIPMENT_UPDATES = Table(
    "shipment_updates",
    (
        Field("update_id", LongType()),
        Field("issued_ts", TimestampNTZType()),
        Field("change_kind"),
        Field("shipment_id"),
        *(
            Field(field.name, field.data_type, required=False)
            for field in SHIPMENTS.fields[1:]
        ),
        Field("note", required=False),
    ),
)

CARRIER_REVISIONS = Table(
    "carrier_revisions",
    (
        Field("revision_id", LongType()),
        Field("carrier_id"),
        Field("effective_ts", TimestampNTZType()),
        Field("sla_days", IntegerType()),
        Field("base_cost", DecimalType(8, 2)),
    ),
)

LANDING_LINES = Table(
    "landing_lines",
    (
        Field("line_id", LongType()),
        Field("drop_id", LongType()),
        Field("file_name"),
        Field("line_no", LongType()),
        Field("line_text"),
    ),
)

DIMENSIONS = (WAREHOUSES, CARRIERS, LANES)
FACTS = (ORDERS, SHIPMENTS, STAGE_EVENTS)
STAR_SCHEMA = {table.name: table for table in DIMENSIONS + FACTS}
