"""Access to the source Parquet tables and the derived DataFrames shared by most reports."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators.journeys import pivot_journeys
from laneledger.operators.lifecycle import order_lifecycle
from laneledger.operators.orders import deduplicate_orders
from laneledger.operators.quality import repair_flags
from laneledger.sources import schema
from laneledger.sources.network import Network

TABLES = {
    table.name: table
    for table in (
        *schema.DIMENSIONS,
        schema.RAW_ORDERS,
        schema.SHIPMENTS,
        schema.STAGE_EVENTS,
        schema.SHIPMENT_UPDATES,
        schema.CARRIER_REVISIONS,
        schema.LANDING_LINES,
    )
}


class Dataset:
    """Reader for ``<data_dir>/<name>.parquet`` files or directories. No data is cached."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._spark.read.schema(TABLES[name].schema).parquet(
            f"{self._data_dir}/{name}.parquet"
        )

    def extracts(self) -> dict[str, DataFrame]:
        """Return the six star schema tables as extracted, including duplicate orders."""
        return {
            name: self.read("raw_orders" if name == "orders" else name)
            for name in schema.STAR_SCHEMA
        }

    @cached_property
    def network(self) -> Network:
        return Network.read(self.read)

    @cached_property
    def shipments(self) -> DataFrame:
        """Shipments before on-time flag repair."""
        return self.read("shipments")

    @cached_property
    def events(self) -> DataFrame:
        return self.read("stage_events")

    @cached_property
    def orders(self) -> DataFrame:
        """Deduplicated orders, keeping the earliest version of each."""
        return deduplicate_orders(self.read("raw_orders"))

    @cached_property
    def journeys(self) -> DataFrame:
        return pivot_journeys(self.events)

    @cached_property
    def unrepaired_lifecycle(self) -> DataFrame:
        """The order lifecycle before on-time flag repair."""
        return order_lifecycle(self.shipments, self.orders, self.journeys, self.network)

    @cached_property
    def lifecycle(self) -> DataFrame:
        """The order lifecycle with repaired on-time flags, used as the source for all KPIs."""
        return repair_flags(self.unrepaired_lifecycle)
