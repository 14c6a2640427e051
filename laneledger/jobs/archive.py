"""Archive scan events in a plain Parquet table partitioned by month."""

from collections.abc import Sequence
from secrets import randbelow

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.functions.clock import year_month
from laneledger.operators.tables import lookup_by_keys
from laneledger.sources.files import SharedPath
from laneledger.sources.schema import STAGE_EVENTS


class ScanArchive:
    """Scan events stored under ``<root>/event_month=yyyy-MM``, deduplicated on ``key_columns``.

    The archive is append-only and supports one writer at a time. Appends are idempotent: only
    missing rows are written, so a duplicate or partially written batch can safely be replayed.
    The first key column is an id. Ids increase over time, so lookups read only a few Parquet pages.
    """

    def __init__(
        self, spark: SparkSession, root: str, key_columns: Sequence[str] = ("event_id",)
    ) -> None:
        self._spark = spark
        self._root = root
        self._key = [*key_columns, "event_month"]

    def read(self) -> DataFrame:
        """Read all scan events with ``event_month``; filtering on it prunes partitions."""
        paths = [self._root] if self._has_scans() else []
        schema = STAGE_EVENTS.schema.add("event_month", "string")
        return self._spark.read.schema(schema).parquet(*paths)

    def add(self, events: DataFrame) -> None:
        """Append events that aren't stored yet, reading and writing only their month partitions.

        New rows are sorted by event time, and each month's file count scales with their volume.
        """
        incoming = events.select(
            *STAGE_EVENTS.columns, year_month("event_ts").alias("event_month")
        )
        new_events = incoming.dropDuplicates(self._key)
        if self._has_scans():
            months = [
                month
                for (month,) in incoming.select("event_month").distinct().collect()
            ]
            existing = self.read().filter(F.col("event_month").isin(months))
            new_events = new_events.join(
                lookup_by_keys(existing, incoming, *self._key), self._key, "left_anti"
            )
        new_events = new_events.hint("rebalance", "event_month").sortWithinPartitions(
            "event_month", "event_ts"
        )
        # Use a random attempt id to avoid committing files left behind by a killed write.
        writer = new_events.write.option(
            "mapreduce.job.application.attempt.id", randbelow(2**31)
        )
        writer.partitionBy("event_month").parquet(self._root, mode="append")

    def monthly_totals(self) -> DataFrame:
        """Return control totals for each stored month."""
        return (
            self.read()
            .groupBy("event_month")
            .agg(
                F.count("*").alias("events"),
                F.count_distinct("shipment_id").alias("shipment_ids"),
                F.min("event_ts").alias("first_event_ts"),
                F.max("event_ts").alias("last_event_ts"),
            )
        )

    def _has_scans(self) -> bool:
        names = SharedPath(self._spark, self._root).names()
        return any(name.startswith("event_month=") for name in names)
