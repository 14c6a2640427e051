"""Helpers for reading streaming feeds and applying their micro-batches to a store exactly once.

Scans can arrive weeks late and none may be dropped, so no job here sets a watermark. Aggregation
state is therefore retained for every key, in RocksDB rather than on the executor heap.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger.functions.clock import date_of
from laneledger.session import default_settings, is_local
from laneledger.sources.schema import Table
from laneledger.sources.store import Store, Transaction

# State store defaults, applied unless the session already sets them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, with the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to ``on_batch``, resuming from ``checkpoint_path``.

    With a ``trigger_interval``, such as ``"1 minute"``, the query runs until it is stopped.
    Otherwise it processes all available data and terminates.
    """
    trigger: dict[str, Any] = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with default_settings(
        stream_df.sparkSession, _stream_settings(stream_df.sparkSession)
    ):
        return writer.option("checkpointLocation", checkpoint_path).start()


def start_transactional_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply each batch to the store in one transaction, exactly once.

    The batch ID is committed with the batch's writes, so a batch that Spark replays after a failure
    is skipped. The checkpoint is kept inside the store, so the two can't be mismatched.
    """
    last_batch_key = f"{name}.batch"

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().notes.get(last_batch_key, -1):
            # Force evaluation: Spark saves aggregation state only as the batch's rows are computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as tx:
            apply_batch(tx, batch_df)
            tx.notes[last_batch_key] = batch_id

    return start_stream(
        stream_df, f"{store.root}/_checkpoints/{name}", on_batch, trigger_interval
    )


def maintain_aggregate(
    aggregate_df: DataFrame,
    store: Store,
    name: str,
    key: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep the table ``name`` in sync with a streaming aggregate by upserting on ``key``."""
    return start_transactional_stream(
        aggregate_df,
        store,
        name,
        lambda tx, df: tx.upsert(name, df, [key]),
        trigger_interval,
    )


def get_or_create_static_table(
    tx: Transaction, name: str, df: DataFrame, sort_column: str
) -> DataFrame:
    """Return a stream's stored copy of static data, written on first use and sorted for lookups."""
    return tx.read(name) if name in tx else tx.replace_sorted(name, df, sort_column)


def pin_period(tx: Transaction, name: str, period: timedelta) -> None:
    """Record the period the stream's stored rows depend on. Raises ValueError if it has changed."""
    stored_period = tx.notes.setdefault(f"{name}.period", str(period))
    if stored_period != str(period):
        raise ValueError(
            f"{name} was built for {stored_period}; use a new store for {period}"
        )


class EventTimeClock(NamedTuple):
    """A stream's maximum event time before and after a batch; null if no events had been seen."""

    before: Column
    now: Column

    def passed_day(self, date_column: str) -> Column:
        """Return whether the date is between the dates of ``before`` and ``now``, inclusive.

        Compares dates because Parquet data skipping applies to them but not to these timestamps.
        """
        start_date = F.coalesce(date_of(self.before), F.lit("0001-01-01").cast("date"))
        return F.col(date_column).between(start_date, date_of(self.now))


def advance_clock(
    tx: Transaction, name: str, df: DataFrame, time_column: str
) -> EventTimeClock:
    """Advance the named stream's clock to the maximum event time in ``df``, if that is later."""
    clock_key = f"{name}.clock"
    before = F.lit(tx.notes.get(clock_key)).cast("timestamp_ntz")
    tx.notes[clock_key] = df.agg(
        F.greatest(F.max(time_column), before).cast("string")
    ).first()[0]
    return EventTimeClock(before, F.lit(tx.notes[clock_key]).cast("timestamp_ntz"))


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default settings for a streaming query, which copies them when it starts."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each partition has its own state store, and the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
