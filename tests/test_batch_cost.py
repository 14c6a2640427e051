"""Tests that small batches read and shuffle few stored rows, even with auto-broadcast disabled."""

import json
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from laneledger.jobs import corrections, daily_mart
from laneledger.operators.tables import create_literal_df, build_key_prefix_filter
from laneledger.plans.dataset import Dataset
from laneledger.plans.live import start_live_table
from laneledger.streaming import alerts, orders, warehouse_mart
from tests.comparing import collect_rows

# The sample has about 10,000 orders and shipments, and 69,000 scans.
SMALL_ROW_COUNT = 4000


@pytest.fixture
def data(spark, configure, sample_dir) -> Dataset:
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "parquet.page.row.count.limit": "100",
        }
    )
    return Dataset(spark, sample_dir)


@contextmanager
def rows_by_stage(spark, log_dir):
    """Count rows read and shuffled per stage within the block, using the Spark event log."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "batch", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    (log_file,) = log_dir.glob("*/events_*")
    for event in map(json.loads, log_file.read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            stage_id = event["Stage ID"]
            row_counts[stage_id, "read"] += metrics["Input Metrics"]["Records Read"]
            row_counts[stage_id, "shuffled"] += metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]


@pytest.mark.parametrize(
    "name",
    [warehouse_mart.LIVE_MART, alerts.ALERTS, alerts.STALLS, orders.OUTCOMES],
)
def test_small_micro_batch_reads_and_shuffles_few_rows(
    spark, data, sample_dir, store, tmp_path, name
):
    shipment = data.shipments.first()
    key_by_table = {
        "raw_orders": "order_id",
        "shipments": "order_id",
        "stage_events": "shipment_id",
    }

    def write_input_batch(late: bool) -> None:
        for table, key in key_by_table.items():
            batch_df = data.read(table).filter((F.col(key) == shipment[key]) == late)
            batch_df.write.parquet(str(tmp_path / table), mode="append")

    write_input_batch(late=False)
    start_live_table(
        spark, name, str(tmp_path), sample_dir, store.root
    ).awaitTermination()
    write_input_batch(late=True)

    with rows_by_stage(spark, tmp_path / "log") as row_counts:
        start_live_table(
            spark, name, str(tmp_path), sample_dir, store.root
        ).awaitTermination()

    assert 0 < max(row_counts.values()) < SMALL_ROW_COUNT


def test_small_daily_mart_batch_reads_and_shuffles_few_rows(
    spark, data, store, tmp_path
):
    def materialize_sample(df):
        return create_literal_df(spark, collect_rows(df.limit(2)), df.schema.toDDL())

    updates_df = data.read("shipment_updates")
    daily_mart.build_daily_mart(
        store, data.orders, data.shipments, data.events, data.network
    )
    daily_mart.apply_batch(store, updates=updates_df)
    rescans_df = materialize_sample(data.events).withColumn(
        "event_id", F.concat("event_id", F.lit("b"))
    )
    newer_updates_df = materialize_sample(updates_df).withColumn(
        "issued_ts", F.expr("timestamp_ntz'2030-01-01'")
    )

    with rows_by_stage(spark, tmp_path / "log") as row_counts:
        assert daily_mart.apply_batch(store, rescans_df, newer_updates_df)

    assert 0 < max(row_counts.values()) < SMALL_ROW_COUNT
    assert (
        store.read(corrections.APPLIED_UPDATES_TABLE)
        .filter("year(issued_ts) = 2030")
        .count()
        > 0
    )
    assert not [folder for folder in store.unused_folders() if "/working/" in folder]


@pytest.mark.parametrize(
    ("wanted", "at_most"),
    [
        ("false", 0),
        ("id IN (0, 7, 70, 19999)", 4),
        ("id BETWEEN 12000 AND 16999 OR id = 5", 6000),
    ],
)
def test_key_prefix_filter_matches_all_batch_keys_with_few_false_positives(
    spark, wanted, at_most
):
    df = spark.range(20_000).withColumn("key", F.expr("if(id = 0, '', string(id))"))

    filtered_df = df.filter(build_key_prefix_filter(df.filter(wanted), "key"))

    assert df.filter(wanted).count() == filtered_df.filter(wanted).count()
    assert filtered_df.count() <= at_most
