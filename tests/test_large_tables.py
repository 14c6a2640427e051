"""Tests for shuffle volume, output and per-task row counts on tables too large to broadcast."""

import json
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from laneledger.jobs import additions, daily_mart, load, reporting
from laneledger.operators import constraints
from laneledger.sources.schema import STAGE_EVENTS, STAR_SCHEMA
from laneledger.sources.store import TOMBSTONE_COLUMN
from tests.comparing import collect_multiset, collect_by_key, collect_rows
from tests.examples import with_updated_rows, build_example_tables, write_extracts
from tests.test_batch_cost import rows_by_stage
from tests.test_drops import create_lines_df


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def tasks_run(spark, base_dir):
    """Yield a list that is filled on exit with the metrics of each task run in the block."""
    task_metrics = []
    with rows_by_stage(spark, base_dir / "log"):
        yield task_metrics
    (event_log,) = base_dir.glob("log/*/events_*")
    events = map(json.loads, event_log.read_text().splitlines())
    task_metrics += [
        event["Task Metrics"] for event in events if event.get("Task Metrics")
    ]


def get_shuffle_read_counts(task_metrics):
    return [task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics]


def generate_parcels(example, count):
    """Replicate the example's first order, shipment and scan events with synthetic IDs."""

    def replicate(df, *id_columns):
        numbered_df = df.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(count))))
        new_ids = {
            name: F.concat(F.md5(F.col("n").cast("string")), name)
            for name in id_columns
        }
        return numbered_df.withColumns(new_ids).drop("n")

    return (
        replicate(example.orders.filter("order_id = 'ORD1'"), "order_id"),
        replicate(
            example.shipments.filter("shipment_id = 'SHP1'"), "shipment_id", "order_id"
        ),
        replicate(
            example.events.filter("shipment_id = 'SHP1'"), "event_id", "shipment_id"
        ),
    )


def generate_loadable_parcels(example, count):
    """Return ``generate_parcels`` output by table name, with IDs truncated to pass validation."""

    def truncate_ids(df):
        id_columns = {"order_id", "shipment_id", "event_id"}.intersection(df.columns)
        return df.withColumns({name: F.right(name, F.lit(15)) for name in id_columns})

    table_names = ("orders", "shipments", "stage_events")
    return dict(zip(table_names, map(truncate_ids, generate_parcels(example, count))))


def test_bulk_read_shuffles_only_upserted_rows(spark, store, tmp_path):
    df = spark.range(20_000).selectExpr("nullif(string(id), '1') AS key", "id AS value")
    changes = df.filter("value % 200 = 0").withColumn(
        TOMBSTONE_COLUMN, F.col("value") % 400 == 0
    )
    with store.transaction() as tx:
        tx.replace("numbers", df.union(df.filter("value < 3")))
        tx.upsert("numbers", changes.withColumn("value", -F.col("value")), ["key"])
        tx.upsert("numbers", df.filter("value = 400"), ["key"])
        tx.derive("numbers", "value", "value * 2")

    with tasks_run(spark, tmp_path) as task_metrics:
        actual = collect_multiset(store.snapshot().read_in_bulk("numbers"))

    assert actual == collect_multiset(store.read("numbers"))
    assert sum(get_shuffle_read_counts(task_metrics)) < 1000


def test_compressed_extracts_load_into_compressed_tables(example, store):
    with store.transaction() as tx:
        source = load.export_extracts(tx, example.extracts(), compression="gzip")
        load.load_star_schema(tx, source)

    expected = example.extracts() | {"orders": example.orders}
    assert all(
        collect_multiset(store.read(name)) == collect_multiset(expected[name])
        for name in STAR_SCHEMA
    )
    assert {file.suffix for file in Path(source).glob("*/part-*")} == {".gz"}
    footers = map(pq.read_metadata, Path(store.root).glob("shipments/*/*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_key_validation_limits_keys_per_task(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "1"})
    key_expr = "string(CASE WHEN id % 2 = 0 THEN NULL WHEN id = 3 THEN 1 ELSE id END) AS event_id"
    events = spark.range(0, 1_600_000, 1, 40).selectExpr(key_expr)

    with tasks_run(spark, tmp_path) as task_metrics:
        violations = collect_rows(
            constraints.key_violations({"stage_events": events}, [STAGE_EVENTS])
        )

    assert violations == [("stage_events", "event_id", "DUPLICATE", 800_000)]
    assert max(get_shuffle_read_counts(task_metrics)) < 700_000


def test_load_counts_key_violations_exactly_across_tasks(store, tmp_path, monkeypatch):
    monkeypatch.setattr(constraints, "_KEYS_PER_TASK", 10)
    monkeypatch.setattr(constraints, "_SAMPLED_PER_TASK", 10)
    tables = with_updated_rows(
        build_example_tables(), "shipments", "SHP2", order_id="ORD0"
    )
    tables = with_updated_rows(tables, "shipments", "SHP3", order_id="ORD00")
    tables["shipments"] += [
        row for row in tables["shipments"] if row[0] in ("SHP1", "SHP2")
    ] * 20
    tables["stage_events"].append(tables["stage_events"][0])

    with pytest.raises(load.LoadRejected) as exc_info, store.transaction() as tx:
        load.load_star_schema(tx, write_extracts(tmp_path / "csv", tables))

    assert exc_info.value.problems == {
        "shipments.shipment_id DUPLICATE": 40,
        "shipments.order_id UNKNOWN": 22,
        "stage_events.event_id DUPLICATE": 1,
    }
    assert ("orders", 16, 14, "REJECTED") in collect_rows(exc_info.value.report)


def test_fully_duplicated_orders_are_deduplicated_across_tasks(
    spark, example, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(constraints, "_KEYS_PER_TASK", 1000)
    monkeypatch.setattr("laneledger.operators.tables._BLOOM_WORDS", 128)
    orders = generate_loadable_parcels(example, 5000)["orders"]
    resubmissions = orders.withColumn("order_ts", F.expr("order_ts + INTERVAL 1 DAY"))
    # Make one order ID a hot key using synthetic resubmissions spread across several files.
    copies = spark.range(0, 4000, 1, 8)
    hot_key_df = copies.crossJoin(F.broadcast(resubmissions.limit(1))).drop("id")
    raw_orders = (
        example.orders.union(resubmissions.withColumn("units", F.lit(0)))
        .union(orders)
        .union(hot_key_df)
    )
    with store.transaction() as tx:
        source = load.export_extracts(tx, example.extracts() | {"orders": raw_orders})

    with tasks_run(spark, tmp_path) as task_metrics, store.transaction() as tx:
        report = load.load_star_schema(tx, source)

    assert ("orders", 14_014, 5014, "LOADED") in collect_rows(report)
    assert collect_multiset(store.read("orders")) == collect_multiset(
        example.orders.union(orders)
    )
    assert max(get_shuffle_read_counts(task_metrics)) < 3000


def test_batch_with_scattered_keys_avoids_full_table_shuffle(
    spark, example, store, tmp_path
):
    orders, shipments, events = generate_parcels(example, 20_000)
    is_late = F.expr("stage = 'PACKED' AND crc32(event_id) % 200 = 0")
    daily_mart.build_daily_mart(
        store, orders, shipments, events.filter(~is_late), example.network
    )
    events.filter(is_late).write.parquet(str(tmp_path / "late"))

    with rows_by_stage(spark, tmp_path / "log") as row_counts:
        assert daily_mart.apply_batch(store, spark.read.parquet(str(tmp_path / "late")))

    assert collect_rows(store.read(daily_mart.DAILY_MART_TABLE), "shipments") == [
        (20_000,)
    ]
    assert (
        max(count for (_, kind), count in row_counts.items() if kind == "shuffled")
        < 10_000
    )


def test_appending_scan_with_placeholder_id_avoids_shuffling_event_table(
    spark, example, store, tmp_path
):
    # Synthetic scan events that all share one placeholder shipment ID.
    placeholder_events = generate_parcels(example, 3000)[2].withColumn(
        "shipment_id", F.lit("NONE")
    )
    lines = create_lines_df(
        spark, (1, "stage_events.csv", ["NEW,NONE,PICKED,2024-01-01T00:00:00"])
    )
    tables = {
        "orders": example.orders,
        "stage_events": example.events.union(placeholder_events),
    }
    with store.transaction() as tx:
        tx.replace_all(example.extracts() | tables)
        reporting.build_kpi_marts(
            tx, tx.replace(reporting.LIFECYCLE_TABLE, example.lifecycle)
        )
    snapshot_before = store.snapshot()

    with tasks_run(spark, tmp_path) as task_metrics:
        with store.transaction() as tx:
            additions.append_drops(tx, lines)
        diff_df = additions.compare_snapshots(snapshot_before, store.snapshot())
        row_counts = collect_by_key(diff_df, "table_name", "rows_before", "rows_after")

    assert (row_counts["stage_events"], row_counts[reporting.LIFECYCLE_TABLE]) == (
        (18_080, 18_081),
        (7, 7),
    )
    assert sum(get_shuffle_read_counts(task_metrics)) < 2000
