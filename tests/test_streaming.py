"""Tests for streaming jobs restarted between batches of out-of-order input."""

from datetime import timedelta
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from laneledger.operators import marts
from laneledger.plans.dataset import TABLES
from laneledger.sources.store import Transaction
from laneledger.streaming import alerts, orders, warehouse_mart
from laneledger.streaming.feeds import read_feed
from tests.comparing import collect_multiset, collect_by_key, collect_rows
from tests.examples import make_timestamp, write_rows


class LandingDirectory:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder, name):
        folder.mkdir()
        self._folder, self._name = folder, name
        self.stream = read_feed(spark, str(folder), TABLES[name], files_per_batch=1)

    def deliver(self, *rows):
        write_rows(self._folder / f"{uuid4().hex}.parquet", self._name, list(rows))


@pytest.fixture
def events(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "events", "stage_events")


@pytest.fixture
def raw_orders(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "orders", "raw_orders")


def timestamp_for_day(day_offset):
    return make_timestamp("2024-01-01") + timedelta(days=day_offset)


def make_order(order_id, day_offset):
    return (
        order_id,
        timestamp_for_day(day_offset),
        "WH1",
        "South",
        "Home",
        Decimal(1),
        1,
    )


@pytest.mark.parametrize("committed", [False, True])
def test_rows_are_processed_exactly_once_after_commit_failure(
    raw_orders, store, committed
):
    original_commit = Transaction.commit

    def failing_commit(transaction):
        if committed:
            original_commit(transaction)
        raise OSError("connection lost")

    raw_orders.deliver(make_order("A", 5), make_order("A", 5), make_order("B", 1))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", failing_commit)
        orders.maintain_orders(raw_orders.stream, store).awaitTermination()
    raw_orders.deliver(make_order("A", 2))

    orders.maintain_orders(raw_orders.stream, store).awaitTermination()

    assert collect_by_key(
        store.read(orders.LIVE_ORDERS), "order_id", "order_ts", "rows_seen"
    ) == {
        "A": (timestamp_for_day(2), 3),
        "B": (timestamp_for_day(1), 1),
    }


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, raw_orders, store
):
    original_conf = spark.conf.getAll
    raw_orders.deliver(make_order("A", 1))

    query = orders.maintain_orders(raw_orders.stream, store)
    query.awaitTermination()

    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert spark.conf.getAll == original_conf


def test_streaming_mart_matches_batch_mart(events, awkward, store):
    static_dfs = awkward.shipments, awkward.orders, awkward.network
    rows = collect_rows(awkward.events)
    for batch in (rows[400:], rows[:200], rows[200:400]):
        events.deliver(*batch)
        warehouse_mart.maintain_warehouse_mart(
            events.stream, *static_dfs, store
        ).awaitTermination()

    live_df = store.read(warehouse_mart.LIVE_MART)

    assert collect_multiset(live_df) == collect_multiset(
        marts.warehouse_performance(awkward.lifecycle), *live_df.columns
    )


def test_seventh_scan_retracts_shipment_and_removes_empty_warehouse(
    events, example, store
):
    static_dfs = example.shipments, example.orders, example.network

    def ingest_and_get_shipment_counts(*rows):
        events.deliver(*rows)
        warehouse_mart.maintain_warehouse_mart(
            events.stream, *static_dfs, store
        ).awaitTermination()
        return collect_by_key(
            store.read(warehouse_mart.LIVE_MART), "warehouse_id", "shipments"
        )

    assert ingest_and_get_shipment_counts(*collect_rows(example.events)) == {
        "WH1": 5,
        "WH2": 2,
    }
    assert ingest_and_get_shipment_counts(
        *((f"X{n}", f"SHP{n}", "RETURNED", timestamp_for_day(99)) for n in (1, 3, 4))
    ) == {"WH1": 4}


def test_alerts_fire_as_event_time_advances_and_clear_on_timely_delivery(
    events, example, store
):
    def ingest_and_get_alerts(*rows):
        events.deliver(*rows)
        alerts.maintain_promise_alerts(
            events.stream, example.shipments, store
        ).awaitTermination()
        return collect_by_key(store.read(alerts.ALERTS), "shipment_id", "delivered_ts")

    # The first two shipments are promised for day 2 and day 2.5.
    assert ingest_and_get_alerts(("E1", "?", "PICKED", timestamp_for_day(2.5))) == {
        "SHP1": None
    }
    assert ingest_and_get_alerts(("E2", "SHP1", "DELIVERED", timestamp_for_day(3))) == {
        "SHP1": timestamp_for_day(3),
        "SHP2": None,
    }
    assert ingest_and_get_alerts(("E3", "SHP1", "DELIVERED", timestamp_for_day(2))) == {
        "SHP2": None
    }


def test_stalls_are_opened_closed_split_and_retracted(events, store):
    def ingest_and_get_stalls(*rows):
        events.deliver(*rows)
        alerts.maintain_stalls(events.stream, store).awaitTermination()
        return collect_by_key(store.read(alerts.STALLS), "event_id", "resumed_ts")

    assert (
        ingest_and_get_stalls(
            ("E1", "A", "PICKED", timestamp_for_day(0)),
            ("X1", "B", "LOST", timestamp_for_day(7)),
        )
        == {}
    )
    assert ingest_and_get_stalls(("X2", "B", "LOST", timestamp_for_day(30))) == {
        "E1": None
    }
    assert ingest_and_get_stalls(("E2", "A", "DELIVERED", timestamp_for_day(20))) == {
        "E1": timestamp_for_day(20)
    }
    assert ingest_and_get_stalls(("E3", "A", "SHIPPED", timestamp_for_day(10))) == {
        "E1": timestamp_for_day(10),
        "E3": timestamp_for_day(20),
    }
    assert ingest_and_get_stalls(("E4", "A", "PACKED", timestamp_for_day(7))) == {
        "E3": timestamp_for_day(20)
    }


def test_restart_with_different_stall_threshold_fails(events, store):
    events.deliver(
        ("E1", "A", "PICKED", timestamp_for_day(0)),
        ("E2", "A", "PACKED", timestamp_for_day(2)),
    )
    alerts.maintain_stalls(events.stream, store, timedelta(days=1)).awaitTermination()
    events.deliver(("E3", "A", "SHIPPED", timestamp_for_day(3)))

    with pytest.raises(StreamingQueryException, match="use a new store"):
        alerts.maintain_stalls(events.stream, store).awaitTermination()

    assert collect_rows(store.read(alerts.STALLS), "event_id") == [("E1",)]


def test_order_outcomes_update_from_both_streams(spark, raw_orders, store, tmp_path):
    shipments = LandingDirectory(spark, tmp_path / "shipments", "shipments")

    def make_shipment(order_id, delivery_day):
        return (
            f"S{delivery_day}",
            order_id,
            None,
            "L",
            timestamp_for_day(0),
            timestamp_for_day(delivery_day),
            Decimal(1),
            Decimal(0),
            1,
        )

    def run_and_get_outcomes():
        streams = raw_orders.stream, shipments.stream
        orders.maintain_order_outcomes(*streams, store).awaitTermination()
        return collect_by_key(store.read(orders.OUTCOMES), "order_id", "status")

    shipments.deliver(make_shipment("A", 15))
    assert run_and_get_outcomes() == {}
    raw_orders.deliver(make_order("A", 1), make_order("B", 1))
    assert run_and_get_outcomes() == {"A": "DELIVERED", "B": "PENDING"}
    shipments.deliver(make_shipment("?", 16))
    assert run_and_get_outcomes() == {"A": "DELIVERED", "B": "OVERDUE"}
    raw_orders.deliver(make_order("A", 0))
    shipments.deliver(make_shipment("B", 2))
    assert run_and_get_outcomes() == {"A": "OVERDUE", "B": "DELIVERED"}
