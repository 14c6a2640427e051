"""Registry of streaming jobs and their streaming and static inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from laneledger.plans.dataset import TABLES, Dataset
from laneledger.sources.store import Store
from laneledger.streaming import alerts, orders, scans, warehouse_mart
from laneledger.streaming.feeds import read_feed

# Live table name -> (streaming job, input feeds, ``Dataset`` attributes used as static inputs).
LIVE_TABLES = {
    orders.LIVE_ORDERS: (orders.maintain_orders, ["raw_orders"], []),
    orders.OUTCOMES: (orders.maintain_order_outcomes, ["raw_orders", "shipments"], []),
    scans.STATUS: (scans.maintain_shipment_status, ["stage_events"], []),
    scans.HOURLY_SCANS: (scans.maintain_hourly_scans, ["stage_events"], ["shipments"]),
    alerts.ALERTS: (alerts.maintain_promise_alerts, ["stage_events"], ["shipments"]),
    alerts.STALLS: (alerts.maintain_stalls, ["stage_events"], []),
    warehouse_mart.LIVE_MART: (
        warehouse_mart.maintain_warehouse_mart,
        ["stage_events"],
        ["shipments", "orders", "network"],
    ),
}


def start_live_table(
    spark: SparkSession,
    name: str,
    feed_dir: str,
    data_dir: str,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start streaming from ``<feed_dir>/<table>/`` to a live table in the store at ``target``."""

    def read_stream(table: str) -> DataFrame:
        return read_feed(spark, f"{feed_dir}/{table}", TABLES[table])

    job, feeds, static_attrs = LIVE_TABLES[name]
    data = Dataset(spark, data_dir)
    inputs = [*map(read_stream, feeds), *(getattr(data, attr) for attr in static_attrs)]
    return job(*inputs, Store(spark, target), every=trigger_interval)
