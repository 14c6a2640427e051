"""Tests that incremental jobs produce the same tables as a full rebuild."""

from collections import Counter
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from laneledger.jobs import corrections, daily_mart
from laneledger.jobs.archive import ScanArchive
from laneledger.operators import marts, updates
from laneledger.operators.lifecycle import order_lifecycle
from laneledger.operators.quality import repair_flags
from laneledger.sources.schema import SHIPMENTS, STAGE_EVENTS
from tests.comparing import collect_multiset, collect_by_key, collect_rows
from tests.examples import make_timestamp, create_df, build_example_tables


def get_current_shipments(dataset):
    history_df = updates.build_shipment_history(
        dataset.shipments, dataset.read("shipment_updates")
    )
    return history_df.filter(F.isnull("valid_to")).select(SHIPMENTS.columns)


def split(df, column, num_buckets):
    return [
        df.filter(F.pmod(F.hash(column), num_buckets) == bucket)
        for bucket in range(num_buckets)
    ]


def test_merge_is_order_independent_and_idempotent(awkward, store):
    updates_df = awkward.read("shipment_updates")
    first_df, second_df, third_df = split(updates_df, "update_id", 3)
    with store.transaction() as tx:
        tx.replace("shipments", awkward.shipments)

    for batch_df in (third_df, first_df, second_df, first_df):
        with store.transaction() as tx:
            applied_df = corrections.merge_updates(tx, batch_df)

    assert applied_df.isEmpty()
    assert collect_multiset(store.read("shipments")) == collect_multiset(
        get_current_shipments(awkward)
    )
    assert collect_multiset(store.read(corrections.REJECTED)) == collect_multiset(
        updates.get_rejected_updates(updates_df)
    )


def test_stale_upsert_does_not_restore_deleted_row(spark, example, store):
    deletion = (1, make_timestamp("2024-06-02"), "DELETE", "SHP1", *[None] * 9)
    stale_upsert = (
        2,
        make_timestamp("2024-06-01"),
        "UPSERT",
        *build_example_tables()["shipments"][0],
        None,
    )
    incomplete_upsert = (3, make_timestamp("2024-06-03"), "UPSERT", "SHP1", *[None] * 9)

    with store.transaction() as tx:
        tx.replace("shipments", example.shipments)
        for batch in ([deletion], [stale_upsert, incomplete_upsert]):
            corrections.merge_updates(tx, create_df(spark, "shipment_updates", batch))

    assert ("SHP1",) not in collect_rows(store.read("shipments"), "shipment_id")
    assert collect_by_key(store.read(corrections.REJECTED), "update_id", "reason") == {
        3: "MISSING"
    }


def test_incremental_daily_mart_matches_full_rebuild(awkward, store):
    initial_events_df, *late_batches = awkward.events.randomSplit(
        [8.0, 1.0, 1.0], seed=0
    )
    update_batches = split(awkward.read("shipment_updates"), "update_id", 2)
    daily_mart.build_daily_mart(
        store, awkward.orders, awkward.shipments, initial_events_df, awkward.network
    )

    applied = [
        daily_mart.apply_batch(store, late_batches[n], update_batches[n])
        for n in (1, 0, 1)
    ]

    assert applied == [True, True, False]
    shipments_df = repair_flags(get_current_shipments(awkward))
    lifecycle_df = order_lifecycle(
        shipments_df, awkward.orders, awkward.journeys, awkward.network
    )
    assert collect_multiset(
        store.read(daily_mart.DAILY_MART_TABLE)
    ) == collect_multiset(marts.kpi_daily(lifecycle_df))


def test_batch_writes_only_affected_dates(spark, example, store):
    tables = example.orders, example.shipments, example.events, example.network
    daily_mart.build_daily_mart(store, *tables)
    seventh_scan = ("LATE1", "SHP3", "RETURNED", make_timestamp("2024-05-01"))
    sixth_scan = ("LATE2", "SHP12", "PACKED", make_timestamp("2024-04-01", 4))

    daily_mart.apply_batch(
        store, create_df(spark, "stage_events", [seventh_scan, sixth_scan])
    )

    removed_date = date(2024, 1, 31)
    added_date = date(2024, 4, 1)
    daily_counts = collect_by_key(
        store.read(daily_mart.DAILY_MART_TABLE), "order_date", "shipments"
    )
    assert (
        daily_counts.get(removed_date),
        daily_counts[added_date],
        len(daily_counts),
    ) == (None, 1, 6)
    written_df = spark.read.parquet(
        store.snapshot().folders(daily_mart.DAILY_MART_TABLE)[-1]
    )
    assert sorted(collect_rows(written_df, "order_date")) == [
        (removed_date,),
        (added_date,),
    ]


def test_deduplicates_scans_within_and_across_batches(spark, example, store):
    tables = example.orders, example.shipments, example.events, example.network
    daily_mart.build_daily_mart(store, *tables)
    sixth_scan_df = create_df(
        spark,
        "stage_events",
        [("NEW", "SHP12", "PACKED", make_timestamp("2024-04-01", 4))] * 2,
    )

    assert not daily_mart.apply_batch(store, example.events)
    assert daily_mart.apply_batch(store, example.events.union(sixth_scan_df))

    assert (
        sum(
            collect_by_key(
                store.read(daily_mart.DAILY_MART_TABLE), "order_date", "shipments"
            ).values()
        )
        == 8
    )


def test_archive_file_count_scales_with_partition_size(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "16"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"})
    month_expr = "if(id < 1100, id % 11 + 1, 12)"
    events_df = spark.range(60_000).selectExpr(
        "string(id) AS event_id",
        "'SHP1' AS shipment_id",
        "'PICKED' AS stage",
        f"make_timestamp_ntz(2024, {month_expr}, 1, 0, 0, 0) AS event_ts",
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ScanArchive(spark, f"{tmp_path}/scans").add(events_df)

    file_counts = Counter(
        file.parent.name for file in tmp_path.glob("scans/*/*.parquet")
    )
    assert file_counts.pop("event_month=2024-12") > 1
    assert len(file_counts) == 11 and file_counts.total() < 20


def test_archive_deduplicates_late_rows_without_rewriting_other_partitions(
    spark, example, tmp_path
):
    def list_files() -> set[Path]:
        return set(tmp_path.glob("scans/*/*.parquet"))

    archive = ScanArchive(spark, f"{tmp_path}/scans")
    assert archive.read().isEmpty()
    archive.add(example.events)
    initial_files = list_files()
    late_df = create_df(
        spark,
        "stage_events",
        [("LATE", "SHP1", "PICKED", make_timestamp("2024-01-31T23:59:59"))],
    )

    archive.add(late_df.union(late_df).union(example.events))
    archive.add(late_df)

    assert collect_multiset(archive.read(), *STAGE_EVENTS.columns) == collect_multiset(
        example.events.union(late_df)
    )
    assert [file.parent.name for file in list_files() ^ initial_files] == [
        "event_month=2024-01"
    ]
    assert (
        collect_by_key(archive.monthly_totals(), "event_month", "events")["2024-01"]
        == 14
    )


def test_uncommitted_files_from_killed_job_do_not_create_duplicates(
    spark, example, tmp_path
):
    # Hadoop stages a completed task's files here until the job commits.
    staging_dir = f"{tmp_path}/scans/_temporary/0/task_202401010000_0001_m_000000"
    ScanArchive(spark, staging_dir).add(example.events)
    archive = ScanArchive(spark, f"{tmp_path}/scans")

    archive.add(example.events)

    assert archive.read().count() == example.events.count()
