"""Tests for running, resuming and rerunning the full refresh."""

import pyarrow.parquet as pq
import pytest

from laneledger import cli, session
from laneledger.jobs import load, refresh, reporting
from laneledger.operators import constraints, marts
from tests.comparing import collect_multiset, collect_by_key, collect_rows
from tests.examples import (
    make_timestamp,
    with_updated_rows,
    numbers,
    build_example_tables,
    write_extracts,
    write_rows,
)
from tests.test_large_tables import (
    generate_loadable_parcels,
    get_shuffle_read_counts,
    tasks_run,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("csv"), build_example_tables())


@pytest.fixture(scope="module")
def unbroken(spark, source, tmp_path_factory):
    return refresh.full_refresh(spark, source, str(tmp_path_factory.mktemp("unbroken")))


def read_published_tables(snapshot):
    return {name: collect_multiset(snapshot.read(name)) for name in snapshot}


def test_control_totals_reconcile_across_published_tables(unbroken):
    totals = refresh.control_totals(unbroken)

    assert collect_by_key(totals, *totals.columns) == {
        "shipments": numbers("14 14 11 29.00"),
        "order_lifecycle": numbers("7 7 4 20.50"),
        "mart_kpi_daily": numbers("6 7 4 20.50"),
        "mart_carrier_performance": numbers("3 6 4 12.00"),
        "mart_warehouse_performance": numbers("2 7 - 21.00"),
        "mart_lane_performance": numbers("3 7 - 21.00"),
    }
    assert collect_rows(
        unbroken.read("carrier_scorecard"), "carrier_name", "position"
    ) == [
        ("Steady", 1),
        ("Local", 2),
        ("Fast", 3),
    ]


def test_reports_show_original_flags_and_tables_store_repaired_flags(unbroken):
    assert collect_by_key(unbroken.read("dq_report"), "test_id", "bad_rows")["T6"] == 3
    assert collect_rows(unbroken.read("flag_repair_recheck"), "bad_rows", "status") == [
        (0, "PASS")
    ]
    assert collect_by_key(
        refresh.monthly_control_totals(unbroken), "year_month", "flags_repaired"
    ) == {
        "2024-01": 0,
        "2024-02": 1,
        "2024-03": 1,
    }
    for name in ("shipments", "order_lifecycle"):
        flags = collect_by_key(unbroken.read(name), "shipment_id", "on_time_flag")
        assert (flags["SHP5"], flags["SHP6"]) == (1, 0)


def test_refresh_resumes_from_failed_marts_stage(spark, source, store, unbroken):
    def build_marts_with_failure(lifecycle):
        mart_dfs = marts.all_marts(lifecycle)
        return mart_dfs._replace(
            kpi_daily=mart_dfs.kpi_daily.selectExpr("raise_error('lost')::int AS x")
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(reporting, "all_marts", build_marts_with_failure)
        refresh.full_refresh(spark, source, store.root)
    interrupted = store.snapshot()
    assert not set(reporting.MART_TABLES) & set(interrupted)

    resumed = refresh.full_refresh(spark, source, store.root)

    assert all(
        resumed.folders(name) == interrupted.folders(name) for name in interrupted
    )
    assert read_published_tables(resumed) == read_published_tables(unbroken)


def test_resumed_refresh_with_partitioned_key_checks_matches_uninterrupted_run(
    spark, source, store, unbroken, monkeypatch
):
    monkeypatch.setattr(constraints, "_KEYS_PER_TASK", 10)
    monkeypatch.setattr(constraints, "_SAMPLED_PER_TASK", 2)
    interrupted = refresh.full_refresh(spark, source, store.root, until="repair")

    resumed = refresh.full_refresh(spark, source, store.root)

    assert all(
        resumed.folders(name) == interrupted.folders(name) for name in interrupted
    )
    assert read_published_tables(resumed) == read_published_tables(unbroken)


def test_resumed_refresh_scales_shuffle_partitions_with_row_count(
    spark, example, store, configure, tmp_path, monkeypatch
):
    with store.transaction() as tx:
        source = load.export_extracts(
            tx, example.extracts() | generate_loadable_parcels(example, 3000)
        )
    refresh.full_refresh(spark, source, store.root, until="load")
    monkeypatch.setattr(session, "_ROWS_PER_PARTITION", 2000)
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        }
    )
    original_conf = spark.conf.getAll

    with tasks_run(spark, tmp_path) as task_metrics:
        resumed = refresh.full_refresh(spark, source, store.root, until="quality")

    assert collect_rows(resumed.read("lifecycle_summary"), "total_shipments_clean") == [
        (3000,)
    ]
    assert collect_rows(resumed.read("dq_report"), "bad_rows") == [(0,)] * 7
    assert max(get_shuffle_read_counts(task_metrics)) < 1000
    assert spark.conf.getAll == original_conf


def test_interrupted_refresh_restarts_when_extracts_change(spark, store, tmp_path):
    source = write_extracts(tmp_path / "csv", build_example_tables())
    refresh.full_refresh(spark, source, store.root, until="load")
    write_extracts(tmp_path / "csv", build_example_tables() | {"shipments": []})

    assert (
        refresh.full_refresh(spark, source, store.root, until="load")
        .read("shipments")
        .isEmpty()
    )


def test_cli_refresh_is_idempotent(source, store, unbroken, capsys):
    assert cli.main(["refresh", source, store.root, "--expect", "T1=2"]) == 0
    first_snapshot = store.snapshot()
    assert (
        collect_by_key(first_snapshot.read("dq_report"), "test_id", "status")["T1"]
        == "PASS"
    )

    assert cli.main(["refresh", source, store.root]) == 0

    second_snapshot = store.snapshot()
    assert all(
        second_snapshot.folders(name) != first_snapshot.folders(name)
        for name in first_snapshot
    )
    assert read_published_tables(second_snapshot) == read_published_tables(unbroken)

    assert cli.main(["dashboard", store.root]) == 0
    capsys.readouterr()
    query = "SELECT value FROM dashboard_figures WHERE measure = 'overall_otd_pct'"
    assert cli.main(["sql", store.root, query]) == 0
    assert "57.10" in capsys.readouterr().out


def test_rejected_load_fails_command_and_publishes_nothing(store, tmp_path, capsys):
    tables = with_updated_rows(
        build_example_tables(), "shipments", "SHP1", lane_id="LN9"
    )

    assert (
        cli.main(["refresh", write_extracts(tmp_path / "csv", tables), store.root]) == 1
    )

    assert "shipments.lane_id UNKNOWN" in capsys.readouterr().err
    assert not list(store.snapshot())


def test_missing_extracts_are_reported(store, tmp_path, capsys):
    assert cli.main(["refresh", str(tmp_path), store.root]) == 1

    assert "orders.csv" in capsys.readouterr().err


def test_rerun_propagates_correction_to_published_marts(spark, source, store, tmp_path):
    def read_warehouse_shipment_counts():
        mart = pq.read_table(f"{store.root}/mart_warehouse_performance.parquet")
        return mart["shipments"].to_pylist()

    initial_snapshot = refresh.full_refresh(spark, source, store.root)
    assert read_warehouse_shipment_counts() == [5, 2]
    assert len(list((tmp_path / "store" / reporting.LIFECYCLE_TABLE).iterdir())) == 1
    deletion = (1, make_timestamp("2024-06-02"), "DELETE", "SHP2", *[None] * 9)
    write_rows(tmp_path / "updates.parquet", "shipment_updates", [deletion])

    assert cli.main(["correct", store.root, str(tmp_path / "updates.parquet")]) == 0
    assert cli.main(["rerun", store.root, "--from", "lifecycle"]) == 0

    assert read_warehouse_shipment_counts() == [4, 2]
    assert collect_rows(store.read("headline_impact"), "total_shipments") == [(6,)]
    assert store.snapshot().folders("orders") == initial_snapshot.folders("orders")


def test_rerun_fails_when_stage_inputs_are_missing(store, capsys):
    assert cli.main(["rerun", store.root, "--from", "marts"]) == 1

    assert reporting.LIFECYCLE_TABLE in capsys.readouterr().err
    assert not list(store.snapshot())
