"""Tests for running reports, jobs and streams from the CLI."""

import subprocess
import sys
from pathlib import Path

import pytest

from laneledger import cli
from laneledger.models.delivery import TransitTimeModel
from laneledger.plans.catalog import REPORTS
from laneledger.plans.live import LIVE_TABLES
from tests.comparing import collect_multiset
from tests.examples import make_timestamp, build_example_tables, write_rows

ROOT = Path(__file__).parents[1]


def test_list_shows_all_reports_with_descriptions(capsys):
    assert cli.main(["list"]) == 0

    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.endswith(".")] == list(REPORTS)


def test_report_writes_to_output_path(spark, example_dir, tmp_path):
    assert (
        cli.main(["report", "orders_dedup", example_dir, "--output", f"{tmp_path}/out"])
        == 0
    )

    assert spark.read.parquet(f"{tmp_path}/out").count() == 14


def test_publish_writes_to_given_store(spark, example_dir, store):
    assert cli.main(["publish", "build_reporting_layer", example_dir, store.root]) == 0

    assert (
        store.read("order_lifecycle").count()
        == spark.table("order_lifecycle").count()
        == 7
    )


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_stream_starts_live_table_by_name(example_dir, store, tmp_path, name):
    for table in ("raw_orders", "shipments", "stage_events"):
        (tmp_path / table).mkdir()
        write_rows(
            tmp_path / table / "first.parquet", table, build_example_tables()[table]
        )

    assert cli.main(["stream", name, str(tmp_path), example_dir, store.root]) == 0

    assert name in store.snapshot()


def test_unknown_quality_rule_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["refresh", "source", "store", "--expect", "T9=1"])

    assert "T9=1" in capsys.readouterr().err


def test_trained_model_scores_in_separate_process(
    spark, example, example_dir, store, tmp_path
):
    assert cli.main(["train", "delivery_eta_model", example_dir, store.root]) == 0
    input_columns = (
        "warehouse_id",
        "lane_id",
        "carrier_id",
        "baseline_transit_days",
        "shipped_ts",
    )
    shipments_df = example.lifecycle.select("shipment_id", *input_columns)
    shipments_df.write.parquet(f"{tmp_path}/parcels")
    score_args = ["score", "delivery_eta_model", store.root, f"{tmp_path}/parcels"]
    command = [sys.executable, "-m", "laneledger", "--local-cores", "1", *score_args]

    subprocess.run(
        [*command, "--output", f"{tmp_path}/scored"], check=True, cwd=ROOT, timeout=300
    )

    expected_df = TransitTimeModel.published_in(store).score(
        shipments_df, *shipments_df.columns
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/scored")
    ) == collect_multiset(expected_df)
    assert (
        expected_df.filter("predicted_transit_days != baseline_transit_days").count()
        == 7
    )


def test_named_marts_reflect_shipment_corrections(spark, folder_of, store):
    deletion = (1, make_timestamp("2024-06-02"), "DELETE", "SHP2", *[None] * 9)
    data_dir = folder_of(build_example_tables() | {"shipment_updates": [deletion]})

    column_stats = collect_multiset(
        REPORTS["publish_named_marts"](spark, data_dir, store.root)
    )

    assert len(column_stats) == 43
    assert ("mart_warehouse_performance", "shipments", 4, 2, 2, 6) in column_stats
    assert ("mart_kpi_daily", "order_date", 1, 6, 6, None) in column_stats
