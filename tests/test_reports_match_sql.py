"""Check that every report with a SQL equivalent exactly matches DuckDB's result."""

import pytest
from pyspark.sql import DataFrameWriter

from laneledger.plans.catalog import REPORTS
from laneledger.plans.sql import load_statements
from laneledger.session import run_concurrently
from tests.comparing import assert_matches_sql, get_physical_plan

SQL_STATEMENTS = load_statements()

SORTED_REPORTS = {
    "build_kpi_marts",
    "carrier_scorecard",
    "dq_report",
    "lane_pareto",
    "lowest_otd_lanes",
    "monthly_otd_trend",
    "service_level_comparison",
    "top_penalty_lanes",
    "warehouse_bottlenecks",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "InPandas",
)


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture each Parquet write's physical plan, since a job's result only reads those tables."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


@pytest.mark.parametrize("name", [name for name in REPORTS if name in SQL_STATEMENTS])
def test_report_matches_sql(spark, sample_dir, awkward_dir, empty_dir, plans, name):
    def check_report(data_dir):
        report = REPORTS[name](spark, data_dir)
        assert_matches_sql(
            report, SQL_STATEMENTS[name], data_dir, ordered=name in SORTED_REPORTS
        )
        plans.append(get_physical_plan(report))

    run_concurrently(spark, check_report, [sample_dir, awkward_dir, empty_dir])

    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)
    ]
