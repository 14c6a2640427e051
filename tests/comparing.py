"""Helpers for comparing Spark results with each other and with DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or a tuple for multiple columns. Fail on duplicate keys."""
    rows = collect_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once the rows have been collected."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that columns, types, values and optionally row order match the query exactly."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        list(zip(*(column.to_pylist() for column in table.columns)))
        for table in (actual, expected)
    )
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (list(unexpected), list(missing)) == ([], []), data_dir
    if ordered:
        assert actual_rows == expected_rows
