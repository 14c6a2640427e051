"""Load the star schema from CSV extracts and export it back to CSV."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from laneledger.jobs.corrections import reset_updates
from laneledger.operators.constraints import (
    exceeds_max_length,
    key_violations,
    lacks_required_value,
    find_duplicate_keys,
)
from laneledger.operators.faults import find_load_errors
from laneledger.operators.orders import deduplicate_orders_by_ids
from laneledger.operators.tables import create_literal_df, count_table_rows, union_all
from laneledger.session import run_concurrently
from laneledger.sources.extracts import (
    CORRUPT_RECORD_COLUMN,
    SECONDS_FORMAT,
    get_extract_path,
    read_numbered_lines,
    read_extract,
    write_extract,
)
from laneledger.sources.schema import ORDERS, STAR_SCHEMA, Table
from laneledger.sources.store import Snapshot, Transaction

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "table_name string, rows_read bigint, row_count bigint, status string"
_EXPORT_NAME = "csv_extracts"
_ERROR_TEMPLATE = (
    "{file_name}, line {line_no}: {reason} ({column_name}): {line_text:.200}"
)


class LoadRejected(Exception):
    """Raised when the extracts violate a constraint.

    ``problems`` holds the number of violating rows per constraint. ``faults`` is the path of a
    Parquet folder listing every offending file, line, column and value. The message shows the
    first few errors.
    """

    def __init__(
        self, problems: Mapping[str, int], report: DataFrame, errors_path: str
    ) -> None:
        first_errors = (
            report.sparkSession.read.parquet(errors_path)
            .orderBy("file_name", "line_no")
            .take(5)
        )
        lines = [
            "; ".join(
                f"{constraint}: {count} rows" for constraint, count in problems.items()
            ),
            *(_ERROR_TEMPLATE.format_map(error.asDict()) for error in first_errors),
            f"All faults are listed in {errors_path}",
        ]
        super().__init__("\n".join(lines))
        self.problems = dict(problems)
        self.report = report
        self.faults = errors_path


@dataclass(frozen=True)
class _ExtractStats:
    """Row and violation counts collected while staging one extract."""

    rows_read: int
    rows_kept: int
    problems: dict[str, int]


def load_star_schema(
    tx: Transaction, source: str, line_breaks: bool = False
) -> DataFrame:
    """Replace the six base tables with the extracts in ``source`` and return the load report.

    Each extract is parsed once: rows are validated as they are written to an unpublished staging
    folder, and keys are validated on the staged data. Any constraint violation raises
    ``LoadRejected``, so the transaction publishes nothing. Set ``line_breaks`` for external
    extracts that may contain multiline values; this makes the files non-splittable.
    """
    extract_stats = run_concurrently(
        tx.spark,
        lambda name: _stage_extract(tx, source, STAR_SCHEMA[name], line_breaks),
        STAR_SCHEMA,
    )
    staged_tables = {name: tx.read(name) for name in STAR_SCHEMA}
    violations = {
        check: count
        for stats in extract_stats.values()
        for check, count in stats.problems.items()
    }
    row_counts = dict(count_table_rows(staged_tables).collect())
    key_violations_df = key_violations(
        staged_tables, STAR_SCHEMA.values(), sizes=row_counts
    )
    for table, column, violation, count in key_violations_df.collect():
        violations[f"{table}.{column} {violation}"] = count
    for table, count in row_counts.items():
        if count != extract_stats[table].rows_kept:
            violations[f"{table} NOT_WRITTEN"] = extract_stats[table].rows_kept - count

    status = "REJECTED" if violations else "LOADED"
    report_rows = [
        (name, stats.rows_read, stats.rows_kept, status)
        for name, stats in extract_stats.items()
    ]
    report_df = create_literal_df(tx.spark, sorted(report_rows), _REPORT_SCHEMA)
    if violations:
        raise LoadRejected(
            violations, report_df, _write_validation_errors(tx, source, line_breaks)
        )
    reset_updates(tx)
    return report_df


def export_extracts(
    tx: Transaction,
    tables: Mapping[str, DataFrame],
    time_format: str = SECONDS_FORMAT,
    compression: str | None = None,
) -> str:
    """Export star schema tables as CSV extracts, replacing the store's previous export.

    Returns the output folder, which can be passed to ``load_star_schema`` as its source.
    """
    folder = tx.new_folder(_EXPORT_NAME)

    def export_table(name: str) -> None:
        table = STAR_SCHEMA[name]
        df = tables[name].select(table.columns)
        write_extract(df, get_extract_path(folder, table), time_format, compression)

    run_concurrently(tx.spark, export_table, tables)
    tx.notes[_EXPORT_NAME] = folder
    logger.info("exported %s to %s", ", ".join(tables), folder)
    return folder


def get_latest_export_path(snapshot: Snapshot) -> str:
    """Return the folder of the store's latest complete export."""
    return snapshot.notes[_EXPORT_NAME]


def _stage_extract(
    tx: Transaction, source: str, table: Table, line_breaks: bool
) -> _ExtractStats:
    raw_df = read_extract(
        tx.spark, get_extract_path(source, table), table.schema, line_breaks
    )
    checks = _build_row_checks(table)
    metric_exprs = {"rows_read": F.count("*")} | {
        name: F.count_if(failed) for name, failed in checks.items()
    }
    observation = Observation()
    observed_df = raw_df.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    write = tx.materialize if table is ORDERS else partial(tx.replace, table.name)
    staged_df = write(observed_df.select(table.columns))
    metrics = observation.get
    violations = {
        f"{table.name} {name}": metrics[name] for name in checks if metrics[name]
    }
    rows_read = metrics["rows_read"]
    return _ExtractStats(
        rows_read,
        _deduplicate_orders(tx, staged_df, rows_read) if table is ORDERS else rows_read,
        violations,
    )


def _deduplicate_orders(tx: Transaction, versions_df: DataFrame, size: int) -> int:
    """Write one version of each order and return the deduplicated row count."""
    duplicate_keys_df = find_duplicate_keys(versions_df, [ORDERS.key], size)
    orders_df = deduplicate_orders_by_ids(
        versions_df, tx.materialize(duplicate_keys_df)
    )
    observation = Observation()
    tx.replace(ORDERS.name, orders_df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def _write_validation_errors(tx: Transaction, source: str, line_breaks: bool) -> str:
    """Revalidate rejected extracts as a single file drop and write the errors to a new folder."""

    def read_table_lines(table_index: int, table: Table) -> DataFrame:
        lines_df = read_numbered_lines(
            tx.spark, get_extract_path(source, table), table, line_breaks
        )
        line_id = F.col("line_id") * len(STAR_SCHEMA) + table_index
        metadata_cols = {
            "line_id": line_id,
            "drop_id": F.lit(0),
            "file_name": F.lit(table.file_name),
        }
        return lines_df.withColumns(metadata_cols)

    lines_df = union_all(
        read_table_lines(*entry) for entry in enumerate(STAR_SCHEMA.values())
    )
    errors_df = find_load_errors(
        lines_df, list(STAR_SCHEMA.values()), {}, fractions=True
    )
    file_errors_df = errors_df.join(lines_df.select("line_id", "file"), "line_id")
    folder = tx.new_folder("load_faults")
    file_errors_df.withColumn("file_name", F.col("file")).drop(
        "file", "drop_id"
    ).write.parquet(folder)
    return folder


def _build_row_checks(table: Table) -> dict[str, Column]:
    is_corrupt = F.col(CORRUPT_RECORD_COLUMN).isNotNull()
    return {
        "UNREADABLE": is_corrupt,
        "MISSING": ~is_corrupt & lacks_required_value(table),
        "TOO_LONG": exceeds_max_length(table),
    }
