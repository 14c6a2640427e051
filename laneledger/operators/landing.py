"""Parse and validate batches of raw CSV files ("drops"), given as one row per line of text.

Lines are validated independently and key checks group by both drop and key, so no step needs to
hold an entire drop in memory, regardless of its size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.columns import any_of
from laneledger.functions.csv_fields import field_text, parse_value, split_fields
from laneledger.operators.constraints import (
    exceeds_max_length,
    key_violations,
    lacks_required_value,
)
from laneledger.operators.orders import deduplicate_orders
from laneledger.operators.tables import union_all
from laneledger.sources.network import Network
from laneledger.sources.schema import FACTS, LANDING_LINES, Table
from laneledger.sources.scratch import materialize_all

# Maps each report column to the key that it checks.
_KEY_CHECKS = {
    "duplicate_shipments": "shipments.shipment_id",
    "duplicate_events": "stage_events.event_id",
    "unknown_warehouse": "orders.warehouse_id",
    "unknown_order": "shipments.order_id",
    "unknown_carrier": "shipments.carrier_id",
    "unknown_lane": "shipments.lane_id",
}


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Remove the header (first line) of each file."""
    return lines.filter(F.col("line_no") > 1)


def parse_file(
    lines: DataFrame, table: Table, fractional_seconds: bool = False
) -> DataFrame:
    """Parse a table's data lines into typed columns, with a ``reason`` for each invalid line.

    The reason is the first match among MALFORMED (invalid quoting or wrong field count), MISSING,
    BAD_VALUE and TOO_LONG. Values aren't trimmed and keys aren't checked. Timestamps may have
    sub-second precision only if ``fractional_seconds`` is set.
    """
    texts = {
        field: field_text("fields", index) for index, field in enumerate(table.fields)
    }
    values = [
        parse_value(text, f.data_type, fractional_seconds).alias(f.name)
        for f, text in texts.items()
    ]
    reason = (
        F.when(~F.array_size("fields").eqNullSafe(len(table.fields)), "MALFORMED")
        .when(
            any_of(F.isnull(text) for field, text in texts.items() if field.required),
            "MISSING",
        )
        .when(lacks_required_value(table), "BAD_VALUE")
        .when(exceeds_max_length(table), "TOO_LONG")
    )
    # Spark inlines a projected expression into every filter that uses it. Wrap the expensive ones
    # in a single-element generator so that they are evaluated only once per line.
    return (
        drop_header_lines(lines)
        .filter(F.col("file_name") == table.file_name)
        .withColumn("fields", F.explode(F.array(split_fields(F.col("line_text")))))
        .select("*", F.inline(F.array(F.struct(*values))))
        .select(*LANDING_LINES.columns, *table.columns, reason.alias("reason"))
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return a parsed file's valid rows, with their typed columns, ``line_id`` and ``drop_id``."""
    valid_df = parsed_df.filter(F.col("reason").isNull())
    return valid_df.drop("file_name", "line_no", "line_text", "reason")


def find_unknown_file_lines(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return data lines whose file name matches none of ``tables``, flagged as MALFORMED."""
    unmatched_df = drop_header_lines(lines).filter(
        ~F.col("file_name").isin([table.file_name for table in tables])
    )
    return unmatched_df.withColumn("reason", F.lit("MALFORMED"))


def validate_lines(lines: DataFrame, parsed_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return every data line with its ``reason``, null if valid. Unknown files are MALFORMED."""
    unmatched_df = find_unknown_file_lines(lines, FACTS)
    columns = ["line_id", "drop_id", "file_name", "line_no", "reason", "line_text"]
    return union_all(df.select(columns) for df in (*parsed_dfs.values(), unmatched_df))


def parse_drops(lines: DataFrame) -> dict[str, DataFrame]:
    """Run ``parse_file`` for each of the three fact tables in a drop."""
    return {table.name: parse_file(lines, table) for table in FACTS}


def build_drop_tables(parsed_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build each table from valid lines, keeping ``drop_id`` and deduplicating orders per drop."""
    tables = {
        name: select_valid_rows(df).drop("line_id") for name, df in parsed_dfs.items()
    }
    return tables | {"orders": deduplicate_orders(tables["orders"], within=["drop_id"])}


def count_constraint_violations(lines: DataFrame, network: Network) -> DataFrame:
    """Count violations of each primary and foreign key among the valid lines of each drop.

    Drops are validated independently: shipments must reference orders in the same drop.
    """
    tables = build_drop_tables(parse_drops(lines))
    # Orders and shipments each feed several checks, so materialize their keys to avoid reparsing.
    key_dfs = {
        table.name: tables[table.name].select("drop_id", table.key, *table.foreign_keys)
        for table in FACTS
        if table.foreign_keys
    }
    drops = lines.select("drop_id").distinct()
    return _with_key_violations(
        drops, tables | materialize_all(key_dfs), network, lines
    )


def drop_verdicts(
    lines: DataFrame,
    bad_lines: DataFrame,
    tables: Mapping[str, DataFrame],
    network: Network,
) -> DataFrame:
    """Return one row of error counts per drop, with ``accepted`` true if there are no errors."""
    line_counts = lines.groupBy("drop_id").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines")
    )
    bad_line_counts = bad_lines.groupBy("drop_id").agg(F.count("*").alias("bad_lines"))
    drops = line_counts.join(bad_line_counts, "drop_id", "left").fillna(0, "bad_lines")
    return (
        _with_key_violations(drops, tables, network, lines)
        .withColumn("key_violations", sum(map(F.col, _KEY_CHECKS)))
        .withColumn("accepted", F.col("bad_lines") + F.col("key_violations") == 0)
    )


def _with_key_violations(
    drops: DataFrame,
    tables: Mapping[str, DataFrame],
    network: Network,
    lines: DataFrame,
) -> DataFrame:
    count_exprs = (
        F.count_if(F.col("file_name") == table.file_name).alias(table.name)
        for table in FACTS
    )
    line_counts = lines.agg(*count_exprs).first().asDict()
    violation_counts = (
        key_violations(
            {**tables, **network._asdict()}, FACTS, scope=["drop_id"], sizes=line_counts
        )
        .withColumn("key", F.concat_ws(".", "table_name", "column_name"))
        .groupBy("drop_id")
        .pivot("key", list(_KEY_CHECKS.values()))
        .sum("violations")
        .toDF("drop_id", *_KEY_CHECKS)
    )
    return drops.join(violation_counts, "drop_id", "left").fillna(0, list(_KEY_CHECKS))
