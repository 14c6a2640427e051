"""Validate raw CSV drops and load each one atomically."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from laneledger.operators import landing
from laneledger.operators.faults import find_load_errors
from laneledger.session import run_concurrently
from laneledger.sources.network import Network
from laneledger.sources.schema import FACTS
from laneledger.sources.scratch import materialize, materialize_all
from laneledger.sources.store import Transaction

QUARANTINE_TABLE = "quarantined_lines"
VERDICTS_TABLE = "drop_verdicts"
FAULTS_TABLE = "drop_faults"

# Maps each table to the report column holding its loaded row count.
_LOADED_COUNT_COLUMNS = {
    "orders": "orders_loaded",
    "shipments": "shipments_loaded",
    "stage_events": "events_loaded",
}


def quarantine_bad_lines(tx: Transaction, lines: DataFrame) -> DataFrame:
    """Quarantine and return invalid lines with their rejection reasons.

    Records the valid and invalid counts in the store's notes, and raises if they don't reconcile
    with the number of input data lines.
    """
    reason = F.col("reason")
    observation = Observation()
    validated = landing.validate_lines(lines, landing.parse_drops(lines)).observe(
        observation,
        F.count_if(reason.isNull()).alias("good"),
        F.count(reason).alias("bad"),
    )
    quarantined = tx.replace(QUARANTINE_TABLE, validated.filter(reason.isNotNull()))
    tx.notes[QUARANTINE_TABLE] = counts = observation.get
    if (input_count := landing.drop_header_lines(lines).count()) != sum(
        counts.values()
    ):
        raise RuntimeError(
            f"received {input_count} data lines but accounted for {counts}"
        )
    return quarantined


def report_validation_errors(
    tx: Transaction, lines: DataFrame, network: Network
) -> DataFrame:
    """Store and return all errors in drops that would be rejected, with the source line text."""
    return tx.replace(FAULTS_TABLE, find_load_errors(lines, FACTS, network._asdict()))


class DropValidationResult(NamedTuple):
    """Per-drop verdicts, rows from accepted drops by table, and invalid lines."""

    verdicts: DataFrame
    tables: dict[str, DataFrame]
    bad_lines: DataFrame


def validate_drops(lines: DataFrame, network: Network) -> DropValidationResult:
    """Parse the lines once and accept each drop that has no invalid lines or key violations."""
    bad_line_text = F.when(F.isnotnull("reason"), F.col("line_text"))
    parsed = materialize_all(
        {
            name: df.withColumn("line_text", bad_line_text)
            for name, df in landing.parse_drops(lines).items()
        }
    )
    tables = landing.build_drop_tables(parsed)
    bad_lines = landing.validate_lines(lines, parsed).dropna(subset="reason")
    verdicts = materialize(landing.drop_verdicts(lines, bad_lines, tables, network))
    accepted = verdicts.filter("accepted")
    tables = {
        name: df.join(accepted, "drop_id", "left_semi") for name, df in tables.items()
    }
    return DropValidationResult(verdicts, tables, bad_lines)


def load_drops(tx: Transaction, lines: DataFrame, network: Network) -> DataFrame:
    """Load each accepted drop into ``drop_orders``, ``drop_shipments`` and ``drop_stage_events``.

    A rejected drop loads no rows; its counts go to ``drop_verdicts`` and its invalid lines to
    ``drop_bad_lines``. Reloading a drop replaces all of its previous output, rewriting only the
    batch it was loaded in. Returns a per-drop load report.
    """
    verdicts, tables, bad_lines = validate_drops(lines, network)
    outputs = tables | {"bad_lines": bad_lines}
    drop_ids = verdicts.select("drop_id")
    is_reload = (
        VERDICTS_TABLE in tx
        and not drop_ids.join(tx.read(VERDICTS_TABLE), "drop_id").isEmpty()
    )
    tx.upsert(VERDICTS_TABLE, verdicts, ["drop_id"])

    def write_table(name: str) -> DataFrame:
        if is_reload:
            tx.discard(f"drop_{name}", drop_ids)
        return tx.append(f"drop_{name}", outputs[name])

    written = run_concurrently(tx.spark, write_table, outputs)
    report = verdicts.select(
        "drop_id", "data_lines", "bad_lines", "key_violations", "accepted"
    )
    for name, column in _LOADED_COUNT_COLUMNS.items():
        loaded_counts = written[name].groupBy("drop_id").agg(F.count("*").alias(column))
        report = report.join(loaded_counts, "drop_id", "left")
    return report.fillna(0, list(_LOADED_COUNT_COLUMNS.values()))
