"""Ranking of slow warehouses and lanes by potential penalty savings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import HOUR
from laneledger.functions.delivery import PenaltyTerms, cents_to_dollars
from laneledger.functions.exact import round_decimal
from laneledger.operators import marts
from laneledger.operators.dashboard import warehouse_vs_fleet
from laneledger.sources.scratch import materialize


def fix_priorities(
    lifecycle: DataFrame, terms: PenaltyTerms = PenaltyTerms()
) -> DataFrame:
    """Rank possible fixes by how much each would reduce the penalties due if applied alone.

    A fix brings a warehouse to the network mean or a lane to its baseline, moving all its
    deliveries earlier by ``hours_gained``. Only the list of fixes is ranked in a single task.
    """
    shipments = materialize(lifecycle.select(*marts.INPUT_COLUMNS))
    excess_dwell = round_decimal(F.col("avg_dwell_hours") - F.col("fleet_dwell_hours"))
    warehouses = warehouse_vs_fleet(shipments).select(
        "warehouse_id", excess_dwell.alias("hours_gained")
    )
    lanes = marts.lane_performance(shipments).select(
        F.col("origin_warehouse_id").alias("warehouse_id"),
        "lane_id",
        round_decimal(24 * F.col("transit_drag_days")).alias("hours_gained"),
    )
    breach_before = durations.breach()
    breach_after = breach_before - (F.col("hours_gained") * HOUR).cast("bigint")
    cents_saved = terms.cents_due(breach_before) - terms.cents_due(breach_after)

    def estimate_savings(factor: str, fixes: DataFrame) -> DataFrame:
        return (
            shipments.join(fixes.filter(F.col("hours_gained") > 0), fixes.columns[:-1])
            .groupBy(F.lit(factor).alias("factor"), *fixes.columns)
            .agg(
                F.count("*").alias("shipments"),
                F.count_if(breach_before > 0).alias("late_shipments"),
                F.count_if((breach_before > 0) & (breach_after <= 0)).alias(
                    "rescued_shipments"
                ),
                cents_to_dollars(F.sum(cents_saved)).alias("saving_usd"),
            )
        )

    savings = estimate_savings("lane", lanes).unionByName(
        estimate_savings("warehouse", warehouses), allowMissingColumns=True
    )
    rank_window = Window.orderBy(F.desc("saving_usd"), "warehouse_id", "lane_id")
    return savings.select(F.row_number().over(rank_window).alias("priority"), "*")
