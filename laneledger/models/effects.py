"""Estimate the delay effect of each warehouse, carrier and lane, controlling for the other two."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.clock import DAY
from laneledger.functions.columns import sum_columns
from laneledger.operators import totals
from laneledger.operators.marts import filter_has_carrier
from laneledger.operators.tables import create_literal_df
from laneledger.sources.scratch import materialize

_EFFECTS_SCHEMA = "factor string, member string, shipments bigint, effect_days double"


def delay_effects(lifecycle: DataFrame, shrinkage: float = 10.0) -> DataFrame:
    """Model days late as the overall mean plus one effect per warehouse, carrier and lane.

    Fits a ridge regression with L2 penalty ``shrinkage``. The number of unknown carrier ids can
    grow with the data, but each shipment has only one carrier, so carriers are eliminated from the
    normal equations in Spark and recovered by back-substitution. The reduced system has at most one
    unknown per row of the warehouse and lane tables.
    """
    if shrinkage <= 0:
        raise ValueError("effects are only unique for a positive shrinkage")
    shipments = F.col("shipments")
    days_late = F.col("breach").cast("double") / DAY
    keys = ("warehouse_id", "lane_id", "carrier_id")
    grouped = materialize(
        totals.aggregate_by(filter_has_carrier(lifecycle), *keys).select(
            *keys, shipments, "breach"
        )
    )
    mean = grouped.agg(F.sum(days_late) / F.sum(shipments)).first()[0] or 0.0
    members = F.array(_factor_member("warehouse"), _factor_member("lane")).alias(
        "members"
    )
    excess = (days_late - shipments * mean).alias("excess")
    grouped = grouped.select("carrier_id", members, shipments, excess)

    sums = sum_columns(["shipments", "excess"])
    carrier_usage = (
        grouped.withColumn("of", F.explode("members"))
        .groupBy("carrier_id", "of")
        .agg(*sums)
    )
    carrier_totals = (
        grouped.groupBy("carrier_id")
        .agg(*sums)
        .toDF("carrier_id", "load", "own_excess")
    )
    carrier_usage = materialize(carrier_usage.join(carrier_totals, "carrier_id"))
    network_effects = _solve_network_effects(
        grouped.groupBy("members").agg(*sums), carrier_usage, shrinkage
    )

    explained = F.sum(shipments * F.col("effect_days"))
    carrier_effect = (F.col("own_excess") - explained) / (F.col("load") + shrinkage)
    return network_effects.union(
        carrier_usage.join(
            network_effects.select(
                F.struct("factor", "member").alias("of"), "effect_days"
            ),
            "of",
        )
        .groupBy("carrier_id", "load", "own_excess")
        .agg(carrier_effect.alias("effect_days"))
        .select(F.lit("carrier"), "carrier_id", "load", "effect_days")
    )


def _factor_member(factor: str) -> Column:
    return F.struct(
        F.lit(factor).alias("factor"), F.col(f"{factor}_id").alias("member")
    )


def _solve_network_effects(
    routes: DataFrame, carrier_usage: DataFrame, shrinkage: float
) -> DataFrame:
    """Solve for warehouse and lane effects using the Schur complement of the carrier block."""
    share = F.col("shipments") / (F.col("load") + shrinkage)
    other_usage = carrier_usage.select("carrier_id", "of", "shipments").toDF(
        "carrier_id", "other", "count"
    )
    couplings = (
        carrier_usage.join(other_usage, "carrier_id")
        .groupBy("of", "other")
        .agg(F.sum(share * F.col("count")), F.sum(share * F.col("own_excess")))
    )
    route_rows = routes.collect()
    members = sorted({member for route in route_rows for member in route.members})
    member_index = {member: index for index, member in enumerate(members)}

    gram = np.zeros((len(member_index), len(member_index)))
    rhs = np.zeros(len(member_index))
    for route in route_rows:
        indices = [member_index[member] for member in route.members]
        gram[np.ix_(indices, indices)] += route.shipments
        rhs[indices] += route.excess
    counts = gram.diagonal().astype(np.int64)
    for left, right, coupling, rhs_correction in couplings.collect():
        gram[member_index[left], member_index[right]] -= coupling
        if left == right:
            rhs[member_index[left]] -= rhs_correction
    effects = np.linalg.solve(gram + shrinkage * np.eye(len(member_index)), rhs)

    rows = [
        (*member, int(counts[index]), float(effects[index]))
        for member, index in member_index.items()
    ]
    return create_literal_df(routes.sparkSession, rows, _EFFECTS_SCHEMA)
