"""Model reports. Predictions are returned alongside actuals for the period after the cutoff.

Trained models are saved for later scoring to the store at ``target`` (default: Spark's warehouse).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from laneledger.functions import durations
from laneledger.functions.clock import DAY
from laneledger.functions.delivery import is_late
from laneledger.models import (
    allocation,
    anomalies,
    carrier_guess,
    effects,
    forecast,
    segments,
)
from laneledger.models.delivery import (
    MODEL_COLUMNS,
    LateRiskModel,
    PromiseModel,
    TransitTimeModel,
)
from laneledger.models.learner import before
from laneledger.plans.dataset import Dataset
from laneledger.sources.scratch import open_persistent_store, materialize

CUTOFF = date(2024, 7, 1)

MODELS = {
    "late_risk_model": LateRiskModel,
    "delivery_eta_model": TransitTimeModel,
    "promise_days_model": PromiseModel,
}


def late_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, target: str | None = None
) -> DataFrame:
    """Predict each shipment's probability of late delivery as of order time."""
    history = _build_model_input(spark, data_dir)
    model = LateRiskModel.train(history, cutoff).publish(
        open_persistent_store(spark, target, "model")
    )
    holdout = history.filter(~before("order_ts", cutoff))
    return model.score(holdout, "shipment_id", is_late().alias("late"))


def delivery_eta_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, target: str | None = None
) -> DataFrame:
    """Predict each shipment's transit time as of warehouse departure."""
    history = _build_model_input(spark, data_dir)
    model = TransitTimeModel.train(history, cutoff).publish(
        open_persistent_store(spark, target, "model")
    )
    holdout = history.filter(~before("shipped_ts", cutoff))
    return model.score(
        holdout, "shipment_id", (durations.transit() / DAY).alias("transit_days")
    )


def promise_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, target: str | None = None
) -> DataFrame:
    """Recommend a promised lead time for each shipment, targeting a 90% on-time rate."""
    history = _build_model_input(spark, data_dir)
    model = PromiseModel.train(history, cutoff).publish(
        open_persistent_store(spark, target, "model")
    )
    holdout = history.filter(~before("order_ts", cutoff))
    return model.score(
        holdout, "shipment_id", (durations.lead_time() / DAY).alias("lead_days")
    )


def impute_missing_carrier(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the most likely carrier for each shipment with a missing carrier."""
    data = Dataset(spark, data_dir)
    return carrier_guess.suggest_carriers(
        data.shipments, data.orders, data.read("lanes"), cutoff
    )


def delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days of delay attributable to each warehouse, carrier and lane."""
    return effects.delay_effects(Dataset(spark, data_dir).lifecycle)


def carrier_allocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each lane's volume to its carriers at minimum cost, subject to their capacity."""
    return allocation.carrier_allocation_plan(Dataset(spark, data_dir).lifecycle)


def lane_carrier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lane-carrier pairs into four segments by speed, reliability and cost."""
    return segments.lane_carrier_segments(Dataset(spark, data_dir).lifecycle)


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each warehouse's daily order volume for the next four weeks."""
    return forecast.order_volume_forecast(Dataset(spark, data_dir).orders)


def journey_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shipment's scans, durations and charges for anomalies within its peer group."""
    data = Dataset(spark, data_dir)
    return anomalies.journey_anomaly_scores(
        data.shipments, data.orders, data.events, data.network
    )


def _build_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the model columns so the lifecycle joins run once for training and scoring."""
    return materialize(Dataset(spark, data_dir).lifecycle.select(*MODEL_COLUMNS))
