"""Per-shipment delivery prediction models, trained and scored on lifecycle rows.

Training uses only journeys completed before the cutoff. Scoring uses only features available at
prediction time, so it works on shipments that have not been delivered yet.
"""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY, HOUR, date_of
from laneledger.functions.delivery import is_late
from laneledger.models.learner import Features, TrainedModel, before, log_days

# The lifecycle columns that these models read.
MODEL_COLUMNS = (
    "shipment_id",
    "warehouse_id",
    "lane_id",
    "carrier_id",
    "carrier_name",
    "baseline_transit_days",
    "order_ts",
    "shipped_ts",
    "delivered_ts",
    "promised_delivery_ts",
    "actual_delivery_ts",
)

# Ridge penalty as a pseudo-count of shipments. Shrinks low-volume lanes towards their baseline.
_PRIOR_SHIPMENTS = 1.0


class LateRiskModel(TrainedModel):
    """A logistic regression that predicts the probability of late delivery at order time."""

    @classmethod
    def train(cls, lifecycle: DataFrame, cutoff: date) -> LateRiskModel:
        """Train on shipments delivered before the cutoff."""
        train_df = _select_training_rows(lifecycle, "actual_delivery_ts", cutoff)
        features = cls._features()
        examples = features.class_examples(
            train_df, is_late().cast("double"), weight=F.lit(1)
        )
        return cls(features.fit(examples, _build_logistic_regression))

    def score(self, shipments: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols`` and ``late_probability`` (0.5 if untrained)."""
        if self.pipeline is None:
            return shipments.select(*keep_cols, F.lit(0.5).alias("late_probability"))
        scored = self.pipeline.transform(self._features().of(shipments, "*"))
        return scored.select(
            *keep_cols, vector_to_array("probability")[1].alias("late_probability")
        )

    @staticmethod
    def _features() -> Features:
        rounded_allowance = F.round(durations.allowance() / HOUR) * HOUR
        return _build_route_features(
            "order_ts", log_allowance=log_days(rounded_allowance)
        )


class TransitTimeModel(TrainedModel):
    """A regression that predicts a shipment's transit time when it leaves the warehouse.

    Carrier and lane effects on the baseline are multiplicative, so the target is log-transformed.
    The prediction is then close to the median, which minimises the absolute error.
    """

    @classmethod
    def train(cls, lifecycle: DataFrame, cutoff: date) -> TransitTimeModel:
        """Train on shipments scanned as delivered before the cutoff."""
        train_df = _select_training_rows(lifecycle, "delivered_ts", cutoff)
        features = _build_route_features("shipped_ts")
        target = log_days(durations.transit())
        return cls(
            features.fit(
                features.mean_examples(train_df, target), _build_linear_regression
            )
        )

    def score(self, shipments: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols`` and ``predicted_transit_days`` (the baseline if untrained)."""
        scored = _build_route_features("shipped_ts").of(shipments, "*")
        days = F.exp("log_baseline")
        if self.pipeline is not None:
            scored = self.pipeline.transform(scored)
            days = F.exp("prediction")
        return scored.select(*keep_cols, days.alias("predicted_transit_days"))


class PromiseModel(TrainedModel):
    """A model of the delivery promise, in days from the order, that meets a target on-time rate.

    A regression predicts each shipment's typical lead time. The promise scales that prediction by
    a safety factor taken from the corresponding quantile of the training residuals.
    """

    @classmethod
    def train(
        cls, lifecycle: DataFrame, cutoff: date, on_time_rate: float = 0.9
    ) -> PromiseModel:
        """Train on shipments delivered before the cutoff. Scans the training data twice."""
        train_df = _select_training_rows(lifecycle, "actual_delivery_ts", cutoff)
        features = _build_route_features("order_ts")
        target = log_days(durations.lead_time())
        pipeline = features.fit(
            features.mean_examples(train_df, target), _build_linear_regression
        )
        if pipeline is None:
            return cls(None)
        fitted = pipeline.transform(features.of(train_df, target.alias("label")))
        margin = F.percentile_approx(
            F.col("label") - F.col("prediction"), on_time_rate, 1000
        )
        return cls(pipeline, {"log_margin": fitted.agg(margin).first()[0]})

    def score(self, shipments: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols`` and ``promise_days`` (2 * baseline + 1 day if untrained)."""
        if self.pipeline is None:
            days = 1 + 2 * F.greatest(durations.baseline(), F.lit(0)) / DAY
            return shipments.select(*keep_cols, days.alias("promise_days"))
        scored = self.pipeline.transform(
            _build_route_features("order_ts").of(shipments, "*")
        )
        days = F.exp(F.col("prediction") + self.constants["log_margin"])
        return scored.select(*keep_cols, days.alias("promise_days"))


def _select_training_rows(
    lifecycle: DataFrame, end_column: str, cutoff: date
) -> DataFrame:
    """Return rows completed before the cutoff, nulling unknown carrier ids to limit model size."""
    known_carrier_id = F.when(F.col("carrier_name").isNotNull(), F.col("carrier_id"))
    return lifecycle.filter(before(end_column, cutoff)).withColumn(
        "carrier_id", known_carrier_id
    )


def _build_route_features(start_column: str, **numeric_features: Column) -> Features:
    return Features(
        categories={
            "warehouse": F.col("warehouse_id"),
            "lane": F.col("lane_id"),
            "carrier": F.col("carrier_id"),
            "weekday": F.weekday(date_of(start_column)),
        },
        numbers={"log_baseline": log_days(durations.baseline()), **numeric_features},
    )


def _build_logistic_regression(shipments: float) -> list[Estimator]:
    return [
        LogisticRegression(family="binomial", maxIter=25, **_ridge_params(shipments))
    ]


def _build_linear_regression(shipments: float) -> list[Estimator]:
    return [LinearRegression(**_ridge_params(shipments))]


def _ridge_params(shipments: float) -> dict[str, Any]:
    penalty = _PRIOR_SHIPMENTS / shipments
    return {"weightCol": "weight", "regParam": penalty, "standardization": False}
