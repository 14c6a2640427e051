"""Infer a shipment's carrier from its delivery promise, price and route."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY, date_of
from laneledger.functions.delivery import DISTANCE_RATE
from laneledger.models.learner import Features, TrainedModel, before, log_days
from laneledger.operators.orders import join_orders
from laneledger.sources.scratch import materialize_with_metric

# Carriers revise their terms, so sample weights decay exponentially with shipment age.
_HALF_LIFE_DAYS = 120
_MIN_WEIGHT = 0.01

MIN_SHARE = 0.001


class CarrierModel(TrainedModel):
    """A naive Bayes carrier classifier for shipments joined with their order and lane."""

    @classmethod
    def train(
        cls, shipments: DataFrame, cutoff: date, min_share: float = MIN_SHARE
    ) -> CarrierModel:
        """Train on all shipments that have a carrier and were ordered before the cutoff.

        The number of unknown carrier ids grows with the data, so carriers with less than
        ``min_share`` of the total weight are pooled into one class. The highest-weight carrier is
        never pooled. The pooled class lowers confidence but is never suggested.
        """
        train_df = shipments.filter(_is_training_row(cutoff))
        features = _features()
        age_days = F.datediff(F.lit(cutoff), date_of("order_ts"))
        weight = F.greatest(F.pow(0.5, age_days / _HALF_LIFE_DAYS), F.lit(_MIN_WEIGHT))
        stages = [
            StringIndexer(
                inputCol="label",
                outputCol="carrier",
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            ),
            NaiveBayes(labelCol="carrier", weightCol="weight", smoothing=0.1),
        ]
        examples = features.class_examples(train_df, F.col("carrier_id"), weight)
        return cls(
            features.fit(_pool_rare_labels(examples, min_share), lambda _: stages)
        )

    def score(self, shipments: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols``, the predicted carrier and its probability (null if untrained)."""
        scored = shipments
        carrier = F.lit(None)
        confidence = F.lit(None)
        if self.pipeline is not None:
            encoder, assembler, indexer, classifier = self.pipeline.stages
            scored = _features().of(shipments, "*")
            for stage in (encoder, assembler, classifier):
                scored = stage.transform(scored)
            carrier_probs = F.slice(
                vector_to_array("probability"), 1, len(indexer.labels)
            )
            confidence = F.array_max(carrier_probs)
            carrier = F.lit(indexer.labels)[
                F.array_position(carrier_probs, confidence).cast("int") - 1
            ]
        return scored.select(
            *keep_cols,
            carrier.cast("string").alias("suggested_carrier_id"),
            confidence.cast("double").alias("confidence"),
        )


def suggest_carriers(
    shipments: DataFrame, orders: DataFrame, lanes: DataFrame, cutoff: date
) -> DataFrame:
    """Suggest a carrier for shipments missing one and, for validation, all after the cutoff."""
    enriched = join_orders(shipments, orders.select("order_id", "order_ts")).join(
        lanes, "lane_id", "left"
    )
    model = CarrierModel.train(enriched, cutoff)
    return model.score(
        enriched.filter(~_is_training_row(cutoff)), "shipment_id", "carrier_id"
    )


def _pool_rare_labels(examples: DataFrame, min_share: float) -> DataFrame:
    """Set the label of rare classes to null. At most ``1 / min_share`` labels remain."""
    examples, total_weight = materialize_with_metric(examples, F.sum("weight"))
    label_weights = examples.groupBy("label").agg(F.sum("weight").alias("weight"))
    top_rows = label_weights.orderBy(F.desc("weight"), "label").take(
        math.ceil(1 / min_share)
    )
    frequent_labels = [
        row.label
        for row in top_rows
        if row is top_rows[0] or row.weight >= min_share * total_weight
    ]
    return examples.withColumn(
        "label", F.when(F.col("label").isin(frequent_labels), F.col("label"))
    )


def _is_training_row(cutoff: date) -> Column:
    return F.col("carrier_id").isNotNull() & before("order_ts", cutoff)


def _features() -> Features:
    base_price = F.col("shipping_cost") - F.col("baseline_transit_days") * DISTANCE_RATE
    log_lead_time_ratio = log_days(durations.lead_time()) - log_days(
        durations.baseline() + DAY
    )
    return Features(
        {
            "promised_days": F.round(durations.allowance() / DAY),
            "base_price": F.floor(base_price),
            "pace": F.floor(log_lead_time_ratio * 5),
            "origin": F.col("origin_warehouse_id"),
            "region": F.col("dest_region"),
        }
    )
