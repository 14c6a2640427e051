"""Tests for holdout accuracy, data leakage and missing predictions."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from laneledger.functions import durations
from laneledger.functions.clock import DAY
from laneledger.functions.delivery import is_late
from laneledger.models.anomalies import journey_anomaly_scores
from laneledger.models.carrier_guess import suggest_carriers
from laneledger.models.delivery import LateRiskModel, PromiseModel, TransitTimeModel
from laneledger.models.forecast import order_volume_forecast
from laneledger.models.learner import before
from laneledger.operators.tables import create_literal_df
from laneledger.plans import predictions
from laneledger.plans.dataset import Dataset
from laneledger.sources.scratch import materialize
from tests.comparing import collect_by_key, collect_rows
from tests.examples import make_timestamp

EDGE_CASE_CUTOFF = date(2024, 3, 20)


@pytest.fixture(scope="module")
def lifecycle(spark, sample_dir):
    return materialize(Dataset(spark, sample_dir).lifecycle)


@pytest.fixture(scope="module")
def training(lifecycle):
    return lifecycle.filter(before("actual_delivery_ts", predictions.CUTOFF))


def collect_arrays(df, *columns):
    return np.array(collect_rows(df, *columns), dtype=float).T


def test_late_risk_model_beats_base_rate(spark, sample_dir, training):
    late, risk = collect_arrays(
        predictions.late_risk_model(spark, sample_dir), "late", "late_probability"
    )

    def log_loss(probability):
        return -np.mean(np.log(np.where(late, probability, 1 - probability)))

    assert log_loss(risk) <= 0.8 * log_loss(collect_arrays(training, is_late()).mean())


def test_transit_time_model_beats_lane_baseline(spark, sample_dir, lifecycle):
    scored_df = predictions.delivery_eta_model(spark, sample_dir).join(
        lifecycle.select("shipment_id", "baseline_transit_days"), "shipment_id"
    )
    actual, predicted, baseline = collect_arrays(scored_df.drop("shipment_id"))

    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - baseline).mean()


def test_promise_model_is_calibrated_and_beats_constant_baseline(
    spark, sample_dir, training
):
    lead_days, promise_days = collect_arrays(
        predictions.promise_days_model(spark, sample_dir).drop("shipment_id")
    )
    baseline = np.quantile(collect_arrays(training, durations.lead_time() / DAY), 0.9)

    def pinball_loss(days):
        return np.maximum(0.9 * (lead_days - days), 0.1 * (days - lead_days)).mean()

    assert 0.82 <= np.mean(lead_days <= promise_days) <= 0.96
    assert pinball_loss(promise_days) <= 0.85 * pinball_loss(baseline)


@pytest.mark.parametrize("model", [LateRiskModel, TransitTimeModel, PromiseModel])
def test_saved_model_has_no_data_leakage(spark, awkward, tmp_path, model):
    history = materialize(awkward.lifecycle)
    outcome_column = (
        "delivered_ts" if model is TransitTimeModel else "actual_delivery_ts"
    )
    model.train(
        history.filter(before(outcome_column, EDGE_CASE_CUTOFF)), EDGE_CASE_CUTOFF
    ).save(spark, str(tmp_path))
    unlabelled_df = history.drop(
        "delivered_ts", "actual_delivery_ts", "transit_days", "on_time_flag"
    )

    saved_scores_df = model.load(spark, str(tmp_path)).score(
        unlabelled_df, "shipment_id"
    )
    retrained_scores_df = model.train(history, EDGE_CASE_CUTOFF).score(
        history, "shipment_id"
    )

    scores = dict(collect_rows(saved_scores_df))
    assert scores == pytest.approx(dict(collect_rows(retrained_scores_df)), rel=1e-4)
    assert min(scores.values()) > 0


@pytest.mark.parametrize(
    "cutoff", [date(2020, 1, 1), date(2024, 1, 4)], ids=["none", "one"]
)
@pytest.mark.parametrize(
    "report",
    [
        predictions.late_risk_model,
        predictions.delivery_eta_model,
        predictions.promise_days_model,
    ],
)
def test_models_predict_with_minimal_training_data(spark, example_dir, report, cutoff):
    scores = [row[-1] for row in collect_rows(report(spark, example_dir, cutoff))]

    assert len(scores) >= 5
    assert all(0 <= score < 10 for score in scores)


def test_imputation_recovers_most_held_out_carriers(spark, sample_dir):
    rows = collect_rows(predictions.impute_missing_carrier(spark, sample_dir))

    assert (
        np.mean([actual == predicted for _, actual, predicted, _ in rows if actual])
        >= 0.7
    )
    assert all(predicted and 0 <= confidence <= 1 for *_, predicted, confidence in rows)
    missing_carrier_df = Dataset(spark, sample_dir).shipments.filter(
        F.isnull("carrier_id")
    )
    assert sum(actual is None for _, actual, *_ in rows) == missing_carrier_df.count()


@pytest.mark.parametrize(
    ("cutoff", "guess"), [(date(2020, 1, 1), None), (date(2024, 1, 2), "CX")]
)
def test_only_carriers_seen_in_training_are_suggested(
    spark, example_dir, cutoff, guess
):
    imputed_df = predictions.impute_missing_carrier(spark, example_dir, cutoff)

    assert set(collect_rows(imputed_df, "suggested_carrier_id", "confidence")) == {
        (guess, guess and 1.0)
    }


@pytest.mark.parametrize("stray_every", [3, 1])
def test_rare_carrier_ids_do_not_get_separate_classes(spark, sample_dir, stray_every):
    dataset = Dataset(spark, sample_dir)
    # Give about one in every `stray_every` shipments a unique synthetic carrier ID.
    is_synthetic = F.crc32("shipment_id") % stray_every == 0
    carrier = F.when(is_synthetic, F.col("shipment_id")).otherwise(F.col("carrier_id"))
    shipments = dataset.shipments.withColumn("carrier_id", carrier)

    rows = collect_rows(
        suggest_carriers(
            shipments, dataset.orders, dataset.read("lanes"), predictions.CUTOFF
        )
    )

    assert all(predicted and 0 <= confidence <= 1 for *_, predicted, confidence in rows)
    predicted_rare_ids = {
        predicted for *_, predicted, _ in rows if predicted.startswith("SHP")
    }
    if stray_every == 1:
        assert len(predicted_rare_ids) == 1
    else:
        matches = [
            actual == predicted
            for key, actual, predicted, _ in rows
            if actual not in (None, key)
        ]
        assert not predicted_rare_ids and np.mean(matches) >= 0.7


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    order_rows = collect_rows(
        Dataset(spark, sample_dir).orders, "warehouse_id", "order_ts"
    )
    daily_counts = Counter((warehouse, ts.date()) for warehouse, ts in order_rows)
    holdout_start = max(day for _, day in daily_counts) - timedelta(27)

    rows = collect_rows(predictions.order_volume_forecast(spark, sample_dir))

    assert sorted(row[:2] for row in rows) == sorted(
        {
            (warehouse, holdout_start + timedelta(step))
            for warehouse, _ in daily_counts
            for step in range(56)
        }
    )
    errors = []
    for warehouse, day, actual, forecast in rows:
        step = (day - holdout_start).days
        assert actual == (daily_counts[warehouse, day] if step < 28 else None)
        assert forecast >= 0
        if step < 28:
            naive_forecast = daily_counts[
                warehouse, holdout_start + timedelta(step % 7 - 7)
            ]
            errors.append((actual - forecast, actual - naive_forecast))
    model_rmse, naive_rmse = np.sqrt(np.square(errors).mean(axis=0))
    assert model_rmse <= 0.9 * naive_rmse


@pytest.mark.parametrize("days", [84, 500])
def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark, days):
    def get_daily_volume(day):
        return 0 if day.weekday() == 6 else 20

    timestamps = [make_timestamp("2023-01-02", 24 * offset) for offset in range(days)]
    order_rows = [("old", ts) for ts in timestamps for _ in range(get_daily_volume(ts))]
    order_rows += [("new", timestamps[-1])] * 500
    orders = create_literal_df(
        spark, order_rows, "warehouse_id string, order_ts timestamp_ntz"
    )

    holdout_rows = collect_rows(order_volume_forecast(orders).dropna())

    assert len(holdout_rows) == 56
    for warehouse, day, _, forecast in holdout_rows:
        assert forecast == pytest.approx(
            get_daily_volume(day) if warehouse == "old" else 0, abs=0.2
        )


def test_injected_anomalies_score_high_with_correct_main_signal(
    spark, sample_dir, lifecycle
):
    dataset = Dataset(spark, sample_dir)
    normal_df = lifecycle.filter("sla_breach_days < -1 AND carrier_id IS NOT NULL")
    (overcharged_id,), (penalized_id,) = sorted(collect_rows(normal_df, "shipment_id"))[
        :2
    ]
    outlier_cost = F.lit(Decimal(900))
    shipments = dataset.shipments.withColumns(
        {
            column: F.when(F.col("shipment_id") == target_id, outlier_cost).otherwise(
                F.col(column)
            )
            for column, target_id in {
                "shipping_cost": overcharged_id,
                "late_penalty_cost": penalized_id,
            }.items()
        }
    )

    scored_df = journey_anomaly_scores(
        shipments, dataset.orders, dataset.events, dataset.network
    )

    results = collect_by_key(scored_df, "shipment_id", "anomaly_score", "main_signal")
    threshold = np.quantile([score for score, _ in results.values()], 0.95)
    assert len(results) == shipments.count()
    assert (results[overcharged_id][1], results[penalized_id][1]) == (
        "charge",
        "penalty",
    )
    assert min(results[overcharged_id][0], results[penalized_id][0]) > threshold


def test_shipments_with_unknown_ids_or_no_scans_are_scored(spark, awkward, awkward_dir):
    scores = collect_by_key(
        predictions.journey_anomaly_scores(spark, awkward_dir),
        "shipment_id",
        "anomaly_score",
    )

    assert len(scores) == awkward.shipments.count()
    assert all(0 <= score < np.inf for score in scores.values())


@pytest.mark.parametrize(
    "report",
    [
        predictions.carrier_allocation_plan,
        predictions.delay_effects,
        predictions.impute_missing_carrier,
        predictions.journey_anomaly_scores,
        predictions.lane_carrier_segments,
        predictions.late_risk_model,
        predictions.order_volume_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, report):
    assert not collect_rows(report(spark, empty_dir))
