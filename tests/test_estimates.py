"""Tests for sketch estimates and stratified samples against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor

import pytest

from laneledger.functions.clock import year_month
from laneledger.functions.delivery import is_late
from laneledger.operators import billing, carriers, scans
from laneledger.plans.dataset import Dataset
from tests.comparing import collect_multiset, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data(spark, request):
    return Dataset(spark, request.getfixturevalue(request.param))


def test_active_shipment_estimates_are_within_five_percent(data):
    ids_by_day = defaultdict(list)
    for event_ts, shipment_id in collect_rows(data.events, "event_ts", "shipment_id"):
        ids_by_day[event_ts.date()].append(shipment_id)

    actual = collect_rows(scans.estimate_active_shipments(data.events))

    assert sorted(row[:2] for row in actual) == sorted(
        (d, len(ids)) for d, ids in ids_by_day.items()
    )
    for day, _, *estimates in actual:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            ids = {
                id_
                for lag in range(window_days)
                for id_ in ids_by_day.get(day - timedelta(lag), [])
            }
            assert estimate == pytest.approx(len(ids), rel=0.05, abs=1)


def test_transit_percentile_rank_error_is_within_half_a_percent(data):
    groups = defaultdict(list)
    for carrier, month, days in collect_rows(
        data.lifecycle.select(
            "carrier_id", year_month("order_ts"), "transit_days"
        ).dropna()
    ):
        groups[carrier, month].append(days)
        groups[carrier, "ALL"].append(days)

    actual = collect_rows(carriers.transit_percentiles(data.lifecycle))

    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for carrier, period, size, *estimates in actual:
        values = sorted(groups[carrier, period])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = floor((quantile - 0.005) * size)
            max_rank = ceil((quantile + 0.005) * size + 1)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, size) - 1]
            )


def test_audit_sample_has_exact_stratum_sizes_and_weights(data):
    strata = collect_multiset(data.shipments.select("carrier_id", is_late()))

    sample_df = billing.audit_sample(data.shipments, per_stratum=20)

    assert collect_multiset(
        sample_df, "carrier_id", "late", "stratum_rows", "weight"
    ) == Counter(
        {
            (*stratum, size, size / min(size, 20)): min(size, 20)
            for stratum, size in strata.items()
        }
    )
    source_columns = "shipment_id", "carrier_id", "shipping_cost", "late_penalty_cost"
    assert collect_multiset(sample_df, *source_columns) <= collect_multiset(
        data.shipments, *source_columns
    )


def test_audit_sample_depends_on_seed_but_not_partitioning(awkward):
    baseline = collect_multiset(billing.audit_sample(awkward.shipments, 5))

    assert (
        collect_multiset(billing.audit_sample(awkward.shipments.repartition(7), 5))
        == baseline
    )
    assert (
        collect_multiset(billing.audit_sample(awkward.shipments, 5, seed=1)) != baseline
    )
