"""Check delay effects, allocations and segments against brute force or optimality conditions."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from laneledger.models.allocation import (
    Offer,
    carrier_allocation_plan,
    solve_min_cost_plan,
)
from laneledger.models.effects import delay_effects
from laneledger.models.segments import lane_carrier_segments
from laneledger.plans import predictions
from laneledger.plans.dataset import Dataset
from laneledger.sources.scratch import materialize
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def with_strays(spark, sample_dir):
    """Return the sample lifecycle with over 20,000 synthetic carrier IDs added to the real ones."""
    df = Dataset(spark, sample_dir).lifecycle.withColumn(
        "copy", F.explode(F.lit([*range(5)]))
    )
    synthetic_id = F.pmod(F.hash("shipment_id", "copy"), F.lit(60_000)).cast("string")
    carrier = F.when(F.col("copy") > 0, synthetic_id).otherwise(F.col("carrier_id"))
    return materialize(df.withColumn("carrier_id", carrier).dropna(subset="carrier_id"))


def test_delay_effects_are_optimal_with_high_cardinality_carriers(with_strays):
    effects = {row[:2]: row[3] for row in collect_rows(delay_effects(with_strays))}

    rows = collect_rows(
        with_strays, "warehouse_id", "carrier_id", "lane_id", "sla_breach_days"
    )
    mean = np.mean([row[-1] for row in rows])
    gradients = {key: 10 * coef for key, coef in effects.items()}
    for *ids, days in rows:
        levels = list(zip(("warehouse", "carrier", "lane"), ids))
        for level in levels:
            gradients[level] -= days - mean - sum(map(effects.get, levels))
    assert len(effects) > 20_000
    assert max(map(abs, gradients.values())) < 1e-6


def test_allocation_is_optimal_with_high_cardinality_carriers(with_strays):
    few_lanes_df = with_strays.withColumn("lane_id", F.right("lane_id", F.lit(1)))

    rows = collect_rows(carrier_allocation_plan(few_lanes_df, working_set=8000))

    node_index = {lane: i for i, lane in enumerate({row[0] for row in rows}, 1)}
    volume_deltas = Counter()
    offers = defaultdict(list)
    for lane, carrier, current, cost, planned in rows:
        volume_deltas[lane] += planned - current
        offers[carrier].append((node_index[lane], int(100 * cost), current, planned))
    path_costs = np.full((len(node_index) + 1,) * 2, np.inf)
    for carrier_offers in offers.values():
        carrier_offers.append(
            (
                0,
                0,
                0,
                sum(o[2] for o in carrier_offers) * 12 // 10
                - sum(o[3] for o in carrier_offers),
            )
        )
        for (src, src_cost, _, volume), (dst, dst_cost, *_) in product(
            carrier_offers, carrier_offers
        ):
            assert volume >= 0
            path_costs[src, dst] = min(
                path_costs[src, dst], dst_cost - src_cost if volume else np.inf
            )
    for via in range(len(path_costs)):
        path_costs = np.minimum(path_costs, path_costs[:, [via]] + path_costs[[via], :])
    assert len(offers) > 20_000 and set(volume_deltas.values()) == {0}
    assert path_costs.diagonal().min() >= 0


def test_delay_effects_match_row_level_ridge_regression(awkward):
    columns = "warehouse_id", "carrier_id", "lane_id", "sla_breach_days"
    rows = collect_rows(awkward.lifecycle.select(*columns).dropna())
    effects = collect_rows(delay_effects(awkward.lifecycle))
    factor_index = {"warehouse": 0, "carrier": 1, "lane": 2}
    design = np.array(
        [[row[factor_index[f]] == level for f, level, *_ in effects] for row in rows],
        float,
    )
    days = np.array([row[-1] for row in rows])

    augmented = np.vstack([design, np.sqrt(10) * np.eye(len(effects))])
    expected, *_ = np.linalg.lstsq(
        augmented, np.append(days - days.mean(), np.zeros(len(effects)))
    )

    assert (design.sum(axis=1) == 3).all()
    assert [row[2] for row in effects] == list(design.sum(axis=0))
    assert [row[3] for row in effects] == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_plan_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    current = rng.integers(0, 2, (3, 3)) + np.eye(3, dtype=int)
    prices = rng.integers(-2, 9, (3, 3)) + [0, 2, 4]
    slack = rng.integers(0, 2, 3)
    capacity = current.sum(axis=0) + slack
    lane_splits = [
        [
            split
            for split in product(*(range(5 if n else 1) for n in row))
            if sum(split) == row.sum()
        ]
        for row in current
    ]
    plans = np.array(list(product(*lane_splits)))
    feasible = plans[(plans.sum(axis=1) <= capacity).all(axis=1)]
    offers = [
        Offer(*cell, prices[cell], current[cell]) for cell in zip(*current.nonzero())
    ]

    solution = solve_min_cost_plan(
        offers + [Offer(None, carrier, 0, slack[carrier]) for carrier in range(3)]
    )

    plan = np.zeros_like(current)
    plan[current.nonzero()] = [offer.planned for offer in solution[: len(offers)]]
    assert plan.tolist() in feasible.tolist()
    assert (plan * prices).sum() == (feasible * prices).sum(axis=(1, 2)).min()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_allocation_is_feasible_and_has_no_negative_cost_cycle(spark, request, tables):
    rows = collect_rows(
        predictions.carrier_allocation_plan(spark, request.getfixturevalue(tables))
    )
    volume_deltas = Counter()
    planned_load = Counter()
    current_load = Counter()
    for lane, carrier, current, _, planned in rows:
        volume_deltas[lane] += planned - current
        planned_load[carrier] += planned
        current_load[carrier] += current
    slack = {
        carrier: current_load[carrier] * 12 // 10 - planned_load[carrier]
        for carrier in current_load
    }

    assert set(volume_deltas.values()) == {0}
    assert min(slack.values()) >= 0
    assert min(row[-1] for row in rows) >= 0

    # A plan is optimal if its residual graph, including spare capacity, has no negative-cost cycle.
    node_index = {carrier: i for i, carrier in enumerate([*slack, "spare"])}
    path_costs = np.full((len(node_index), len(node_index)), np.inf)
    path_costs[-1, :] = path_costs[
        [node_index[carrier] for carrier in slack if slack[carrier]], -1
    ] = 0
    for (lane, src, _, src_cost, planned), (other_lane, dst, _, dst_cost, _) in product(
        rows, rows
    ):
        if lane == other_lane and planned:
            edge = node_index[src], node_index[dst]
            path_costs[edge] = min(path_costs[edge], int(100 * (dst_cost - src_cost)))
    for via in node_index.values():
        path_costs = np.minimum(path_costs, path_costs[:, [via]] + path_costs[[via], :])
    assert path_costs.diagonal().min() >= 0


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_dir):
    segments_df = predictions.lane_carrier_segments(spark, sample_dir)
    values = np.array(collect_rows(segments_df.drop("lane_id", "carrier_id")))
    features = values[:, :3]
    labels = values[:, 3].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])

    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)

    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert np.square(points - centroids[labels]).sum() <= 0.5 * np.square(points).sum()


@pytest.mark.parametrize(
    ("carriers", "segments"), [("'CX'", {0}), ("'CX', 'CR'", {0, 1})]
)
def test_each_pair_gets_own_segment_when_fewer_pairs_than_segments(
    example, carriers, segments
):
    segments_df = lane_carrier_segments(
        example.lifecycle.filter(f"carrier_id IN ({carriers})")
    )

    assert {segment for (segment,) in collect_rows(segments_df, "segment")} == segments
