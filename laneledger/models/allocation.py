"""Allocate each lane's volume among the carriers that serve it at minimum cost."""

from collections import defaultdict
from collections.abc import Sequence
from decimal import Decimal
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.exact import ratio
from laneledger.operators import totals
from laneledger.operators.marts import filter_has_carrier
from laneledger.operators.tables import create_literal_df
from laneledger.sources.scratch import materialize

_KEY = ["lane_id", "carrier_id"]

# Up to this rank, Spark applies the window group limit to each input partition before the shuffle.
_MAX_CANDIDATE_RANK = 1000


class Offer(NamedTuple):
    """A carrier's price and volume on a lane. Spare capacity has a null lane and zero cost."""

    lane_id: str | None
    carrier_id: str
    cents: int
    planned: int


def carrier_allocation_plan(
    lifecycle: DataFrame, headroom: Decimal = Decimal("1.2"), working_set: int = 50_000
) -> DataFrame:
    """Reassign shipments to minimise total cost, including penalties.

    Each lane keeps its volume, and no carrier gets more than ``headroom`` times its current total.
    The number of unknown carrier ids can grow with the data, so the plan stays in Spark and is
    improved iteratively. Each iteration solves exactly for the top ``working_set`` candidate
    carriers, or one per lane pair if that is more. The candidates include the best carrier for
    every lane-to-lane capacity transfer, so an iteration with no savings proves the plan is
    globally optimal.
    """
    if headroom < 1:
        raise ValueError(
            "with a headroom below 1 the carriers can't take the current volume"
        )
    unit_cost = ratio(totals.total_cost(), "shipments").alias("unit_cost")
    current = F.col("shipments").alias("current_shipments")
    services = totals.aggregate_by(filter_has_carrier(lifecycle), *_KEY).select(
        *_KEY, current, unit_cost
    )
    services = materialize(services)
    lane_count, carrier_count = services.agg(*map(F.count_distinct, _KEY)).first()
    working_set = max(working_set, (lane_count + 1) ** 2)

    plan = _build_current_offers(services, headroom)
    while True:
        offers = _select_candidate_offers(plan, working_set)
        improved = solve_min_cost_plan(offers)
        if _total_cost(improved) == _total_cost(offers):
            break
        updates = create_literal_df(
            plan.sparkSession, improved, plan.schema.toNullable().toDDL()
        )
        plan = materialize(
            plan.join(updates, "carrier_id", "left_anti").unionByName(updates)
        )
        plan = plan.select(*Offer._fields)
        if carrier_count <= len({offer.carrier_id for offer in offers}):
            break
    return services.join(
        plan.select(*_KEY, F.col("planned").alias("planned_shipments")), _KEY
    )


def solve_min_cost_plan(offers: Sequence[Offer]) -> list[Offer]:
    """Return the offers with minimum-cost volumes, preserving all lane and carrier totals.

    Solves a min-cost flow problem by successive shortest paths. Each carrier must have an offer
    with a null lane. All capacity starts there and flows to the lanes along the cheapest
    augmenting paths.
    """
    graph = _CapacityTransfers(offers)
    demand = defaultdict(int)
    for offer, lane in zip(offers, graph.lanes):
        if offer.lane_id is not None:
            demand[lane] += offer.planned
    while demand := {lane: volume for lane, volume in demand.items() if volume}:
        for lane, path in graph.cheapest_chains(list(demand)).items():
            if volume := min(
                demand[lane], *(graph.volumes[source] for source, _ in path)
            ):
                demand[lane] -= volume
                for source, target in path:
                    graph.add(source, -volume)
                    graph.add(target, volume)
    return [
        offer._replace(planned=volume) for offer, volume in zip(offers, graph.volumes)
    ]


class _CapacityTransfers:
    """A residual graph of the cheapest same-carrier capacity transfer for each pair of lanes."""

    def __init__(self, offers: Sequence[Offer]) -> None:
        lane_indices = {None: 0}
        self.lanes = [
            lane_indices.setdefault(offer.lane_id, len(lane_indices))
            for offer in offers
        ]
        self.volumes = [0] * len(offers)
        self._offers = offers
        self._by_carrier = defaultdict(list)
        self._queues = defaultdict(list)
        self._prices = np.full((len(lane_indices), len(lane_indices)), np.inf)
        for index, offer in enumerate(offers):
            self._by_carrier[offer.carrier_id].append(index)
        for indices in self._by_carrier.values():
            self.add(
                min(indices, key=self.lanes.__getitem__),
                sum(offers[i].planned for i in indices),
            )

    def add(self, source: int, delta: int) -> None:
        """Add ``delta`` to an offer's volume. Only offers with volume can be transfer sources."""
        was_empty = not self.volumes[source]
        self.volumes[source] += delta
        if self.volumes[source] and not was_empty:
            return
        for target in self._by_carrier[self._offers[source].carrier_id]:
            edge = self.lanes[source], self.lanes[target]
            queue = self._queues[edge]
            if was_empty:
                marginal_cost = self._offers[target].cents - self._offers[source].cents
                heappush(queue, (marginal_cost, source, target))
            while queue and not self.volumes[queue[0][1]]:
                heappop(queue)
            self._prices[edge] = queue[0][0] if queue else np.inf

    def cheapest_chains(self, lanes: list[int]) -> dict[int, list[tuple[int, int]]]:
        """Return each lane's shortest path from spare capacity as (source, target) offer pairs."""
        distance = self._prices[0].copy()
        previous = np.zeros(len(self._prices), int)
        while (
            is_shorter := (tentative := distance[:, None] + self._prices).min(axis=0)
            < distance
        ).any():
            previous[is_shorter] = tentative[:, is_shorter].argmin(axis=0)
            distance[is_shorter] = tentative[:, is_shorter].min(axis=0)
        paths = {lane: [] for lane in lanes}
        for lane, path in paths.items():
            while lane:
                path.append(self._queues[previous[lane], lane][0][1:])
                lane = previous[lane]
        return paths


def _total_cost(offers: Sequence[Offer]) -> int:
    return sum(offer.cents * offer.planned for offer in offers)


def _build_current_offers(services: DataFrame, headroom: Decimal) -> DataFrame:
    spare_capacity = F.floor(
        F.sum("current_shipments") * (Decimal(str(headroom)) - 1)
    ).cast("bigint")
    spare_offers = (
        services.groupBy("carrier_id")
        .agg(F.lit(0), spare_capacity)
        .select(F.lit(None), "*")
    )
    lane_offers = services.select(
        *_KEY, (F.col("unit_cost") * 100).cast("bigint"), "current_shipments"
    )
    return lane_offers.union(spare_offers).toDF(*Offer._fields)


def _select_candidate_offers(plan: DataFrame, max_carriers: int) -> list[Offer]:
    """Collect all offers of the carriers that rank best by transfer cost for any lane pair."""
    sources = plan.filter(F.col("planned") > 0).toDF(
        "from_lane", "carrier_id", "saved", "volume"
    )
    marginal_cost = F.col("cents") - F.col("saved")
    cost_window = Window.partitionBy("from_lane", "lane_id").orderBy(
        marginal_cost, "carrier_id"
    )
    candidates = (
        sources.join(plan, "carrier_id")
        .filter(~F.col("from_lane").eqNullSafe(F.col("lane_id")))
        .withColumn("rank", F.row_number().over(cost_window))
        .filter(F.col("rank") <= _MAX_CANDIDATE_RANK)
        .groupBy("carrier_id")
        .agg(F.min("rank").alias("rank"))
        .orderBy("rank", "carrier_id")
        .limit(max_carriers)
    )
    rows = (
        plan.join(candidates, "carrier_id", "left_semi")
        .select(*Offer._fields)
        .collect()
    )
    return sorted(
        map(Offer._make, rows),
        key=lambda offer: (offer.carrier_id, offer.lane_id or ""),
    )
