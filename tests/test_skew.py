"""Check that skew-handling operators split hot keys and match brute-force results."""

from collections import Counter
from fractions import Fraction
from itertools import groupby, pairwise
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from laneledger.operators.components import connected_components
from laneledger.operators.lanes import find_fastest_relay_routes
from laneledger.operators.orders import join_orders
from laneledger.operators.quantiles import compute_exact_quantiles
from laneledger.operators.tables import create_literal_df
from laneledger.operators.timelines import Timelines
from laneledger.plans import billing, findings
from laneledger.plans.dataset import Dataset
from tests.comparing import collect_multiset, collect_by_key, get_physical_plan
from tests.examples import numbers


@pytest.mark.parametrize("cuts", [0, 12, 10_000])
def test_timelines_match_global_sort_for_any_partitioning(spark, cuts):
    rng = Random(cuts)
    rows = [
        (rng.choice("aaaaaabcde"), rng.randrange(4), n, n % 3 > 0) for n in range(300)
    ]
    df = create_literal_df(spark, rows, "key string, time int, id int, counted boolean")
    expected = {}
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        running_count = 0
        for row, next_row in pairwise([*group, None]):
            running_count += row[3]
            expected[row[2]] = (next_row and next_row[2], running_count)

    timelines = Timelines(df, "key", ["time", "id"], cuts=cuts)
    result_df = timelines.with_running_count(
        timelines.with_next(), "so_far", F.col("counted")
    )

    assert collect_by_key(result_df, "id", "next_id", "so_far") == expected


def test_timelines_split_hot_key_with_identical_timestamps(spark):
    key = F.when(F.col("id") < 10_000, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000).select("id", key, F.lit(0).alias("time"))

    partition_sizes = collect_multiset(
        Timelines(df, "key", ["time", "id"], cuts=90).with_next(), "key", "piece"
    )

    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 3_000


def test_timelines_support_large_cluster_partition_counts(spark):
    df = spark.range(40_000).select("id", (F.col("id") > 0).alias("key"))
    timelines = Timelines(df, "key", ["id"], cuts=35_000)

    joined_df = timelines.on_every_piece(df.select("key").distinct()).join(
        timelines.with_next(), ["key", "piece"]
    )

    assert joined_df.filter("next_id = id + 1").count() == 39_998


@pytest.mark.parametrize(
    ("bucket_width", "task_rows"), [(1, 1000), (7, 1000), (10**6, 1000), (20_000, 10)]
)
def test_exact_quantiles_match_sorting(spark, bucket_width, task_rows):
    rng = Random(bucket_width)
    groups = {
        key: sorted(rng.choice([5, rng.randrange(-50, 50)]) for _ in range(size))
        for key, size in {"one": 1, "two": 2, "ten": 10, None: 41, "hot": 500}.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    quantiles = {
        "low": Fraction(0),
        "q1": Fraction(1, 4),
        "p90": Fraction(9, 10),
        "top": Fraction(1),
    }
    df = create_literal_df(spark, rows, "key string, value bigint")

    result_df = compute_exact_quantiles(
        df, ["key"], "value", quantiles, bucket_width, task_rows
    )

    assert collect_by_key(result_df, "key", *quantiles) == {
        key: tuple(
            values[max(ceil(q * len(values)), 1) - 1] for q in quantiles.values()
        )
        for key, values in groups.items()
    }


def test_connected_components_handle_long_random_chains_and_cycle(spark):
    nodes = Random(0).sample(range(1000), 400)
    chains = [nodes[:300], nodes[300:302], [*nodes[302:], nodes[302]]]
    edges = [edge for chain in chains for edge in pairwise(chain)]

    result_df = connected_components(
        create_literal_df(spark, edges * 2, "node int, other int")
    )

    assert collect_by_key(result_df, "node", "component") == {
        n: min(chain) for chain in chains for n in chain
    }


def test_relay_routes_support_long_paths_and_break_ties_by_fewest_legs(spark):
    one_hour, two_hours, fifty_hours = numbers("1 2 50")
    cycle = [(f"W{n}", f"R{n}", f"R{(n + 1) % 11}", one_hour) for n in range(11)]
    legs = [*cycle, ("W0", "R0", "R2", two_hours), ("W0", "R0", "R9", fifty_hours)]
    key_schema = "warehouse_id string, origin_region string, dest_region string"
    routes = find_fastest_relay_routes(
        create_literal_df(spark, legs, f"{key_schema}, direct_hours decimal(18,2)")
    )

    actual = collect_by_key(routes.filter("warehouse_id = 'W0'"), *routes.columns[1:])

    assert (actual["R2"], actual["R9"], actual["R0"]) == (
        (2, 1, 2),
        (9, 8, 50),
        (11, 10, None),
    )


def test_skew_join_splits_hot_order_id(spark, configure, sample_dir):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    orders = Dataset(spark, sample_dir).orders
    rare_id, hot_id = (row.order_id for row in orders.head(2))
    order_id = F.when(F.col("id") == 0, rare_id).otherwise(hot_id)
    skewed_df = spark.range(0, 20_000, 1, 8).withColumn("order_id", order_id)
    joined_df = join_orders(skewed_df, orders).select("id")

    assert collect_multiset(joined_df) == Counter((n,) for n in range(20_000))
    assert "skew=true" in get_physical_plan(joined_df)


def test_reports_prune_unused_columns(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    plan = get_physical_plan(findings.headline_impact(spark, sample_dir))

    assert not [
        name for name in ("event_id", "product_category", "PICKED") if name in plan
    ]


def test_audit_sample_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 50, Partial" in get_physical_plan(
        billing.audit_sample(spark, sample_dir)
    )
