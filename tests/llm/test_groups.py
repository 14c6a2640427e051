"""Test that skewed groups are spread across partitions without affecting results."""

from random import Random

from pyspark.sql import functions as F

from laneledger.llm import groups
from laneledger.operators.tables import create_literal_df
from tests.comparing import collect_multiset, collect_by_key

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def skewed(spark):
    return spark.range(9000).select(
        "id", F.greatest(F.col("id") - 7999, F.lit(0)).alias("key")
    )


def test_group_aggregates_spread_hot_key_across_partitions(spark, configure):
    configure(NO_AQE_OR_BROADCAST_CONF)

    result_df = groups.with_group_aggregates(skewed(spark), ["key"], "id")

    assert collect_multiset(result_df, "group_size") == {(8000,): 8000, (1,): 1000}
    assert (
        max(collect_multiset(result_df.select(F.spark_partition_id())).values()) < 2500
    )


def test_hot_key_rows_are_numbered_in_order_across_partitions(spark, configure):
    configure(NO_AQE_OR_BROADCAST_CONF)

    result_df = groups.with_group_position(
        skewed(spark).withColumn("draw", F.xxhash64("id")), "key", "draw"
    )

    positions = collect_by_key(result_df.filter("key = 0"), "draw", "position")
    assert [positions[sort_key] for sort_key in sorted(positions)] == list(range(8000))
    assert (
        max(collect_multiset(result_df.select(F.spark_partition_id())).values()) < 1500
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = Random(1).sample(range(12), 12)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(100, 400)]

    components = groups.connected_components(
        create_literal_df(spark, edges, "node bigint, other bigint")
    )

    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(100, 400), 999], 100)
    assert collect_by_key(components, "node", "component") == expected
