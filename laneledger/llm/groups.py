"""Skew-resistant joins, aggregations, row numbering and connected components."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.llm.corpus import get_shuffle_partitions, stored

# Only the largest groups are salted. Every other group holds less than 0.1% of the rows.
_MAX_SALTED_GROUPS = 1000
_ROWS_PER_SALT = 128

# Maximum Bloom filter size in 64-bit words, enough for about 30 million keys.
_FILTER_WORDS = 1 << 22


def salted_join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups`` on ``key``, salting large groups to spread them across tasks.

    ``groups`` must be materialized, with one row per key and a ``group_size`` column.
    ``salt_col`` is hashed to derive the salt, so it must vary within a group.
    """
    size = F.col("group_size")
    num_salts = F.least(
        F.ceil(size / _ROWS_PER_SALT), F.lit(get_shuffle_partitions(rows))
    )
    large_groups = (
        groups.filter(size > _ROWS_PER_SALT)
        .select(*key, size)
        .orderBy(size.desc(), *key)
    )
    hot_keys = F.broadcast(
        large_groups.limit(_MAX_SALTED_GROUPS).select(*key, num_salts.alias("_ways"))
    )
    salt_buckets = F.coalesce("_ways", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(key), "left").withColumn("_salt", salt).drop("_ways")
        )

    salted_rows = with_salt(rows, F.pmod(F.xxhash64(salt_col), salt_buckets))
    replicated_groups = with_salt(
        groups, F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted_rows.join(replicated_groups, [*key, "_salt"], how).drop("_salt")


def flag_candidate_rows(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add a ``suspect`` flag that is false only if the row's key is definitely not in ``keys``.

    Use it before a join to avoid shuffling texts that cannot match. It broadcasts a Bloom filter
    of bounded size; too many keys raise the false positive rate but never cause false negatives.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS)).alias("_word")
    bit_positions = (
        F.shiftrightunsigned(key_hash, n).cast("int") for n in (46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.withColumn("suspect", is_candidate).drop("_word", "_bits")


def aggregate_groups(
    rows: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Group by ``key`` and compute ``group_size`` along with any additional aggregates."""
    return rows.groupBy(*key).agg(F.count("*").alias("group_size"), *agg_exprs)


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], salt_col: str, *agg_exprs: Column
) -> DataFrame:
    """Add ``group_size`` and aggregates to each row, avoiding the skew of a window function."""
    return salted_join_groups(
        rows, stored(aggregate_groups(rows, key, *agg_exprs)), key, salt_col
    )


def with_group_position(
    rows: DataFrame,
    group_col: str,
    hash_col: str,
    *tiebreakers: str,
    census: DataFrame | None = None
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, ordered by ``hash_col``.

    ``hash_col`` must hold uniform 64-bit values. Its leading bits split each group into buckets,
    which are counted and then numbered in parallel. ``census`` is an optional, cheaper source for
    the counts and must have the same groups and hashes as ``rows``.
    """
    bucket_bits = (8 * get_shuffle_partitions(rows)).bit_length()
    bucket = F.shiftright(hash_col, 64 - bucket_bits).alias("_range")
    bucket_sizes = (
        (rows if census is None else census).groupBy(group_col, bucket).count()
    )
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("_range"))
    offsets = stored(
        bucket_sizes.select(
            group_col, "_range", (running_total - F.col("count")).alias("_base")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(hash_col, *tiebreakers)
    )
    ranked = rows.select("*", bucket).withColumn("position", row_number - 1)
    return (
        ranked.join(offsets, [group_col, "_range"])
        .withColumn("position", F.col("_base") + F.col("position"))
        .drop("_range", "_base")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Every edge ``(node, other)`` must satisfy ``node > other``. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until every component is a star. They use only aggregations
    and salted joins, so no task needs all of a node's neighbours.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbour = F.col("least")

    def aggregate_neighbours(df: DataFrame) -> DataFrame:
        return stored(aggregate_groups(df, ["node"], F.min(other).alias("least")))

    while True:
        edges = stored(edges.distinct())
        undirected = edges.unionByName(
            edges.select(other.alias("node"), node.alias("other"))
        )
        node_stats = aggregate_neighbours(undirected)
        if node_stats.filter(
            (min_neighbour < node) & (F.col("group_size") > 1)
        ).isEmpty():
            return node_stats.select(
                node, F.least(node, min_neighbour).alias("component")
            )
        larger_neighbours = salted_join_groups(
            undirected.filter(other > node), node_stats, ["node"], "other"
        )
        large_star = stored(
            larger_neighbours.select(
                other.alias("node"), F.least(node, min_neighbour).alias("other")
            )
        )
        new_source = F.when(other == min_neighbour, node).otherwise(other)
        edges = salted_join_groups(
            large_star, aggregate_neighbours(large_star), ["node"], "other"
        ).select(new_source.alias("node"), min_neighbour.alias("other"))
