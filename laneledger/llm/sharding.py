"""Uniform random shuffling into exact-size shards using a hypergeometric communication matrix.

Under a uniform permutation, the row counts sent from each partition to each shard follow a
multivariate hypergeometric distribution. Sampling those counts, permuting each partition, sending
contiguous ranges of it to the shards and permuting each shard therefore gives a uniform permutation
(Gustedt, "Efficient Sampling of Random Permutations", 2008). Only row counts reach the driver.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.llm.corpus import get_shuffle_partitions
from laneledger.llm.groups import with_group_position

# With very many shards, the partition count is reduced to keep the matrix within this limit.
_MAX_MATRIX_CELLS = 1 << 20


def assign_shards(
    docs: DataFrame, shards: int = 8, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. Partitions are defined by a hash of ``doc_id`` rather
    than the physical layout, so task retries are deterministic. ``partitions`` defaults to four
    times the session's shuffle partitions; together with the seed and rows, it fixes the result.

    Null, empty and long texts need no special handling. Rows with null or duplicate ids, including
    identical rows, each get a slot. Existing ``shard`` and ``slot`` columns are replaced; all other
    columns pass through.
    """
    if not 1 <= shards <= _MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {_MAX_MATRIX_CELLS}")
    docs = docs.drop("shard", "slot")
    partitions = min(
        partitions or 4 * get_shuffle_partitions(docs), _MAX_MATRIX_CELLS // shards
    )
    source_partition = (
        F.pmod(F.xxhash64("doc_id"), F.lit(partitions)).cast("int").alias("source")
    )

    partition_sizes = dict(
        docs.select(source_partition).groupBy("source").count().collect()
    )
    base_size, remainder = divmod(sum(partition_sizes.values()), shards)
    matrix = sample_communication_matrix(
        [partition_sizes.get(partition, 0) for partition in range(partitions)],
        [base_size + (shard < remainder) for shard in range(shards)],
        np.random.default_rng(seed),
    )
    ends = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    quotas = docs.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(ends).alias("source", "ends")
    )

    def distribute_rows(df: DataFrame) -> DataFrame:
        """Permute each partition and split it across shards according to the matrix."""
        hashed = df.select(
            source_partition,
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
            F.xxhash64(F.struct("*").cast("string")).alias("tie"),
            F.struct("*").alias("row"),
        )
        rank = F.row_number().over(Window.partitionBy("source").orderBy("draw", "tie"))
        ranked = hashed.withColumn("rank", rank).join(F.broadcast(quotas), "source")
        return ranked.select(
            "row",
            F.size(F.filter("ends", lambda end: end < F.col("rank"))).alias("shard"),
            F.xxhash64(F.lit(seed), "source", "rank").alias("draw"),
        )

    sharded = with_group_position(
        distribute_rows(docs),
        "shard",
        "draw",
        census=distribute_rows(docs.select("doc_id")),
    )
    return sharded.select("row.*", "shard", F.col("position").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files by name yields slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    partition_sizes: Sequence[int], shard_sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard, using their sizes as marginals."""
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    capacity = list(shard_sizes)
    for partition, unassigned in enumerate(partition_sizes):
        remaining_capacity = sum(capacity)
        for shard in range(len(capacity)):
            remaining_capacity -= capacity[shard]
            assigned = _sample_hypergeometric(
                capacity[shard], remaining_capacity, unassigned, rng
            )
            matrix[partition, shard] = assigned
            capacity[shard] -= assigned
            unassigned -= assigned
    return matrix


def _sample_hypergeometric(
    ngood: int, nbad: int, nsample: int, rng: np.random.Generator
) -> int:
    """Draw one value by inverse transform sampling. NumPy's sampler is capped at 10**9 items."""
    low = max(0, nsample - nbad)
    high = min(nsample, ngood)
    if low == high:
        return low
    mean = nsample * ngood // (ngood + nbad)
    # The probability mass beyond this distance from the mean is below double precision.
    tail_cutoff = 40 + 10 * math.isqrt(mean)
    low = max(low, mean - tail_cutoff)
    high = min(high, mean + tail_cutoff)
    k = np.arange(low, high, dtype=float)
    log_ratios = np.log(
        (ngood - k) * (nsample - k) / ((k + 1) * (nbad - nsample + k + 1))
    )
    log_pmf = np.append(0, log_ratios.cumsum())
    cdf = np.exp(log_pmf - log_pmf.max()).cumsum()
    return low + int(np.searchsorted(cdf, rng.random() * cdf[-1]))
