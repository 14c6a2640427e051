"""Tests that sharding produces exact shard sizes and a uniform random shuffle."""

from collections import Counter
from math import comb
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from laneledger.llm import queries, sharding
from tests.comparing import collect_multiset, get_physical_plan, collect_rows
from tests.llm.corpora import read_rows


def test_assigns_each_document_one_slot_in_balanced_shards(spark, corpus):
    rows = read_rows(corpus)
    report_df = queries.shuffled_shards(spark, corpus)

    actual = collect_rows(report_df)

    expected = Counter(
        (doc_id, len(text.encode()) + 1, crc32(text.encode())) for doc_id, text in rows
    )
    assert Counter(row[:3] for row in actual) == expected
    assert {row[3:] for row in actual} == {
        ("rows", n % 8, n // 8, None) for n in range(len(rows))
    }
    assert not any(
        keyword in get_physical_plan(report_df)
        for keyword in ("Python", "Arrow", "RDD")
    )


def test_shard_assignment_preserves_rows_and_ignores_input_partitioning(odd_docs):
    docs_df = odd_docs.withColumn("slot", F.lit("old"))

    baseline_df, repartitioned_df = (
        sharding.assign_shards(docs_df.repartition(n), 3, partitions=4) for n in (1, 5)
    )

    assert collect_multiset(baseline_df) == collect_multiset(repartitioned_df)
    assert collect_multiset(baseline_df.drop("shard", "slot")) == collect_multiset(
        odd_docs
    )
    assert collect_multiset(baseline_df) != collect_multiset(
        sharding.assign_shards(docs_df, 3, seed=1, partitions=4)
    )


def test_written_shards_are_sorted_by_slot_and_uniformly_shuffled(spark, tmp_path):
    sharded_df = sharding.assign_shards(spark.range(8000).toDF("doc_id"), shards=2)

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))

    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    doc_ids, slots = (
        np.concatenate([pq.read_table(file)[name] for file in files])
        for name in ("doc_id", "slot")
    )
    assert slots.tolist() == list(range(4000))
    assert np.histogram2d(doc_ids, slots, 4)[0] == pytest.approx(250, abs=60)


def test_communication_matrix_matches_marginals_and_hypergeometric_distribution():
    source_sizes = [4, 0, 6]
    target_sizes = [5, 5]
    rng = np.random.default_rng(1)

    samples = np.array(
        [
            sharding.sample_communication_matrix(source_sizes, target_sizes, rng)
            for _ in range(4000)
        ]
    )

    assert (samples.sum(axis=2) == source_sizes).all() and (
        samples.sum(axis=1) == target_sizes
    ).all()
    expected_pmf = [comb(5, k) * comb(5, 4 - k) / comb(10, 4) for k in range(5)]
    assert np.bincount(samples[:, 0, 0]) / len(samples) == pytest.approx(
        expected_pmf, abs=0.025
    )


def test_communication_matrix_scales_to_100_billion_rows():
    source_sizes = [10**10] * 10
    target_sizes = [5 * 10**10] * 2

    matrix = sharding.sample_communication_matrix(
        source_sizes, target_sizes, np.random.default_rng(1)
    )

    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        source_sizes,
        target_sizes,
    )
    assert 1e4 < matrix.std() < 1e5
