"""Test streaming exact deduplication."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from laneledger.llm import exact_dedup, queries, reference_sql
from tests.comparing import assert_matches_sql, collect_multiset, collect_by_key


def test_exact_duplicate_report_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.exact_copies(spark, corpus), reference_sql.EXACT_COPIES, corpus
    )


def test_hash_collisions_do_not_create_false_duplicates(odd_corpus, store):
    def weak_hash(content):
        return (F.length(content) % 2).cast("string").cast("binary")

    result_df = exact_dedup.DedupIndex(
        f"{odd_corpus}/documents.parquet", store, weak_hash
    ).verdicts()

    sql = f"SELECT * EXCLUDE text_sha256 FROM ({reference_sql.EXACT_COPIES})"
    assert_matches_sql(result_df.drop("digest", "locator"), sql, odd_corpus)


def test_restarted_stream_reads_only_new_files_and_restores_state(store, tmp_path):
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    index = exact_dedup.DedupIndex(str(source_dir), store)
    assert index.verdicts().isEmpty()
    first_batch = {"doc_id": range(400), "text": ["ab"] * 399 + ["other"]}
    pq.write_table(pa.table(first_batch), source_dir / "first.parquet")
    index.follow().awaitTermination()
    pq.write_table(
        pa.table({"doc_id": [500, 501], "text": ["a b", "other"]}),
        source_dir / "2.parquet",
    )

    query = index.follow()
    query.awaitTermination()
    results = collect_by_key(
        index.verdicts(), "doc_id", "keep_id", "group_size", "kept"
    )

    (state_operator,) = query.lastProgress.stateOperators
    assert query.lastProgress.numInputRows == 2
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert results[0] == (500, 400, False) and results[500] == (500, 400, True)
    assert results[399] == (399, 2, True) and results[501] == (399, 2, False)


def test_keeps_one_complete_row_per_distinct_text(odd_docs):
    deduplicated_df = exact_dedup.drop_exact_duplicates(odd_docs)

    normalized_text = F.regexp_replace(F.coalesce("text", F.lit("")), r"\s", "")
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_multiset(deduplicated_df) < collect_multiset(odd_docs)
    assert collect_multiset(
        deduplicated_df.select(normalized_text)
    ) == collect_multiset(odd_docs.select(normalized_text).distinct())
