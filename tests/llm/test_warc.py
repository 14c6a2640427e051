"""Tests for writing and reading WARC archives."""

import struct
from collections import Counter
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PythonException

from laneledger.llm import groups, queries, reference_sql, warc
from laneledger.operators.tables import create_literal_df
from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpora import make_edge_case_rows, write_corpus

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_archived_pages_report_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.archived_pages(spark, corpus), reference_sql.ARCHIVED_PAGES, corpus
    )


def test_payloads_round_trip_and_urls_cannot_inject_headers(
    spark, odd_corpus, tmp_path
):
    warc.write_archives(
        spark.read.parquet(f"{odd_corpus}/pages.parquet"), str(tmp_path / "a b")
    )

    records_df = warc.read_archives(spark, str(tmp_path / "a b"))
    records = collect_rows(records_df, "page_id", "payload_digest", "payload", "url")

    payloads = {
        digest: payload for _, digest, payload, _ in records if payload is not None
    }
    restored = Counter(
        (page_id, payloads[digest].decode()) for page_id, digest, *_ in records
    )
    assert restored == Counter(
        (page_id, html or "") for page_id, html in make_edge_case_rows()
    )
    expected_urls = {
        "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9",
        "about:blank",
        "",
    }
    assert {url for *_, url in records} == expected_urls


def test_records_decompress_independently_with_embedded_dictionary(
    spark, sample_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    warc.write_archives(
        pages_df, str(tmp_path), captured=datetime(2024, 5, 1, tzinfo=timezone.utc)
    )
    (archive,) = tmp_path.glob("*.warc.zst")
    content = archive.read_bytes()

    magic, dict_size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    offsets = collect_rows(warc.read_archives(spark, str(tmp_path)), "offset")
    records = [
        zstandard.ZstdDecompressor(dictionary).decompress(content[n:])
        for (n,) in offsets
    ]

    assert magic == 0x184D2A5D and dictionary.dict_id() != 0
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert b"WARC-Date: 2024-05-01T00:00:00Z\r\n" in records[-1]
    assert len(content) < 0.9 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_ignores_orphan_files_and_raises_on_truncation_or_overwrite(spark, tmp_path):
    pages_df = create_literal_df(
        spark, [(1, "http://example.com/", None)], PAGES_SCHEMA
    )
    warc.write_archives(pages_df, str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.zst")
    # Simulate an orphan file from a lost task, then a truncated archive.
    (tmp_path / "part-00000000-lost.warc.zst").write_bytes(archive.read_bytes())
    assert warc.read_archives(spark, str(tmp_path)).count() == 1
    archive.write_bytes(archive.read_bytes()[:-5])

    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_archives(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_skewed_payloads_produce_revisit_records_regardless_of_filter_saturation(
    spark, configure, monkeypatch, tmp_path, filter_words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(groups, "_FILTER_WORDS", filter_words)
    duplicate_pairs = [f"{n // 2:01000}" for n in range(200)]
    unique_payloads = [f"{n:01001}" for n in range(100)]
    payloads = (
        ["x" * 1000] * 400 + ["x" * 999] * 400 + duplicate_pairs + unique_payloads
    )
    corpus_dir = write_corpus(tmp_path, list(enumerate(payloads)))

    assert_matches_sql(
        queries.archived_pages(spark, corpus_dir),
        reference_sql.ARCHIVED_PAGES,
        corpus_dir,
    )
