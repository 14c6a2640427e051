"""Tests for flat binary token files."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from laneledger.llm import queries, token_files
from laneledger.llm.tokens import resolve_tokenizer_path
from tests.comparing import collect_multiset
from tests.llm.corpora import create_documents_df, id_order, generate_prose, read_rows


def test_token_file_index_matches_reference_tokenizer(spark, configure, corpus):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    offset, expected = 0, Counter()
    for doc_id, text in sorted(
        read_rows(corpus), key=lambda row: (id_order(row[0]), row[1])
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected[doc_id, offset, len(token_ids), crc32(token_ids)] += 1
        offset += len(token_ids)

    assert collect_multiset(queries.token_file_index(spark, corpus)) == expected


@pytest.mark.parametrize(("end_id", "dtype"), [(1, "<u2"), (70_000, "<u4")])
def test_token_files_can_be_memory_mapped(spark, configure, tmp_path, end_id, dtype):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    texts = [generate_prose(n, n) for n in range(30)]
    expected = [
        [*encoding.ids, end_id]
        for encoding in map(Tokenizer.from_file(path).encode, texts)
    ]

    token_files.write_token_files(
        create_documents_df(spark, texts), str(tmp_path), path, end_id
    )

    parts = pq.read_table(tmp_path / "manifest").sort_by("name").to_pylist()
    actual = []
    for part in parts:
        assert (part["first_document"], part["first_token"]) == (
            len(actual),
            sum(map(len, actual)),
        )
        tokens = np.memmap(tmp_path / f"{part['name']}.bin", dtype, "r")
        offsets = np.memmap(tmp_path / f"{part['name']}.idx", "<u8", "r")
        actual += [
            tokens[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
    assert len(parts) > 1 and actual == expected
