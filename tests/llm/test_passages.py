"""Tests for suffix arrays and passage deduplication against brute-force references."""

import re
from collections import Counter
from hashlib import sha256
from itertools import compress
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from laneledger.llm import passages, queries
from laneledger.llm.arrays import sizes_to_offsets
from laneledger.llm.suffix_array import build_suffix_arrays
from tests.comparing import collect_multiset, collect_by_key
from tests.llm.corpora import (
    Rows,
    create_documents_df,
    id_order,
    generate_prose,
    read_rows,
)

TEXTS = (
    st.binary()
    | st.text("ab", max_size=80).map(str.encode)
    | st.text("abc").map(str.encode)
)


def brute_force_deduplicate(rows: Rows, length: int) -> dict:
    """Return the removed spans and remaining bytes for each distinct row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        data = text.encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(window)
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        results[doc_id, text] = spans, bytes(compress(data, keep_mask))
    return results


@settings(max_examples=300)
@given(st.lists(TEXTS, max_size=6))
def test_suffix_arrays_match_sorted_suffixes_per_text(texts):
    offsets = sizes_to_offsets(np.array([len(text) for text in texts], np.int64))

    actual = build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets)

    assert actual.tolist() == [
        offset + start
        for offset, text in zip(offsets, texts)
        for _, start in sorted((text[n:], n) for n in range(len(text)))
    ]


def test_removed_passages_report_matches_brute_force(spark, corpus):
    rows = read_rows(corpus)
    results = brute_force_deduplicate(rows, 100)
    expected = Counter()
    for doc_id, text in rows:
        size, (spans, kept_bytes) = len(text.encode()), results[doc_id, text]
        expected[
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ] += 1

    assert collect_multiset(queries.removed_passages(spark, corpus)) == expected


def test_finds_all_repeats_with_skewed_anchors_and_chunked_documents(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(passages, "_PIECE_WINDOWS", 64)
    monkeypatch.setattr(passages, "_BUCKET_WINDOWS", 4)
    rng = Random(1)

    def generate_noise(length_limit):
        return "".join(rng.choices("abc", k=rng.randrange(length_limit)))

    shared_phrase = "a made-up phrase that many share"
    texts = [
        generate_noise(40)
        + shared_phrase[: rng.choice([12, 17, 32])]
        + generate_noise(40)
        for _ in range(600)
    ]
    texts += [
        generate_noise(4) * rng.randrange(60) + generate_noise(300) for _ in range(40)
    ]

    actual_df = passages.find_repeated_passages(
        create_documents_df(spark, texts), length=20
    )

    expected = {
        doc_id: result
        for (doc_id, _), result in brute_force_deduplicate(
            list(enumerate(texts)), 20
        ).items()
    }
    assert collect_by_key(actual_df, "doc_id", "spans", "kept") == expected


def test_removal_respects_utf8_boundaries_and_drops_fully_duplicated_rows(spark):
    quote = generate_prose(1, 30)
    texts = [f"aé{quote}èb", f"c©{quote}éd", quote, None, "", "\ufffd"]

    deduped_df = passages.remove_repeated_passages(create_documents_df(spark, texts))

    assert collect_by_key(deduped_df, "doc_id", "text") == {
        0: texts[0],
        1: "cd",
        3: None,
        4: "",
        5: "\ufffd",
    }


def test_preserves_existing_replacement_characters_next_to_removed_spans(spark):
    quote = generate_prose(1, 30)
    texts = [
        f"\U0001f600{quote}\U0001f601",
        f"\ufffda\ufffd\U0001f640{quote}\U0001f602\ufffd",
    ]

    deduped_df = passages.remove_repeated_passages(create_documents_df(spark, texts))

    assert collect_by_key(deduped_df, "doc_id", "text") == {
        0: texts[0],
        1: "\ufffda\ufffd\ufffd",
    }


def test_long_text_with_many_spans_matches_brute_force(spark):
    text = "".join(f"{n * 7919:x} {generate_prose(1, 20)} {n:x}\n" for n in range(5000))

    actual_df = passages.find_repeated_passages(create_documents_df(spark, [text]))

    (expected,) = brute_force_deduplicate([(0, text)], 100).values()
    assert (
        collect_by_key(actual_df, "doc_id", "spans", "kept") == {0: expected}
        and len(expected[0]) > 1000
    )
