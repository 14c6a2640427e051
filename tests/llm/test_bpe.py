"""Test the BPE trie encoder and the decoder against the ``tokenizers`` library."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from laneledger.llm import bpe, queries, words
from laneledger.llm.tokens import (
    build_document_encoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from laneledger.operators.tables import create_literal_df
from tests.comparing import collect_multiset, collect_by_key
from tests.llm.corpora import make_edge_case_rows, generate_prose, read_rows

FRAGMENTS = [
    *" \n\u00a0\u2003'a1.,<>\u0301",
    "  ",
    "'s",
    "aa",
    "the",
    "< >",
    "<|endoftext|>",
]


def test_round_trip_report_matches_reference_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text in read_rows(corpus):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        ] += 1

    assert collect_multiset(queries.bpe_round_trip(spark, corpus)) == expected


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_arbitrary_text_and_full_vocabulary_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    vocabulary = bpe.Vocabulary(resolve_tokenizer_path(name))
    encoder = bpe.TrieEncoder(vocabulary)
    encode_documents = build_document_encoder(spark.range(0), tokenizer, end_id=7)

    def assert_matches_reference(texts):
        ids = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert ids.to_pylist() == expected
        flat_ids, _ = encode_documents(pa.array(texts, pa.string()))
        assert flat_ids.tolist() == [
            token_id for token_ids in expected for token_id in (*token_ids, 7)
        ]
        assert vocabulary.decode(ids).to_pylist() == [
            tokenizer.decode(x, False) for x in expected
        ]

    text_strategy = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map(
        "".join
    )
    settings(max_examples=200)(
        given(st.lists(text_strategy))(assert_matches_reference)
    )()
    tokens = (
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    )
    assert_matches_reference([token.removesuffix("</w>") for token in tokens])


def test_byte_level_round_trip_preserves_text(odd_docs):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)

    decoded_df = bpe.decode(bpe.encode(odd_docs, path), path)

    assert collect_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(1, [0, None, -1, 10**6, 1]), (2, None)]
    encoded_df = create_literal_df(spark, rows, "doc_id bigint, ids array<int>")

    decoded_df = bpe.decode(encoded_df, resolve_tokenizer_path(queries.BYTE_TOKENIZER))

    assert collect_by_key(decoded_df, "doc_id", "text") == {1: '!"', 2: ""}


def test_word_cache_returns_correct_values_after_eviction():
    computed_words = []
    cache = words.WordCache(
        lambda misses: computed_words.extend(misses.to_pylist()) or misses,
        pa.string(),
        1000,
    )

    for seed in range(5):
        requested_words = pa.array(generate_prose(seed, 500).split())
        values, indices = cache.lookup(requested_words)
        assert values.take(indices) == requested_words
    assert len(set(computed_words)) < len(computed_words)


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    path = str(tmp_path / "tokenizer.json")
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])).save(path)

    with pytest.raises(ValueError, match="across"):
        load_tokenizer(path)


def test_long_words_with_common_prefix_match_reference_tokenizer():
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    prefix = generate_prose(1, 20_000).replace(" ", "")
    texts = [
        prefix,
        f"{prefix}more",
        f"{prefix[:-9]}other",
        prefix[:70_000],
        "z" * 200_000,
    ]

    ids = bpe.TrieEncoder(bpe.Vocabulary(path)).encode(pa.array(texts))

    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
