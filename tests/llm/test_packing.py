"""Tests that sequence packing preserves all tokens with little padding."""

from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from laneledger.llm import pack_plan, packing, queries
from laneledger.llm.tokens import TOKEN_DTYPE, resolve_tokenizer_path
from tests.comparing import collect_rows
from tests.llm.corpora import create_documents_df, read_rows

HISTOGRAMS = st.lists(
    st.integers(0, 3) | st.integers(0, 10**6), min_size=1, max_size=24
).map(lambda counts: np.array([0, *counts]))


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, corpus, sample_dir
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    expected = Counter()
    for doc_id, text in read_rows(corpus):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), 1024):
            piece = token_ids[start : start + 1024]
            expected[doc_id, start, len(piece), crc32(piece), len(token_ids)] += 1

    pieces = collect_rows(queries.packed_pieces(spark, corpus))

    assert Counter(piece[:5] for piece in pieces) == expected
    seq_lengths = defaultdict(int)
    for _, _, length, _, _, seq_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert offset == seq_lengths[seq_id] <= 1024 - length
        seq_lengths[seq_id] += length
    assert list(seq_lengths) == list(range(len(seq_lengths)))
    assert corpus != sample_dir or sum(seq_lengths.values()) > 0.99 * 1024 * len(
        seq_lengths
    )


def test_sequences_contain_ordered_pieces_followed_by_padding(spark):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    pieces_df = packing.pack_documents(
        create_documents_df(spark, ["a b c d e", "a", None]), path, end_id=0, window=4
    )

    sequences = collect_rows(
        packing.assemble_sequences(pieces_df, pad_id=9, window=4), "tokens", "pieces"
    )

    a, b, c, d, e = Tokenizer.from_file(path).encode("a b c d e").ids
    token_ids = {0: [a, b, c, d, e, 0], 1: [a, 0], 2: [0]}
    assert len(sequences) == 3
    for tokens, pieces in sequences:
        parts = [
            token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
            for piece in pieces
        ]
        assert (
            np.frombuffer(tokens, TOKEN_DTYPE).tolist()
            == [*np.concatenate(parts), 9, 9, 9][:4]
        )


@given(HISTOGRAMS)
def test_packing_plan_matches_length_histogram(histogram):
    planned_counts = np.zeros_like(histogram)
    for lengths, repeats in pack_plan.plan_packing(histogram):
        assert repeats > 0 and sum(lengths) < len(histogram)
        np.add.at(planned_counts, list(lengths), repeats)

    assert planned_counts.tolist() == histogram.tolist()


@given(HISTOGRAMS)
def test_repeat_counts_are_optimal_over_all_exact_fits(histogram):
    lengths = [*np.flatnonzero(histogram)[::-1], 0]
    triples = combinations_with_replacement(lengths, 3)
    fits = pack_plan.find_exact_fits(histogram)

    repeats = pack_plan.solve_repeat_counts(fits, histogram)

    assert sorted(map(tuple, fits)) == sorted(
        t for t in triples if sum(t) == len(histogram) - 1
    )
    packing_matrix = (fits[:, :, None] == np.arange(1, len(histogram))).sum(axis=1)
    negative_gradient = packing_matrix @ (histogram[1:] - repeats @ packing_matrix)
    assert (repeats >= 0).all() and (negative_gradient < 0.11).all()
    assert negative_gradient[repeats > 0] == pytest.approx(0, abs=1e-4)
