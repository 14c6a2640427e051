"""Test language identification: likelihoods summed over segmentations, and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laneledger.llm import language, queries
from laneledger.operators.tables import create_literal_df
from tests.comparing import collect_multiset, collect_by_key, collect_rows
from tests.llm.corpora import create_documents_df, make_edge_case_rows

PIECES = language.PieceTrie([b"ab", b"ba", b"aba", b"aa", b" a", "é".encode()])


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [n for n, piece in enumerate(PIECES.pieces) if word.startswith(piece)]
    return [
        [n, *rest]
        for n in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES.pieces[n]) :])
    ]


def test_word_likelihood_sums_over_all_segmentations():
    piece_probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES.pieces)), 2).T
    model = language.LanguageModel(
        PIECES, ["xx", "yy"], np.zeros(2), np.log(piece_probs)
    )
    words = ["a", "b", "abaaba", " abab", "aaaaaaa", "éaxbaé"]

    likelihoods = [
        sum(
            piece_probs[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(w.encode())
        )
        for w in words
    ]

    assert model.log_likelihoods(pa.array(words)) == pytest.approx(np.log(likelihoods))


def test_training_pass_computes_expected_piece_counts(spark):
    rows = [(1, "abaa abaa abaa", "xx"), (2, "zzz", None), (3, None, "yy")]
    training_df = create_literal_df(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    counts = np.full(len(PIECES.pieces), 0.01)
    for word in (b"abaa", b" abaa", b" abaa"):
        weights = [
            len(PIECES.pieces) ** -len(segmentation)
            for segmentation in enumerate_segmentations(word)
        ]
        for segmentation, weight in zip(enumerate_segmentations(word), weights):
            np.add.at(counts, segmentation, weight / math.fsum(weights))

    model = language.fit(training_df, PIECES, passes=1)

    assert model.languages == ["xx"]
    assert np.exp(model.log_probabilities[:, 0]) == pytest.approx(
        counts / counts.sum(), rel=1e-4
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    held_out_df = (
        queries.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )

    match_counts = collect_multiset(
        held_out_df.select(F.col("lang") == F.col("lang_pred"))
    )

    assert match_counts[(True,)] >= 0.98 * match_counts.total() > 100


def test_edge_case_rows_get_known_or_undetermined_language(spark, odd_corpus):
    predictions = collect_rows(
        queries.predicted_languages(spark, odd_corpus), "doc_id", "lang_pred", "score"
    )

    assert [doc_id for doc_id, *_ in predictions] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    for (_, text), (_, predicted_lang, score) in zip(
        make_edge_case_rows(), predictions
    ):
        if any(map(str.isalpha, text or "")):
            assert predicted_lang in ("xx", "yy") and 0.5 <= score <= 1
        else:
            assert (predicted_lang, score) == ("und", 0)


def test_ties_resolve_to_first_language(spark):
    model = language.LanguageModel(
        PIECES, ["xx", "yy"], np.zeros(2), np.full((262, 2), -5.0)
    )

    predictions = language.identify_languages(
        create_documents_df(spark, ["ab", ""]), model
    )

    assert collect_by_key(predictions, "doc_id", "lang_pred", "score") == {
        0: ("xx", 0.5),
        1: ("und", 0),
    }


def test_empty_training_set_predicts_undetermined_language(spark, empty_corpus):
    model = language.fit(queries.read_documents(spark, empty_corpus), PIECES)

    assert collect_rows(
        language.identify_languages(create_documents_df(spark, ["ab"]), model)
    ) == [(0, "und", 0)]
    assert queries.predicted_languages(spark, empty_corpus).isEmpty()


def test_text_without_spaces_splits_losslessly_at_character_boundaries():
    texts = [
        "",
        "a" * 1024,
        "a" * 1025,
        f"one x{'中' * 3000} two",
        "",
        "a" + "\U0001f600" * 999,
    ]

    words, offsets = language.split_bounded_words(pa.array(texts))

    words = words.to_pylist()
    assert [
        "".join(words[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ] == texts
    assert all(0 < len(word.encode()) < 1024 + 4 for word in words)


def test_prediction_does_not_truncate_long_words(spark):
    rows = [(1, "ab" * 500_000, "xx"), (2, "é" * 500_000, "yy")]
    training_df = create_literal_df(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    texts = ["ab" * 200_000 + "é" * 50_000, "ab" * 200_000 + "é" * 800_000]

    predictions = language.identify_languages(
        create_documents_df(spark, texts), language.fit(training_df, PIECES)
    )

    assert collect_by_key(predictions, "doc_id", "lang_pred") == {0: "xx", 1: "yy"}
