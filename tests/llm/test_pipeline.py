"""Integration tests for the corpus pipeline."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from laneledger.llm import queries
from laneledger.llm.corpus import stored
from laneledger.llm.tokens import TOKEN_DTYPE, resolve_tokenizer_path
from tests.comparing import collect_multiset, collect_rows
from tests.llm.corpora import replace_words, generate_prose, write_corpus


def test_packed_tokens_reflect_all_pipeline_stages(spark, tmp_path):
    base_text = generate_prose(1, 600)
    quote = generate_prose(2, 60)
    unique_text = generate_prose(3, 100)
    texts = {
        1: base_text,
        2: f"{base_text} ",
        3: replace_words(base_text, 300),
        4: "too short",
        5: f"{quote}.",
        6: f"{unique_text}:{quote}",
    }

    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, list(texts.items())))

    tokens_by_doc = defaultdict(list)
    for doc_id, _, tokens in sorted(
        collect_rows(pieces_df, "doc_id", "start", "tokens")
    ):
        tokens_by_doc[doc_id] += np.frombuffer(tokens, TOKEN_DTYPE).tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    decoded = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded == {2: f"{base_text} ", 5: f"{quote}.", 6: f"{unique_text}:"}


def test_filter_stages_preserve_schema_for_edge_case_rows(spark, odd_corpus, odd_docs):
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs_df, row_counts = odd_docs, []
    for _, stage in filter_stages:
        docs_df = stored(stage(spark, docs_df, odd_corpus))
        assert docs_df.dtypes == odd_docs.dtypes
        row_counts.append(docs_df.count())

    assert row_counts[0] > row_counts[1] > row_counts[2] > row_counts[3] > 0
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    first_pieces_df = pack_stage(spark, docs_df, odd_corpus).filter("start = 0")
    assert collect_multiset(first_pieces_df, "doc_id") == collect_multiset(
        docs_df, "doc_id"
    )


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
