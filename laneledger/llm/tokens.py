"""Turning texts into token ids with the ``tokenizers`` library.

A ``tokens`` column is binary and holds ids as little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from laneledger.llm.corpus import broadcast_model
from laneledger.llm.words import WordCache, split_words

TOKEN_DTYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.int32())

_SPACING_PROBE = "One,  two's\n\n three\t4 . of the end. "

# Keeps words apart within one call. No word can hold it, since it would be cut at the space.
_WORD_SEPARATOR = "< >"
_WORDS_PER_CALL = 200


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Only the submitting machine needs the file.

    Raises ValueError unless it encodes a text as it encodes the text's words one by one.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    probe = " ".join([_SPACING_PROBE, *added, _SPACING_PROBE])
    whole, *parts = (
        tokenizer.encode(each, add_special_tokens=False).ids
        for each in [probe, *split_words(pa.array([probe]))[0].to_pylist()]
    )
    if whole != [token for part in parts for token in part]:
        raise ValueError(f"{path} has tokens that reach across the start of a word")
    return tokenizer


def encode_texts(texts: pa.Array, cache: WordCache) -> pa.ListArray:
    """The ids of each text, from a cache that gives the ids of each word."""
    words, first_words = split_words(texts)
    known, places = cache.lookup(words)
    by_word = known.take(places)
    return pa.ListArray.from_arrays(by_word.offsets.take(first_words), by_word.values)


def build_document_encoder(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function for tasks, from texts to all their tokens and the offsets between the texts.

    Every text's tokens end with ``end_id``.
    """
    load = broadcast_model(docs, partial(_build_word_encoder, tokenizer.to_str()))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = encode_texts(texts, load())
        offsets = ids.offsets.to_numpy()
        tokens = np.insert(
            ids.values.to_numpy().astype(TOKEN_DTYPE), offsets[1:], end_id
        )
        return tokens, offsets + np.arange(len(offsets))

    return encode


def _build_word_encoder(definition: str) -> WordCache:
    # A task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([_WORD_SEPARATOR])

    def encode(words: pa.Array) -> pa.Array:
        """One call for many words costs half of what a call for each does."""
        lots = (
            words[n : n + _WORDS_PER_CALL]
            for n in range(0, len(words), _WORDS_PER_CALL)
        )
        texts = (_WORD_SEPARATOR.join([*lot.to_numpy(False), ""]) for lot in lots)
        coded = (
            tokenizer.encode_batch_fast([each], add_special_tokens=False)[0]
            for each in texts
        )
        ids = np.concatenate([np.array(each.ids, np.int32) for each in coded])
        fences = np.flatnonzero(ids == tokenizer.token_to_id(_WORD_SEPARATOR))
        offsets = np.append(0, fences - np.arange(len(words))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, fences))

    return WordCache(encode, ID_LIST_TYPE)
