"""Trie-based byte-pair encoding (BPE), and decoding.

Dropping the last token from a word's encoding gives the encoding of the remaining prefix. Encoding
is therefore a dynamic program whose only state is the last token of each prefix: of the tokens that
end at a position, exactly one can follow the preceding token without a merge across their boundary.
Each task inserts its distinct words into a trie and computes these states as it traverses it, so a
shared prefix is encoded once. No shuffle is needed.
"""

import json
import math
import re
from collections.abc import Iterable
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.llm.corpus import Batches, broadcast_model, doc_id, map_batches, text
from laneledger.llm.tokens import ID_LIST_TYPE, encode_texts, load_tokenizer
from laneledger.llm.words import WordCache

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_TO_LATIN_1 = dict(enumerate(_NON_PRINTABLE_BYTES, 0x100))


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its text, adding no special tokens.

    Null or empty text gives an empty list. Special tokens already in the text map to their ids.
    Rows are encoded independently and in full, so duplicate rows and null document ids pass
    through. Other columns are ignored.
    """
    get_encoder = broadcast_model(
        docs_df, partial(TrieEncoder, Vocabulary(tokenizer_path))
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "ids", get_encoder().encode(batch["text"])
            )

    return map_batches(
        docs_df.select(doc_id(), text()),
        encode_batches,
        "doc_id bigint, ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and its ``ids`` decoded to ``text``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    driver_vocabulary = Vocabulary(tokenizer_path)
    get_vocabulary = broadcast_model(encoded_df, lambda: driver_vocabulary)
    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(driver_vocabulary.pieces) - 1)
    )
    ids = F.coalesce(valid_ids, F.array()).cast("array<int>").alias("ids")

    def decode_batches(batches: Batches) -> Batches:
        vocabulary = get_vocabulary()
        for batch in batches:
            texts = vocabulary.decode(batch["ids"])
            yield batch.select(["doc_id"]).append_column("text", texts)

    return map_batches(
        encoded_df.select(doc_id(), ids), decode_batches, "doc_id bigint, text string"
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text."""
    get_encoder = broadcast_model(
        docs_df, partial(TrieEncoder, Vocabulary(tokenizer_path))
    )

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = get_encoder().encode(batch["text"])
            decoded = get_encoder().vocabulary.decode(ids)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "decoded": decoded}
            )

    schema = "doc_id bigint, ids array<int>, decoded string"
    return map_batches(docs_df.select(doc_id(), text()), round_trip_batches, schema)


class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer file. Their size is independent of the data.

    A token is represented as a string with one symbol, ``chr(id)``, per base token merged into it.
    """

    def __init__(self, path: str) -> None:
        tokenizer = load_tokenizer(path)
        definition = json.loads(tokenizer.to_str())
        _validate_bpe_definition(definition)
        model = definition["model"]
        token_to_id = model["vocab"]
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }

        alphabet = [*_PRINTABLE_BYTES, *_TO_LATIN_1]
        word_suffix = model["end_of_word_suffix"] or ""
        self._inner = {codepoint: token_to_id[chr(codepoint)] for codepoint in alphabet}
        self._final = {
            codepoint: token_to_id[chr(codepoint) + word_suffix]
            for codepoint in alphabet
        }
        self._ranks: dict[tuple[int, int], int] = {}
        self._merges: dict[int, tuple[int, int, int]] = {}
        id_to_symbols = {
            base_id: chr(base_id)
            for base_id in [*self._inner.values(), *self._final.values()]
        }
        for rank, (first, second) in enumerate(model["merges"]):
            left = token_to_id[first]
            right = token_to_id[second]
            # Skip unreachable merges, which are always preempted by an earlier merge.
            if (
                left in id_to_symbols
                and right in id_to_symbols
                and self.stay_apart(left, right)
            ):
                id_to_symbols[token_to_id[first + second]] = (
                    id_to_symbols[left] + id_to_symbols[right]
                )
                self._merges[token_to_id[first + second]] = (rank, left, right)
                self._ranks[left, right] = rank

        tokens = {
            symbols: (token_id, len(symbols))
            for token_id, symbols in id_to_symbols.items()
        }
        prefixes = {symbols[: n + 1] for symbols in tokens for n in range(len(symbols))}
        # Map each token prefix to the (id, length) of every token it ends with, longest first.
        self.endings = {
            prefix: tuple(
                tokens[prefix[n:]] for n in range(len(prefix)) if prefix[n:] in tokens
            )
            for prefix in prefixes
        }

        token_strings = [
            tokenizer.id_to_token(token_id)
            for token_id in range(tokenizer.get_vocab_size())
        ]
        if definition["decoder"]:
            self._separator = b""
            self.pieces = pa.array([self._bytes_of(token) for token in token_strings])
        else:
            self._separator = b" "
            self.pieces = pa.array([token.encode() for token in token_strings])

    def spell(self, word: str) -> str:
        """Convert a pre-tokenized word to its base token symbols."""
        return word[:-1].translate(self._inner) + word[-1].translate(self._final)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes their merges, latest first, to check whether a merge across the boundary would have
        been applied earlier.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._merges.get(left, (-1, left, left))
            right_rank, right_start, _ = self._merges.get(right, (-1, right, right))
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # On a rank tie, the leftmost merge is applied first.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Invalid UTF-8 bytes become replacement characters."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self.pieces.take(ids.values))
        byte_strings = pc.binary_join(pieces, self._separator).to_pylist()
        return pa.array(
            [data.decode(errors="replace") for data in byte_strings], pa.string()
        )

    def _bytes_of(self, token: str) -> bytes:
        if token in self.special:
            return token.encode()
        return token.translate(_TO_LATIN_1).encode("latin-1")


class TrieEncoder:
    """BPE encoder for a single Python worker that only encodes words missing from its cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._stay_apart = lru_cache(1 << 17)(vocabulary.stay_apart)
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._cache = WordCache(self._encode_words, ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return encode_texts(texts, self._cache)

    def _encode_words(self, raw_words: pa.Array) -> pa.Array:
        split_words = [self._split(raw_word) for raw_word in raw_words.to_pylist()]
        encodings = self._walk(
            {part for parts in split_words for part in parts if isinstance(part, str)}
        )
        encodings.update(
            (token_id, [token_id]) for token_id in self.vocabulary.special.values()
        )
        id_lists = [
            [token_id for part in parts for token_id in encodings[part]]
            for parts in split_words
        ]
        return pa.array(id_lists, ID_LIST_TYPE)

    def _split(self, raw_word: str) -> list[str | int]:
        """Split into special token ids and the normalized, pre-tokenized words between them."""
        vocabulary, parts = self.vocabulary, []
        for segment in self._special.split(raw_word):
            if segment in vocabulary.special:
                parts.append(vocabulary.special[segment])
                continue
            if vocabulary.normalizer is not None:
                segment = vocabulary.normalizer.normalize_str(segment)
            parts += [
                word for word, _ in vocabulary.pre_tokenizer.pre_tokenize_str(segment)
            ]
        return parts

    def _walk(self, words: Iterable[str]) -> dict[str | int, list[int]]:
        """Encode words with a depth-first trie traversal that finds each prefix's last token."""
        root: dict = {}
        for word in words:
            _insert_into_trie(root, self.vocabulary.spell(word), word)

        suffix_tokens = self.vocabulary.endings
        is_valid_pair = self._stay_apart
        encodings = {}
        # The last token and its length for each prefix of the current path.
        states: list[tuple[int, int]] = []
        stack = [(0, "", edge) for edge in root.values()]
        while stack:
            depth, suffix, (label, node) = stack.pop()
            del states[depth:]
            for symbol in label:
                suffix += symbol
                while suffix not in suffix_tokens:
                    suffix = suffix[1:]
                for state in suffix_tokens[suffix]:
                    token_id, length = state
                    if length > depth or is_valid_pair(
                        states[depth - length][0], token_id
                    ):
                        states.append(state)
                        break
                depth += 1
            if "" in node:
                encodings[node.pop("")] = _backtrack_tokens(states)
            stack += [(depth, suffix, edge) for edge in node.values()]
        return encodings


def _insert_into_trie(node: dict, symbols: str, word: str) -> None:
    """Insert a word into a radix trie, which has nodes only where words branch or end.

    A node maps an edge's first symbol to its label and child, and "" to the word that ends there.
    """
    while symbols:
        label, child = node.setdefault(symbols[0], (symbols, {}))
        if not symbols.startswith(label):
            prefix_len = 1
            while label[prefix_len] == symbols[prefix_len : prefix_len + 1]:
                prefix_len += 1
            label, child = label[:prefix_len], {
                label[prefix_len]: (label[prefix_len:], child)
            }
            node[symbols[0]] = label, child
        node, symbols = child, symbols[len(label) :]
    node[""] = word


def _backtrack_tokens(states: list[tuple[int, int]]) -> list[int]:
    token_ids, end = [], len(states)
    while end:
        token_id, length = states[end - 1]
        token_ids.append(token_id)
        end -= length
    return token_ids[::-1]


def _validate_bpe_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"] or {"type": "ByteLevel"}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (model["type"], decoder["type"]) != ("BPE", "ByteLevel")
        or "ByteLevel" not in json.dumps(definition["pre_tokenizer"])
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
