"""Split text into words and cache per-word results to avoid recomputing repeated words."""

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from laneledger.llm.arrays import to_binary_array, flatten_bytes, iter_chunk_slices

# The UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_BATCH_BYTES = 128 << 10


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before a word's leading space and before its trailing period or comma.

    The split is lossless: concatenating the words restores the texts. Returns a flat array of words
    and an offsets array with the index of each text's first word, followed by the total word count.
    """
    data, offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~np.isin(
        data[spaces + 1], np.frombuffer(_WHITESPACE_LEAD_BYTES, np.uint8)
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation] = np.isin(
        data[punctuation - 1], np.frombuffer(ascii_letters.encode(), np.uint8)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """A size-bounded cache that memoizes a per-word function.

    ``compute`` receives small, sorted batches of uncached words and returns one value per word.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        value_type: pa.DataType,
        max_bytes: int = 48 << 20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def lookup(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the cached values and each word's index into them, computing any cache misses."""
        while self._words.nbytes + self._values.nbytes > self._max_bytes:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        indices = (
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy().copy()
        )
        is_miss = indices < 0
        new_words = words.filter(is_miss).dictionary_encode()
        sort_order = pc.sort_indices(new_words.dictionary).to_numpy()
        indices[is_miss] = (
            len(self._words) + np.argsort(sort_order)[new_words.indices.to_numpy()]
        )
        self._learn(new_words.dictionary.take(sort_order))
        return self._values, indices

    def _learn(self, words: pa.Array) -> None:
        chunks = iter_chunk_slices(pc.binary_length(words).to_numpy(), _BATCH_BYTES)
        values = [self._compute(words[chunk]) for chunk in chunks]
        self._words = pa.concat_arrays([self._words, words])
        self._values = pa.concat_arrays([self._values, *values])
