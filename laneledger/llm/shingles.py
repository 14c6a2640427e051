"""Executor-side steps of the Jaccard join: computing signatures and verifying candidate pairs."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from laneledger.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from laneledger.llm.corpus import Batches
from laneledger.llm.lsh_forest import compute_signatures

_COLUMN_BATCH_SIZE = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingles have a Jaccard index of at least ``threshold``.

    A shingle is ``words`` consecutive words, lowercased and split on ASCII whitespace. A shorter
    text forms a single shingle, so it matches only its duplicates; null, empty and blank texts are
    duplicates of each other. There are no false positives. A pair exactly at the threshold is found
    with probability at least ``recall``, and false negatives become far rarer above it.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    trees: int = 32


def _words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words. A blank text yields one empty word."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))


def _build_shingles(
    codes: np.ndarray, words: pa.ListArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded row of word codes per shingle, and the shingle count per text."""
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(np.maximum(lengths, size))
    padded = np.zeros(offsets[-1], codes.dtype)
    padded[concat_ranges(offsets[:-1], lengths)] = codes
    counts = np.diff(offsets) - size + 1
    return (
        sliding_window_view(padded, size)[concat_ranges(offsets[:-1], counts)],
        counts,
    )


def compute_batch_signatures(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """Return each ``doc`` with its normalized text ``digest``, shingle count and LSH ``paths``."""
    words = _words(batch["text"])
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    shingles, counts = _build_shingles(
        hashes[encoded.indices.to_numpy()], words, config.words
    )
    shingle_hashes = np.zeros(len(shingles), np.uint64)
    for word_hashes in shingles.T:
        shingle_hashes = (shingle_hashes + word_hashes) * _HASH_MULTIPLIER
    hashes32 = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    normalized_texts = pc.binary_join(words, " ").cast(pa.binary()).to_pylist()
    return pa.record_batch(
        {
            "doc": batch["doc"],
            "digest": [hashlib.sha256(text).digest() for text in normalized_texts],
            "shingles": counts,
            "paths": compute_signatures(
                hashes32, sizes_to_offsets(counts)[:-1], config.trees
            ),
        }
    )


class SimilarPairs(NamedTuple):
    """The similar pairs in one tile, stored as indices into ``members``."""

    members: pa.StructArray
    one: np.ndarray
    other: np.ndarray
    jaccard: np.ndarray


def verify_candidates(
    tiles: Batches, config: SimilarityConfig
) -> Iterator[SimilarPairs]:
    """Yield each tile's similar pairs, comparing ``members`` to ``others`` if set, else itself."""
    for batch in tiles:
        for left, right in zip(batch["members"], batch["others"]):
            left_end = len(left)
            members = pa.concat_arrays(
                [block.values for block in (left, right) if block.is_valid]
            )
            right_start = left_end if right.is_valid else 0
            jaccard = _jaccard_matrix(
                members.field("text"), left_end, right_start, config.words
            )
            rows, cols = np.nonzero(
                np.triu(jaccard >= config.threshold, 1 - right_start)
            )
            if len(rows):
                yield SimilarPairs(
                    members, rows, cols + right_start, jaccard[rows, cols]
                )


def _jaccard_matrix(
    texts: pa.Array, left_end: int, right_start: int, size: int
) -> np.ndarray:
    """Compute exact pairwise similarities of ``texts[:left_end]`` and ``texts[right_start:]``."""
    words = _words(texts)
    codes = words.flatten().dictionary_encode().indices.to_numpy() + 1
    shingles, counts = _build_shingles(codes, words, size)
    shingle_bytes = to_binary_array(
        shingles.ravel(), np.arange(0, shingles.size + 1, size)
    )
    shingle_ids = shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    pair_keys = np.sort(shingle_ids * len(texts) + np.arange(len(texts)).repeat(counts))
    shingle_ids, text_idx = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_idx)

    # Only shingles shared by two texts, one on each side, need a column in the incidence matrix.
    n_left = np.bincount(shingle_ids, text_idx < left_end)
    n_right = np.bincount(shingle_ids, text_idx >= right_start)
    shared = (np.bincount(shingle_ids) > 1) & (n_left > 0) & (n_right > 0)
    col_idx = (shared.cumsum() - 1)[shingle_ids[shared[shingle_ids]]]
    text_idx = text_idx[shared[shingle_ids]]
    intersection = np.zeros((left_end, len(texts) - right_start))
    for start in range(0, shared.sum(), _COLUMN_BATCH_SIZE):
        cells = slice(*np.searchsorted(col_idx, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((len(texts), col_idx[cells][-1] + 1 - start), np.float32)
        incidence[text_idx[cells], col_idx[cells] - start] = 1
        intersection += incidence[:left_end] @ incidence[right_start:].T
    return intersection / (
        set_sizes[:left_end, None] + set_sizes[right_start:] - intersection
    )


def summarize(links: SimilarPairs) -> pa.RecordBatch:
    """Return each linked text's connected component (minimum id) and linked row count in a tile."""
    ids, copies = (
        links.members.field(name).to_numpy() for name in ("text_id", "copies")
    )
    src = np.append(links.one, links.other)
    dst = np.append(links.other, links.one)
    component_ids = ids.copy()
    counts = np.zeros_like(copies)
    np.add.at(counts, src, copies[dst])
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    return pa.record_batch(
        {"node": ids, "other": component_ids, "links": counts}
    ).filter(counts > 0)
