"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree is a prefix trie in which a text's path is eight one-byte MinHash labels, packed into a
64-bit integer. A trie is stored as its sorted leaves, so a node is a run of leaves with a common
prefix. One forest supports any similarity threshold: a search starts from full paths and shortens
the prefixes until it reaches the target recall.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.llm.corpus import Batches, map_batches

DEPTH = 8


def compute_signatures(
    shingles: np.ndarray, starts: np.ndarray, trees: int
) -> pa.Array:
    """Compute one path per tree for each non-empty set of 32-bit shingle hashes.

    ``starts`` holds each set's offset into ``shingles``.
    """
    # RandomState's stream is stable across NumPy versions, which persisted forests rely on.
    multipliers = (
        np.random.RandomState(0).randint(1 << 32, size=(trees, DEPTH), dtype=np.uint32)
        | 1
    )
    paths = np.zeros((len(starts), trees), np.uint64)
    permuted = np.empty_like(shingles)
    for (tree, _), multiplier in np.ndenumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
        paths[:, tree] = paths[:, tree] << np.uint64(8) | (
            min_hashes * multiplier
        ) >> np.uint32(24)
    offsets = np.arange(0, paths.size + 1, trees, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, paths.view(np.int64).ravel())


def build_forest(signatures: DataFrame) -> DataFrame:
    """Sort the ``paths`` of each ``text_id`` into tries.

    Each leaf has a ``tree``, a ``path`` and ``matched``, an upper bound on the prefix length it
    shares with another leaf. Range partitions can end anywhere, so a large node spans many tasks.
    """
    sort_cols = ("tree", "path", "text_id")
    leaves = signatures.select(F.posexplode("paths").alias("tree", "path"), "text_id")
    tries = leaves.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    schema = "tree int, path bigint, text_id bigint, matched tinyint"
    return map_batches(tries, _match_neighbours, schema)


def choose_search_depths(threshold: float, recall: float, trees: int) -> list[int]:
    """Return a prefix length per tree, shortening each in turn until ``recall`` is reached.

    A pair exactly at the threshold then shares a node with probability at least ``recall``, and
    more similar pairs with a higher one. Raises ValueError if there are too few trees to reach it.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    depths = np.full(trees, DEPTH)
    while 1 - np.prod(1 - threshold**depths) < recall:
        if depths.max() == 1:
            raise ValueError(
                f"{trees} trees can't reach a recall of {recall} at {threshold}"
            )
        depths[depths.argmax()] -= 1
    return depths.tolist()


def find_shared_nodes(forest: DataFrame, depths: list[int]) -> DataFrame:
    """Return each leaf's node (``tree``, ``prefix``) at the search depth, if it may be shared."""
    depth = F.lit(depths)[F.col("tree")]
    prefix = F.call_function("shiftrightunsigned", F.col("path"), 8 * (DEPTH - depth))
    return forest.filter(F.col("matched") >= depth).select(
        "tree", prefix.alias("prefix"), "text_id"
    )


def _match_neighbours(batches: Batches) -> Batches:
    place_values = np.uint64(256) ** np.arange(DEPTH, dtype=np.uint64)
    for batch in batches:
        trees = batch["tree"].to_numpy()
        paths = batch["path"].to_numpy().view(np.uint64)
        # Neighbours outside the batch are unknown, so assume a full match at both ends.
        prefix_lengths = np.full(len(batch) + 1, DEPTH, np.int8)
        suffix_lengths = np.searchsorted(
            place_values, paths[1:] ^ paths[:-1], side="right"
        )
        prefix_lengths[1:-1] = np.where(
            trees[1:] == trees[:-1], DEPTH - suffix_lengths, 0
        )
        yield batch.append_column(
            "matched", pa.array(np.maximum(prefix_lengths[1:], prefix_lengths[:-1]))
        )
