"""Language identification using unigram models over a shared, fixed vocabulary of byte pieces.

Each language has its own probability for every piece. A text's likelihood is the sum over all its
segmentations, computed with the forward algorithm, and the probabilities are learned by
expectation-maximization over the same lattice. Pieces never cross word boundaries, so scoring and
training only process distinct words. Text without spaces is split into words of about a kilobyte.
"""

import base64
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    iter_chunk_slices,
    concat_ranges,
    find_runs,
    find_runs_from_boundaries,
)
from laneledger.llm.corpus import (
    Batches,
    broadcast_model,
    doc_id,
    map_batches,
    stored,
    text,
)
from laneledger.llm.words import WordCache, split_words

UNDETERMINED = "und"

# The model is broadcast to every executor and takes four bytes per piece per language.
MAX_LANGUAGES = 1000

_MAX_LATTICE_CELLS = 1 << 18
_MAX_WORD_BYTES = 1 << 10


class PieceTrie:
    """A vocabulary trie that includes every single byte, so that any text can be segmented."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        nodes = {b"": 0}
        for piece in self.pieces:
            for size in range(1, len(piece) + 1):
                nodes.setdefault(piece[:size], len(nodes))
        self._edges = pd.Index(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def read(cls, path: str) -> "PieceTrie":
        """Read a ``.tiktoken`` file with one Base64-encoded piece and its rank per line."""
        lines = Path(path).read_bytes().splitlines()
        return cls([base64.b64decode(line.split()[0]) for line in lines])

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the first byte index, last byte index and piece id of every match in each word."""
        word_ends = offsets[1:].repeat(np.diff(offsets))
        first = last = np.arange(len(data))
        node, results = np.zeros_like(first), []
        while len(first):
            node = self._edges.get_indexer(256 * node + data[last]) + 1
            terminal = np.flatnonzero(self._piece_at[node] >= 0)
            results.append(
                (first[terminal], last[terminal], self._piece_at[node[terminal]])
            )
            active = np.flatnonzero((node > 0) & (last + 1 < word_ends[first]))
            first = first[active]
            last = last[active] + 1
            node = node[active]
        return [np.concatenate(arrays) for arrays in zip(*results)]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and a (piece, language) matrix of log probabilities."""

    vocabulary: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each non-empty word's log-likelihood per language, over all its segmentations."""
        scores = []
        max_bytes = _MAX_LATTICE_CELLS // len(self.languages)
        for chunk in iter_chunk_slices(pc.binary_length(words).to_numpy(), max_bytes):
            lattice = _Lattice(self.vocabulary, words[chunk])
            forward = lattice.forward(self.log_probabilities, lattice.piece)
            starts, _ = find_runs(lattice.word[lattice.stretch_ends])
            scores.append(np.add.reduceat(forward[lattice.stretch_ends], starts))
        return np.concatenate(scores)


def fit(
    labelled_docs: DataFrame,
    vocabulary: PieceTrie,
    documents_per_language: int = 1000,
    passes: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang``, ignoring rows where either is null.

    Priors use all rows. Piece probabilities use the full texts of a hash-based sample of about
    ``documents_per_language`` rows per language. ``smoothing`` is added to every piece's expected
    count. Raises ValueError if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled_docs = labelled_docs.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    doc_counts = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it the right column?"
        )
    piece_counts = np.ones((len(vocabulary.pieces), len(doc_counts)))
    log_priors = _log_probabilities(np.array(list(doc_counts.values()), float))
    model = LanguageModel(
        vocabulary, list(doc_counts), log_priors, _log_probabilities(piece_counts)
    )
    if not doc_counts:
        return model

    label = (F.array_position(F.lit(model.languages), F.col("lang")) - 1).cast("int")
    bucket = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(list(doc_counts.values()))[label]
    )
    sample = labelled_docs.where(bucket < documents_per_language).select(
        label.alias("label"), "text"
    )
    words = map_batches(sample, _label_words, "label int, word string")
    words = stored(words.groupBy("label", "word").count())
    for _ in range(passes):
        piece_counts = _expected_counts(words, model) + smoothing
        model = replace(model, log_probabilities=_log_probabilities(piece_counts))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and posterior ``score``.

    Predictions use the full text and nothing else. Ties are broken alphabetically. A text that is
    null or has no letters, or a model with no languages, yields ``und`` and 0. Rows are scored
    independently, so duplicate rows and null ids pass through. Other columns are ignored.
    """
    if not model.languages:
        defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        return docs.select(doc_id()).withColumns(defaults)
    num_languages = len(model.languages)

    def score_words(words: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            model.log_likelihoods(words).ravel(), num_languages
        )

    load_model = broadcast_model(
        docs,
        lambda: (model, WordCache(score_words, pa.list_(pa.float64(), num_languages))),
    )

    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for chunk in iter_chunk_slices(
                sizes, 128 * _MAX_LATTICE_CELLS // num_languages
            ):
                yield _predict(batch[chunk], *load_model())

    rows = docs.select(doc_id(), text(), text().rlike(r"\p{L}").alias("lettered"))
    return map_batches(
        rows, predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def split_bounded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Apply ``split_words``, then split long words at character boundaries to limit lattice size."""
    words, word_offsets = split_words(texts)
    data, offsets = flatten_bytes(words)
    oversized = np.flatnonzero(np.diff(offsets) > _MAX_WORD_BYTES)
    num_splits = (offsets[oversized + 1] - offsets[oversized] - 1) // _MAX_WORD_BYTES
    word_indices = oversized.repeat(num_splits)
    split_points = offsets[word_indices] + _MAX_WORD_BYTES * concat_ranges(
        np.ones_like(num_splits), num_splits
    )
    # A UTF-8 character has at most three continuation bytes, each of the form 10xxxxxx.
    for _ in range(3):
        split_points -= data[split_points] >> 6 == 0b10
    bounded_words = to_binary_array(
        data, np.insert(offsets, word_indices + 1, split_points)
    ).view(pa.string())
    return bounded_words, word_offsets + np.searchsorted(word_indices, word_offsets)


def _predict(
    batch: pa.RecordBatch, model: LanguageModel, cache: WordCache
) -> pa.RecordBatch:
    words, word_offsets = split_bounded_words(batch["text"])
    word_scores, score_indices = cache.lookup(words)
    doc_indices = np.arange(len(batch)).repeat(np.diff(word_offsets))
    scores_by_language = (
        word_scores.flatten().to_numpy().reshape(-1, len(model.languages)).T
    )
    doc_scores = [
        np.bincount(doc_indices, scores[score_indices], len(batch))
        for scores in scores_by_language
    ]
    log_joint = np.column_stack(doc_scores) + model.log_priors
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    predictions = pa.array(model.languages).take(log_joint.argmax(axis=1))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": pc.if_else(batch["lettered"], predictions, UNDETERMINED),
            "score": pc.if_else(batch["lettered"], posterior, 0.0),
        }
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _label_words(batches: Batches) -> Batches:
    for batch in batches:
        words, word_offsets = split_bounded_words(batch["text"])
        labels = batch["label"].to_numpy().repeat(np.diff(word_offsets))
        yield pa.record_batch({"label": labels, "word": words})


def _expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts per language over all segmentations (the E-step)."""
    load_model = broadcast_model(
        words, lambda: (model.vocabulary, model.log_probabilities)
    )

    def accumulate_counts(batches: Batches) -> Batches:
        vocabulary, log_probs = load_model()
        expected = np.zeros(log_probs.size)
        for batch in batches:
            labels = batch["label"].to_numpy()
            word_counts = batch["count"].to_numpy()
            for chunk in iter_chunk_slices(
                pc.binary_length(batch["word"]).to_numpy(), _MAX_LATTICE_CELLS // 4
            ):
                lattice = _Lattice(vocabulary, batch["word"][chunk])
                word_indices = chunk.start + lattice.word[lattice.first]
                cells = lattice.piece * log_probs.shape[1] + labels[word_indices]
                np.add.at(
                    expected,
                    cells,
                    lattice.posteriors(log_probs.ravel(), cells)
                    * word_counts[word_indices],
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(expected), "uses": expected[expected != 0]}
        )

    partial_counts = map_batches(words, accumulate_counts, "cell bigint, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(model.log_probabilities.shape)
    counts.ravel()[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


class _Lattice:
    """Segmentation lattice for a batch of words.

    Boundaries that no piece crosses split it into independent spans, which are summed in parallel.
    Match ``i`` has log weight ``log_weights[weight_indices[i]]``, a scalar or one per language.
    """

    def __init__(self, vocabulary: PieceTrie, words: pa.Array) -> None:
        data, offsets = flatten_bytes(words)
        self.word = np.arange(len(words)).repeat(np.diff(offsets))
        self.first, self.last, self.piece = vocabulary.matches(data, offsets)
        max_match_end = np.zeros(len(data), np.int64)
        np.maximum.at(max_match_end, self.first, self.last)
        is_span_end = np.maximum.accumulate(max_match_end) == np.arange(len(data))
        starts, sizes = find_runs_from_boundaries(is_span_end[:-1], len(data))
        self.stretch_ends = starts + sizes - 1
        self._opening = starts.repeat(sizes)[self.first]
        self._closing = self.stretch_ends.repeat(sizes)[self.first]
        self._before = np.where(self.first > self._opening, self.first - 1, -1)

    def forward(
        self, log_weights: np.ndarray, weight_indices: np.ndarray
    ) -> np.ndarray:
        """Return, for each byte, the log weight of all paths from its span's start that end there."""
        return self._sweep(
            self._before,
            self.last,
            self.last - self._opening,
            log_weights,
            weight_indices,
        )

    def posteriors(
        self, log_weights: np.ndarray, weight_indices: np.ndarray
    ) -> np.ndarray:
        """Return each match's posterior probability using the forward-backward algorithm."""
        after = np.where(self.last < self._closing, self.last + 1, -1)
        forward = self.forward(log_weights, weight_indices)
        backward = self._sweep(
            after, self.first, self._closing - self.first, log_weights, weight_indices
        )
        log_joint = (
            forward[self._before] + log_weights[weight_indices] + backward[after]
        )
        return np.exp(log_joint - forward[self._closing])

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        step: np.ndarray,
        log_weights: np.ndarray,
        weight_indices: np.ndarray,
    ) -> np.ndarray:
        # The extra last row stays 0 and represents the empty path.
        totals = np.zeros((len(self.word) + 1, *log_weights.shape[1:]))
        order = np.argsort(step * len(totals) + target)
        source = source[order]
        target = target[order]
        weight_indices = weight_indices[order]
        for start, size in zip(*find_runs(step[order])):
            current = slice(start, start + size)
            run_starts, _ = find_runs(target[current])
            path_scores = totals.take(source[current], axis=0) + log_weights.take(
                weight_indices[current], axis=0
            )
            totals[target[current][run_starts]] = np.logaddexp.reduceat(
                path_scores, run_starts
            )
        return totals
