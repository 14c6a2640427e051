"""Exact substring deduplication across a corpus using suffix arrays.

A window is ``length`` consecutive bytes. A corpus-wide suffix array would not fit on one machine,
so windows are bucketed by their anchor (minimizer): the fixed-size substring with the smallest
hash. Equal windows always share a bucket. Consecutive windows with the same anchor form a snippet.

1. Shuffle only the anchor positions. Windows whose anchor occurs once cannot be duplicates, which
   prunes most of the text.
2. Extract the remaining snippets and deduplicate them before and after the shuffle, so that a
   passage with a billion copies becomes a single row.
3. Build a suffix array for each bucket of distinct snippets, which makes equal windows adjacent.
4. Re-bucket oversized buckets, such as those caused by boilerplate, using a longer anchor. The
   final anchor is the window itself, so its bucket contains only that window.

Hashes are used only for bucketing. Equality is always checked on the actual bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    find_runs,
    find_runs_from_boundaries,
)
from laneledger.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    Batches,
    document_key,
    let,
    map_batches,
    stored,
    text,
)
from laneledger.llm.groups import (
    aggregate_groups,
    salted_join_groups,
    flag_candidate_rows,
)
from laneledger.llm.suffix_array import build_suffix_arrays
from laneledger.operators.tables import union_all

_PIECE_WINDOWS = 1 << 16
# A bucket is oversized if its byte count exceeds this many window lengths.
_BUCKET_WINDOWS = 40
_HASH_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 1 << 19
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def find_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining ``kept`` bytes.

    A byte of the UTF-8 text is removed if it falls in a ``length``-byte window that also occurs
    earlier, either in a document with a smaller id (nulls first) or in the same document. Spans are
    maximal ``[start, stop)`` ranges of removed bytes. Nothing is removed from null, empty or short
    texts. Rows with the same id and text count as one document and each gets its result; different
    texts that share an id are ordered by hash. Other columns are ignored.
    """
    rows = _with_spans(docs.select("doc_id", "text"), length)
    return rows.select(
        "doc.doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "spans",
        _text_outside_spans(whole_characters=False).cast("binary").alias("kept"),
    )


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans reported by ``find_repeated_passages`` from ``text``, keeping other columns.

    A character is removed if any of its bytes is. Rows left empty by the removal are dropped.
    """
    has_no_spans = F.size("spans") == 0
    deduped = _text_outside_spans(whole_characters=True)
    row = F.col("row").withField(
        "text", F.when(has_no_spans, F.col("row.text")).otherwise(deduped)
    )
    rows = _with_spans(docs, length).withColumn("row", row)
    return rows.filter(has_no_spans | (F.col("row.text") != "")).select("row.*")


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return each input ``row`` with its ``doc`` key, text bytes (``data``) and ``spans``."""
    if not 1 <= length <= _PIECE_WINDOWS:
        raise ValueError(f"length must be between 1 and {_PIECE_WINDOWS}")
    spans = stored(_merge_spans(_mark_repeated_windows(docs, length), length))
    rows = flag_candidate_rows(
        docs.select(document_key(), F.struct("*").alias("row")), spans, "doc"
    )
    candidates = rows.filter("suspect").join(spans.hint("merge"), "doc", "left")
    rows = candidates.unionByName(rows.filter("NOT suspect"), allowMissingColumns=True)
    data = F.coalesce("row.text", F.lit("")).cast("binary")
    return rows.withColumns({"data": data, "spans": F.coalesce("spans", F.array())})


def _text_outside_spans(whole_characters: bool) -> Column:
    """Concatenate the bytes outside the spans as a string, even if a character was split."""

    def extract_segments(data: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = _utf8_boundary(data, start, 1)
                stop = _utf8_boundary(data, stop, -1)
            return F.substr(data, start + 1, stop - start).cast("string")

        starts = F.array_prepend(F.col("spans.stop"), 0)
        return F.zip_with(
            starts, F.array_append(F.col("spans.start"), F.length(data)), slice_text
        )

    # Bind the text once; reading it from the row would copy all of it for every span.
    return F.array_join(let(F.col("data"), extract_segments), "")


def _utf8_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the direction of ``step``."""
    positions = [offset + step * n for n in range(4)]
    continuations = (
        F.substr(data, pos + 1, F.lit(1)).between(b"\x80", b"\xbf") for pos in positions
    )
    return F.coalesce(
        *(F.when(~is_cont, pos) for is_cont, pos in zip(continuations, positions)),
        offset,
    )


def _mark_repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Return signed markers, each covering a run of ``windows`` from ``start`` in a ``doc``.

    A window is a duplicate if its markers sum to more than 0. Every snippet with a shared anchor
    gets +1, and the first occurrence of each distinct snippet gets an offsetting -1. The suffix
    array search then adds +1 for its windows that also appear in an earlier snippet.
    """
    markers = []
    pieces = _split_into_pieces(docs, length)
    window_count = (F.length("data") - (length - 1)).alias("windows")
    for anchor_size in sorted({max(length // 3, 1), max(length * 4 // 5, 1), length}):
        snippets = stored(_find_shared_snippets(pieces, length, anchor_size))
        first_occurrence = F.min(F.struct("doc", "start")).alias("place")
        distinct = snippets.groupBy("anchor", "data").agg(first_occurrence)
        distinct = stored(distinct.select("anchor", "place.*", "data", window_count))
        markers += [_with_sign(snippets, 1), _with_sign(distinct, -1)]

        total_bytes = F.sum(F.col("windows") + (length - 1)).alias("bytes")
        buckets = stored(
            aggregate_groups(distinct, ["anchor"], total_bytes).filter(
                F.col("group_size") > 1
            )
        )
        if buckets.isEmpty():
            break
        candidates = stored(salted_join_groups(distinct, buckets, ["anchor"], "data"))
        is_oversized = (F.col("bytes") > _BUCKET_WINDOWS * length) & F.lit(
            anchor_size < length
        )
        markers.append(
            _with_sign(
                stored(_search_buckets(candidates.filter(~is_oversized), length)), 1
            )
        )
        pieces = candidates.filter(is_oversized).select("doc", "start", "data")
        if pieces.isEmpty():
            break
    return union_all(markers)


def _with_sign(windows: DataFrame, sign: int) -> DataFrame:
    return windows.select("doc", "start", "windows", F.lit(sign).alias("sign"))


def _split_into_pieces(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded size, with each window in exactly one."""
    texts = docs.select(document_key(), text().cast("binary").alias("data"))
    last_start = F.length("data") - length
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_PIECE_WINDOWS))
    )
    piece = F.substr("data", F.col("start") + 1, F.lit(_PIECE_WINDOWS + length - 1))
    return texts.withColumn("start", F.explode(starts)).withColumn("data", piece)


def _find_shared_snippets(pieces: DataFrame, length: int, size: int) -> DataFrame:
    """Return the snippets that share their ``size``-byte anchor with another snippet."""
    pieces = pieces.withColumns(
        {"piece": F.xxhash64("doc", "start"), "room": F.length("data")}
    )
    anchors = map_batches(
        pieces.select("piece", "data"),
        partial(_emit_salted_anchors, length=length, size=size),
        "piece bigint, anchor bigint, offset int, windows int, salt bigint",
    )
    anchor_count = F.count("*").over(Window.partitionBy("anchor", "salt"))
    shared_snippets = stored(
        anchors.withColumn("company", anchor_count)
        .filter((F.col("company") > 1) | (F.col("salt") != 0))
        .select("piece", F.struct("offset", "windows", "anchor").alias("snippet"))
        .repartition("piece")
        .groupBy("piece")
        .agg(F.collect_set("snippet").alias("snippets"))
    )
    offset = F.col("offset")
    snippet_length = F.col("windows") + (length - 1)
    # A piece hash collision is harmless: each piece just checks more of its own bytes.
    matched = pieces.join(shared_snippets, "piece").dropDuplicates(
        ["piece", "doc", "start"]
    )
    matched = matched.select("*", F.inline("snippets"))
    return matched.filter(offset + snippet_length <= F.col("room")).select(
        "anchor",
        "doc",
        (F.col("start") + offset).alias("start"),
        "windows",
        F.substr("data", offset + 1, snippet_length).alias("data"),
    )


def _emit_salted_anchors(batches: Batches, length: int, size: int) -> Batches:
    """Emit one row per snippet, salting frequent anchors to avoid partition skew.

    Two rows per anchor stay unsalted so that the unsalted group still detects it as shared.
    """
    known_shared = np.empty(0, np.int64)
    for batch in batches:
        chunks = iter_chunk_slices(
            pc.binary_length(batch["data"]).to_numpy(), _HASH_BATCH_SIZE
        )
        snippets = pa.concat_batches(
            [_extract_snippets(batch[chunk], length, size) for chunk in chunks]
        )
        order = snippets["anchor"].to_numpy().argsort()
        anchors = snippets["anchor"].to_numpy()[order]
        run_starts, counts = find_runs(anchors)
        needs_salt = pc.is_in(snippets["anchor"], pa.array(known_shared)).to_numpy(
            False
        )
        needs_salt[order[concat_ranges(np.zeros_like(counts), counts) > 1]] = True
        known_shared = anchors[run_starts[counts > 1]]
        salts = np.where(needs_salt, snippets["piece"].to_numpy() | 1, 0)
        yield snippets.append_column("salt", pa.array(salts))


def _extract_snippets(pieces: pa.RecordBatch, length: int, size: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(pieces["data"])
    hashes = _rolling_hashes(data, size)
    # Pack the position into the low bits so that ties on the minimum hash go to the leftmost.
    min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered, hashes_per_window = 1, length - size + 1
    while step := min(covered, hashes_per_window - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - (length - 1))
    anchor_positions = (min_keys[starts] & _POSITION_MASK).view(np.int64)
    run_starts, counts = find_runs(anchor_positions)
    piece_idx = np.searchsorted(offsets, starts[run_starts], side="right") - 1
    return pa.record_batch(
        {
            "piece": pieces["piece"].take(piece_idx),
            "anchor": hashes[anchor_positions[run_starts]].view(np.int64),
            "offset": (starts[run_starts] - offsets[piece_idx]).astype(np.int32),
            "windows": counts.astype(np.int32),
        }
    )


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of every ``size``-byte substring by repeated doubling."""
    byte_hashes = data * np.uint64(_HASH_BASE)
    hashes, covered = byte_hashes, 1
    for bit in f"{size:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(_HASH_BASE, covered, 1 << 64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + byte_hashes[covered:]
            covered += 1
    return hashes


def _search_buckets(snippets: DataFrame, length: int) -> DataFrame:
    """Find runs of windows that also occur in an earlier snippet of the same bucket."""
    sorted_snippets = F.sort_array(
        F.collect_list(F.struct("doc", "start", "data"))
    ).alias("snippets")
    # Suffix arrays are built in lockstep, which is fastest when the buckets are similar in size.
    buckets = (
        snippets.groupBy("anchor", "bytes")
        .agg(sorted_snippets)
        .sortWithinPartitions("bytes")
    )

    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["bytes"].to_numpy(), _SORT_BATCH_SIZE):
                yield _find_repeated_windows(batch["snippets"][chunk], length)

    return map_batches(
        buckets, search_batches, f"doc {DOCUMENT_KEY_TYPE}, start int, windows int"
    )


def _find_repeated_windows(buckets: pa.ListArray, length: int) -> pa.RecordBatch:
    snippets = buckets.flatten()
    data, offsets = flatten_bytes(snippets.field("data"))
    suffixes = build_suffix_arrays(
        data, offsets[sizes_to_offsets(buckets.value_lengths().to_numpy())]
    )
    snippet_idx = np.arange(len(snippets)).repeat(np.diff(offsets))
    starts = suffixes[suffixes + length <= offsets[snippet_idx[suffixes] + 1]]
    windows = sliding_window_view(data, length)[starts]
    run_starts, counts = find_runs_from_boundaries(
        (windows[1:] != windows[:-1]).any(axis=1), len(starts)
    )
    dup_starts = np.sort(
        starts[starts > np.minimum.reduceat(starts, run_starts).repeat(counts)]
    )

    is_boundary = (np.diff(dup_starts) > 1) | (np.diff(snippet_idx[dup_starts]) > 0)
    run_starts, counts = find_runs_from_boundaries(is_boundary, len(dup_starts))
    snippet_idx = snippet_idx[dup_starts[run_starts]]
    start = (
        snippets.field("start").to_numpy()[snippet_idx]
        + dup_starts[run_starts]
        - offsets[snippet_idx]
    )
    return pa.record_batch(
        {
            "doc": snippets.field("doc").take(snippet_idx),
            "start": start.astype(np.int32),
            "windows": counts.astype(np.int32),
        }
    )


def _merge_spans(markers: DataFrame, length: int) -> DataFrame:
    """Merge each document's duplicate windows into byte ``spans`` using a sweep line."""
    start = F.col("start")
    stop = F.col("stop")
    sign = F.col("sign")
    end_event = F.struct(
        (start + F.col("windows")).alias("start"), (-sign).alias("sign")
    )
    # Sorting by the key's individual fields is much faster than sorting by the struct.
    key_cols = ("doc_id", "version")
    events = (
        markers.select("doc.*", start, "windows", sign)
        .repartition(*key_cols)
        .select(*key_cols, F.inline(F.array(F.struct(start, sign), end_event)))
        .groupBy(*key_cols, start)
        .agg(F.sum(sign).alias("sign"))
        .filter(sign != 0)
    )
    doc_window = Window.partitionBy(*key_cols).orderBy(start)
    intervals = events.withColumns(
        {
            "level": F.sum(sign).over(doc_window),
            "stop": F.lead(start).over(doc_window) + (length - 1),
        }
    ).filter(F.col("level") > 0)
    endpoints = intervals.select(
        *key_cols,
        F.when(F.lag(stop).over(doc_window) >= start, None)
        .otherwise(start)
        .alias("start"),
        F.when(F.lead(start).over(doc_window) <= stop, None)
        .otherwise(stop)
        .alias("stop"),
    )
    bounds = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "stop")
    )
    spans = endpoints.groupBy(*key_cols).agg(F.arrays_zip(*bounds).alias("spans"))
    return spans.select(F.struct(*key_cols).alias("doc"), "spans")
