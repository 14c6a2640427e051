"""Packing of tokenized documents into fixed-length sequences with little padding.

A document is split only if it exceeds the window, into full windows plus a shorter remainder. Spark
builds a histogram of piece lengths, ``pack_plan`` decides which lengths to combine, and the pieces
of each length are numbered to assign them to slots in that plan.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.llm.arrays import to_binary_array, concat_ranges
from laneledger.llm.corpus import Batches, doc_id, map_batches, stored, text
from laneledger.llm.groups import with_group_position
from laneledger.llm.pack_plan import PackingPattern, plan_packing
from laneledger.llm.tokens import TOKEN_DTYPE, build_document_encoder, load_tokenizer
from laneledger.operators.tables import create_literal_df


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 1024
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and assign each piece to a sequence.

    Returns one row per piece: its ``doc_id``, its ``start`` within the document's ``doc_tokens``,
    its ``length`` and ``tokens``, and its ``offset`` in sequence ``sequence_id``. Offsets and
    sequence ids are zero-based, contiguous and independent of partitioning. A null or empty text
    encodes to just ``end_id``. Rows with null or duplicate ids are packed too. Other columns are
    ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    pieces = stored(_tokenize_into_pieces(docs, tokenizer_path, end_id, window))
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    # Safe to broadcast: the plan's size depends only on the window.
    slots = F.broadcast(_build_slots(docs.sparkSession, plan_packing(histogram)))

    hashed = pieces.withColumn("draw", F.xxhash64("doc_id", "start"))
    ranked = with_group_position(hashed, "length", "draw", "doc_tokens", "tokens")
    repeat_index = F.col("position") - F.col("first_position")
    assigned = ranked.join(slots, "length").filter(
        (repeat_index >= 0) & (repeat_index < F.col("repeats"))
    )
    sequence_id = (F.col("first_sequence") + repeat_index).alias("sequence_id")
    return assigned.select(
        "doc_id", "start", "length", "doc_tokens", sequence_id, "offset", "tokens"
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 1024) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``tokens`` and ``pieces`` metadata.

    A trainer can use the piece offsets and lengths to mask attention between documents.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "tokens")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    concatenated = F.aggregate(
        "all.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array([pad_id], TOKEN_DTYPE).tobytes())
    return grouped.select(
        "sequence_id",
        F.rpad(concatenated, F.lit(window * TOKEN_DTYPE.itemsize), padding).alias(
            "tokens"
        ),
        F.transform("all", lambda x: x.dropFields("tokens")).alias("pieces"),
    )


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int
) -> DataFrame:
    encode = build_document_encoder(docs, load_tokenizer(tokenizer_path), end_id)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            tokens, offsets = encode(batch["text"])
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // window)
            doc_indices = np.arange(len(batch)).repeat(piece_counts)
            starts = window * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(offsets[doc_indices] + starts, len(tokens))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                    "tokens": to_binary_array(tokens, piece_offsets),
                }
            )

    schema = (
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, tokens binary"
    )
    return map_batches(docs.select(doc_id(), text()), tokenize_and_split, schema)


def _build_slots(spark: SparkSession, plan: list[PackingPattern]) -> DataFrame:
    """Map each slot in each pattern to a range of positions among the pieces of that length."""
    slots = []
    next_position = Counter()
    sequence_id = 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            slots.append((length, next_position[length], repeats, sequence_id, offset))
            next_position[length] += repeats
            offset += length
        sequence_id += repeats
    columns = ("length", "first_position", "repeats", "first_sequence", "offset")
    return create_literal_df(
        spark, slots, ", ".join(f"{name} bigint" for name in columns)
    )
