"""Store a tokenized corpus as flat binary files that a training data loader can memory-map.

Each part has three files. ``.bin`` holds the concatenated token ids of its documents as
little-endian uint16, or uint32 if the vocabulary requires it. ``.idx`` holds each document's start
offset in tokens as uint64, followed by the end offset. ``.docs`` is an Arrow file of document ids.
The manifest records each part's global ``first_token`` and ``first_document`` offsets; these are
prefix sums over the part sizes, so write tasks don't need to coordinate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneledger.llm.arrays import to_binary_array, iter_chunk_slices
from laneledger.llm.corpus import Batches, doc_id, map_batches, stored, text
from laneledger.llm.part_files import (
    PartFolder,
    new_folder,
    open_folder,
    new_part_name,
    write_manifest,
)
from laneledger.llm.tokens import TOKEN_DTYPE, build_document_encoder, load_tokenizer

_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64()})
_TOKEN_BATCH_SIZE = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the tokens sorted by ``doc_id``.

    A null or empty text produces only ``end_id``. Null document ids sort first, and rows with
    duplicate ids are all written, sorted by text. Other columns are ignored. Empty input produces
    an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    folder = new_folder(spark, path)
    encode = build_document_encoder(docs, tokenizer, end_id)
    dtype = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"

    def write_partition(batches: Batches) -> Batches:
        name = new_part_name()
        doc_count = 0
        token_count = 0
        with (
            folder.create(f"{name}.bin") as token_file,
            folder.create(f"{name}.idx") as index_file,
            folder.create(f"{name}.docs") as docs_file,
            pa.ipc.new_file(docs_file, _DOCUMENT_SCHEMA) as docs_writer,
        ):
            index_file.write(np.zeros(1, _OFFSET_DTYPE).tobytes())
            for batch in batches:
                tokens, offsets = encode(batch["text"])
                token_file.write(tokens.astype(dtype).tobytes())
                index_file.write(
                    (token_count + offsets[1:]).astype(_OFFSET_DTYPE).tobytes()
                )
                docs_writer.write_batch(
                    pa.record_batch([batch["doc_id"]], schema=_DOCUMENT_SCHEMA)
                )
                doc_count, token_count = doc_count + len(batch), token_count + len(
                    tokens
                )
        part = {
            "name": name,
            "dtype": dtype,
            "documents": doc_count,
            "tokens": token_count,
        }
        yield pa.RecordBatch.from_pylist([part])

    partitioned = docs.select(doc_id(), text()).repartitionByRange("doc_id")
    schema = "name string, dtype string, documents bigint, tokens bigint"
    parts = stored(
        map_batches(
            partitioned.sortWithinPartitions("doc_id", "text"), write_partition, schema
        )
    )
    preceding_parts = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    global_offsets = {
        "first_document": F.coalesce(
            F.sum("documents").over(preceding_parts), F.lit(0)
        ),
        "first_token": F.coalesce(F.sum("tokens").over(preceding_parts), F.lit(0)),
    }
    write_manifest(
        parts.filter(F.col("documents") > 0).withColumns(global_offsets), path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and ``tokens``."""
    folder, parts = open_folder(spark, path)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(
                    folder, part["name"], part["dtype"], part["first_token"]
                )

    return map_batches(
        parts, read_partition, "doc_id bigint, start bigint, tokens binary"
    )


def _read_part(folder: PartFolder, name: str, dtype: str, base_offset: int) -> Batches:
    itemsize = np.dtype(dtype).itemsize
    with (
        folder.open(f"{name}.bin") as token_file,
        folder.open(f"{name}.idx") as index_file,
        folder.open(f"{name}.docs") as docs_file,
    ):
        doc_ids = pa.ipc.open_file(docs_file).read_all()["doc_id"].combine_chunks()
        offsets = np.frombuffer(index_file.read_buffer(), _OFFSET_DTYPE).astype(
            np.int64
        )
        for chunk in iter_chunk_slices(np.diff(offsets), _TOKEN_BATCH_SIZE):
            bounds = offsets[chunk.start : chunk.stop + 1]
            tokens = np.frombuffer(
                token_file.read_buffer(itemsize * (bounds[-1] - bounds[0])), dtype
            )
            values = to_binary_array(tokens.astype(TOKEN_DTYPE), bounds - bounds[0])
            starts = base_offset + bounds[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids[chunk], "start": starts, "tokens": values}
            )
