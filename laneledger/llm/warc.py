"""Store web pages as WARC 1.1 archives, compressed per record with a Zstandard dictionary.

Pages are too small to compress well individually, so each archive starts with a skippable frame
containing a dictionary trained on its first records, as in the IIPC's "Zstandard Compression for
WARC Files". Each record is a separate frame, which allows random access by offset.
"""

import hashlib
import struct
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from laneledger.llm.corpus import Batches, map_batches, stored
from laneledger.llm.groups import (
    aggregate_groups,
    salted_join_groups,
    flag_candidate_rows,
)
from laneledger.llm.part_files import (
    PartFolder,
    new_folder,
    open_folder,
    new_part_name,
    write_manifest,
)

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)

# The dictionary's skippable frame starts with this magic number, followed by the dictionary size.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 110 << 10
_BATCH_BYTES = 4 << 20
_READ_BYTES = 16 << 10


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1000,
    captured: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and one archive per task.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the row with the highest id
    becomes the response record and the others become revisit records that refer to it. Rows tied
    for that id are all responses. Null html becomes an empty payload, a null id sorts lowest, and a
    null url becomes ``about:blank``. Characters that are invalid in a URI are percent-encoded.
    Other columns are ignored. Records are timestamped with ``captured``, which defaults to now.
    Only candidate duplicate payloads are shuffled.
    """
    folder = new_folder(pages.sparkSession, path)
    date = f"{(captured or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    df = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    is_large = F.length("payload") >= revisit_bytes
    canonical = F.max(F.struct("page_id", "url")).alias("original")
    duplicate_groups = stored(
        aggregate_groups(df.where(is_large), ["digest"], canonical).where(
            "group_size > 1"
        )
    )
    df = flag_candidate_rows(df, duplicate_groups, "digest")
    is_candidate = is_large & F.col("suspect")
    candidates = salted_join_groups(
        df.where(is_candidate), duplicate_groups, ["digest"], "page_id", "left"
    )
    df = candidates.unionByName(df.where(~is_candidate), allowMissingColumns=True)
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    original = F.when(is_revisit, F.col("original")).alias("original")

    def write_partition(batches: Batches) -> Batches:
        records = (
            _build_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        return _write_archive(folder, records)

    df = df.select("page_id", "url", "payload", original)
    archives = map_batches(
        df, write_partition, "name string, records bigint, bytes bigint"
    )
    write_manifest(stored(archives), path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by ``write_archives`` into a DataFrame with ``RECORD_SCHEMA``.

    A revisit record has a null ``payload`` but carries the payload size and SHA-1 of the record it
    ``refers_to``. A corrupt archive fails the read.
    """
    folder, parts = open_folder(spark, path)

    def read_partition(batches: Batches) -> Batches:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with folder.open(name) as archive:
                rows, buffered_bytes = [], 0
                for offset, record in _iter_frames(archive):
                    rows.append(
                        {**_parse_record(record), "archive": name, "offset": offset}
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return map_batches(parts, read_partition, from_arrow_schema(RECORD_SCHEMA))


def _build_record(
    date: str, page_id: int | None, url: str, payload: bytes, original: dict | None
) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _build_record_id(date: str, digest: str, page_id: int | None, url: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>"


def _format_headers(start_line: str, fields: dict[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict[str, Any]:
    fields, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _write_archive(folder: PartFolder, records: Iterator[bytes]) -> Batches:
    """Write the records to one archive and yield its manifest entry. Empty input is skipped."""
    samples, size = [], 0
    while size < _BATCH_BYTES and (record := next(records, None)):
        samples.append(record)
        size += len(record)
    if not samples:
        return
    dictionary = _train_dictionary(samples)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    name = f"{new_part_name()}.warc.zst"
    record_count = 0
    with folder.create(name) as archive:
        archive.write(
            struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dictionary))
        )
        archive.write(dictionary.as_bytes())
        for record in chain(samples, records):
            archive.write(compressor.compress(record))
            record_count += 1
        size = archive.tell()
    yield pa.record_batch({"name": [name], "records": [record_count], "bytes": [size]})


def _train_dictionary(records: Iterable[bytes]) -> zstandard.ZstdCompressionDict:
    samples = [record[:_DICTIONARY_BYTES] for record in records]
    dict_size = min(max(sum(map(len, samples)) // 20, 512), _DICTIONARY_BYTES)
    # Training fails with too few samples, so repeat them until there are at least 16.
    samples *= -(-16 // len(samples))
    return zstandard.train_dictionary(dict_size, samples, k=256, d=8, split_point=1.0)


def _iter_frames(archive: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each frame after the dictionary frame."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, archive.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive.read(size))
    )
    pending = b""
    while pending := pending or archive.read(_READ_BYTES):
        offset = archive.tell() - len(pending)
        decoder = decompressor.decompressobj()
        content = [decoder.decompress(pending)]
        while not decoder.eof:
            if not (chunk := archive.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            content.append(decoder.decompress(chunk))
        pending = decoder.unused_data
        yield offset, b"".join(content)
