"""Compact reports that run each operator on a directory's full ``documents`` or ``pages`` table.

Texts, token ids and payloads are reported as checksums so that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.llm import (
    bpe,
    exact_dedup,
    jaccard,
    language,
    packing,
    passages,
    quality,
    sharding,
    token_files,
    warc,
)
from laneledger.llm.corpus import stored, text
from laneledger.llm.tokens import TOKEN_DTYPE, resolve_tokenizer_path
from laneledger.sources.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failure bits, and base and prose policy results."""
    evaluated = quality.apply_policy(
        stored(quality.compute_quality_metrics(read_documents(spark, data_dir)))
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count at Jaccard >= 0.8 on 5-word shingles."""
    return jaccard.cluster_near_duplicates(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    vocabulary = language.PieceTrie.read(resolve_tokenizer_path(MULTILINGUAL_PIECES))
    predictions = language.identify_languages(
        docs, language.fit(docs.filter(~held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position after a uniform shuffle into eight row-balanced shards."""
    docs = read_documents(spark, data_dir).select("doc_id", text())
    return sharding.assign_shards(docs, shards=8).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    results = exact_dedup.find_exact_duplicates(spark, f"{data_dir}/documents.parquet")
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return results.select("doc_id", "keep_id", "group_size", "kept", digest)


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by 100-byte deduplication, and a digest of the rest."""
    return passages.find_repeated_passages(
        read_documents(spark, data_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record."""
    output_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), output_dir)
    return warc.read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files, then read back each document's offset, length and checksum."""
    docs = read_documents(spark, data_dir)
    output_dir = create_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        (F.length("tokens") / TOKEN_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position after packing the corpus into 1,024-token sequences."""
    return pack_with_checksums(read_documents(spark, data_dir)).drop("tokens")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens and add each piece's CRC-32."""
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0, window=1024
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )
