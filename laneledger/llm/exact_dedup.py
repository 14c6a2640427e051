"""Incremental exact deduplication of a document folder, using streaming state that never expires.

Texts are duplicates if they match after all ASCII whitespace is removed. For each digest, the
RocksDB state store holds the occurrence count and the id and locator (file and row) of the current
canonical document, but no text. A matching digest only identifies a candidate: both documents are
compared byte for byte to rule out a hash collision. Only built-in Spark expressions are used.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger.llm.corpus import WHITESPACE, stored, text
from laneledger.llm.groups import (
    salted_join_groups,
    flag_candidate_rows,
    with_group_aggregates,
)
from laneledger.session import default_settings
from laneledger.sources.scratch import create_scratch_folder, create_scratch_store
from laneledger.sources.store import Store
from laneledger.streaming.feeds import maintain_aggregate

DIGESTS_TABLE = "document_digests"

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_BOUNDED_STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 hash of ``content``. This is the default digest function."""
    return F.unhex(F.sha2(content, 256))


class DedupIndex:
    """Deduplication index of the Parquet documents at ``source``, persisted in ``store``.

    The source must be append-only, because the state references rows in existing files.
    A short or weak ``digest`` doesn't affect accuracy, but it must stay the same for a given store.
    """

    def __init__(
        self, source: str, store: Store, digest: Callable[[Column], Column] = sha256
    ) -> None:
        self._source = source
        self._store = store
        self._digest = digest

    def follow(
        self, trigger_interval: str | None = None, batch_bytes: int = 1 << 40
    ) -> StreamingQuery:
        """Ingest the new files available now, or run until stopped given a ``trigger_interval``."""
        spark = self._store.spark
        folder, slash, name = self._source.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(_DOCUMENT_SCHEMA).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # Include files of any age. Using a glob pattern allows the source to be a single file.
        stream_df = reader.option("maxFileAge", "36500d").parquet(
            f"{folder}{slash}{{{name}}}"
        )
        grouped = self._fingerprints(stream_df).groupBy("digest")
        digests_df = grouped.agg(
            F.count("*").alias("group_size"), F.min("claim").alias("keeper")
        )
        with default_settings(spark, _BOUNDED_STATE_CONF):
            return maintain_aggregate(
                digests_df, self._store, DIGESTS_TABLE, "digest", trigger_interval
            )

    def verdicts(self) -> DataFrame:
        """Update the index and return the deduplication result for every source row.

        The source must not change while this runs. Returns ``doc_id``, ``keep_id``,
        ``group_size``, ``kept``, ``digest`` and ``locator``. Each duplicate group keeps the text
        with the most code points, breaking ties by lowest id (nulls first) and then file position,
        so exactly one row is kept even among identical rows. Null, empty and blank texts are all
        treated as equal. Other columns are ignored.
        """
        self.follow().awaitTermination()
        df = self._fingerprints(
            self._store.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self._source)
        )
        singleton_cols = {"group_size": F.lit(1), "keeper": F.col("claim")}
        if DIGESTS_TABLE not in self._store.snapshot():
            return _select_dedup_results(df.withColumns(singleton_cols))
        duplicate_digests_df = self._store.read(DIGESTS_TABLE).filter(
            F.col("group_size") > 1
        )
        df = flag_candidate_rows(df, duplicate_digests_df, "digest")
        df = df.withColumn("content", F.when(F.col("suspect"), F.col("content")))
        joined_df = stored(
            salted_join_groups(df, duplicate_digests_df, ["digest"], "claim", "left")
        )
        has_match = F.col("keeper").isNotNull()
        return _select_dedup_results(
            joined_df.filter(~has_match).withColumns(singleton_cols)
        ).union(_verify_hash_matches(joined_df.filter(has_match)))

    def _fingerprints(self, docs_df: DataFrame) -> DataFrame:
        """Return normalized ``content``, ``digest`` and the sort key ``claim`` (lowest is kept)."""
        content = reduce(
            lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text()
        )
        sort_key = F.struct(
            (-F.length(text())).alias("brevity"), "doc_id", _row_locator()
        )
        df = docs_df.select(sort_key.alias("claim"), content.alias("content"))
        return df.withColumn("digest", self._digest(F.col("content")))


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplication results for a Parquet file or folder, using a new ``DedupIndex``."""
    return DedupIndex(source, create_scratch_store(spark, "digests")).verdicts()


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep one row from each group of duplicate texts, with its columns unchanged.

    The rows are first written to shared storage so that each has a locator (file and row index).
    """
    spark = docs_df.sparkSession
    path = f"{create_scratch_folder(spark, 'arrivals')}/documents"
    safe_names = [
        name if name in ("doc_id", "text") else f"c{i}"
        for i, name in enumerate(docs_df.columns)
    ]
    docs_df.toDF(*safe_names).write.parquet(path, compression="zstd")
    duplicates_df = stored(
        find_exact_duplicates(spark, path).filter(~F.col("kept")).select("locator")
    )
    flagged_df = flag_candidate_rows(
        spark.read.parquet(path).select("*", _row_locator()), duplicates_df, "locator"
    )
    false_positives_df = flagged_df.filter("suspect").join(
        duplicates_df, "locator", "left_anti"
    )
    return (
        flagged_df.filter("NOT suspect")
        .unionByName(false_positives_df)
        .select(safe_names)
        .toDF(*docs_df.columns)
    )


def _row_locator() -> Column:
    return F.struct("_metadata.file_path", "_metadata.row_index").alias("locator")


def _verify_hash_matches(matches_df: DataFrame) -> DataFrame:
    """Compare each hash match with its canonical document and regroup collisions by content."""
    content = F.col("content")
    group_size = F.col("group_size")
    canonical_df = matches_df.filter(F.col("claim.locator") == F.col("keeper.locator"))
    canonical_content_df = canonical_df.select(
        "digest", group_size, content.alias("original")
    )
    compared_df = salted_join_groups(
        matches_df.drop("group_size"), canonical_content_df, ["digest"], "claim"
    )
    mismatched_content = F.when(content != F.col("original"), content)
    compared_df = stored(
        compared_df.withColumn("content", mismatched_content).drop("original")
    )
    verified_df = compared_df.filter(content.isNull())
    collisions_df = compared_df.filter(content.isNotNull())
    if collisions_df.isEmpty():
        return _select_dedup_results(verified_df)

    collision_counts_df = stored(
        collisions_df.groupBy("digest", group_size).agg(F.count("*").alias("strays"))
    )
    verified_df = verified_df.withColumnRenamed("group_size", "seen")
    verified_df = salted_join_groups(
        verified_df, collision_counts_df, ["digest"], "claim", "left"
    )
    verified_df = verified_df.withColumn(
        "group_size", F.col("seen") - F.coalesce("strays", F.lit(0))
    )
    regrouped_df = with_group_aggregates(
        collisions_df.drop("group_size", "keeper"),
        ["content"],
        "claim",
        F.min("claim").alias("keeper"),
    )
    return _select_dedup_results(verified_df).unionByName(
        _select_dedup_results(regrouped_df)
    )


def _select_dedup_results(df: DataFrame) -> DataFrame:
    return df.select(
        "claim.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("group_size").cast("bigint"),
        (F.col("claim.locator") == F.col("keeper.locator")).alias("kept"),
        "digest",
        "claim.locator",
    )
