"""Generic DataFrame operators."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Limits on the trie nodes collected for a batch's keys and on the prefixes a filter may test.
_TRIE_NODES = 4000
_MAX_PREFIXES = 64

# Maximum size of a Bloom filter, in 64-bit words.
_BLOOM_WORDS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def build_key_prefix_filter(batch: DataFrame, key: str) -> Column:
    """Build a bounded-size filter matching the batch's values of a string ``key`` and few others.

    The filter lists the values or, if there are too many, the longest prefixes that fit the limit.
    It is pushed down to Parquet page statistics, so a table sorted by the key is read only where it
    overlaps the batch. The batch is evaluated once, eagerly.
    """
    value, depth = F.col(key), F.col("depth")
    # A node one level below a value's last character represents an exact match, not a prefix.
    levels = batch.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.length(value) + 1))
    )
    trie = levels.select(depth, F.left(value, depth).alias("text")).distinct()
    nodes = trie.orderBy(depth).take(_TRIE_NODES)
    truncated_depth = nodes[-1].depth if len(nodes) == _TRIE_NODES else math.inf
    prefix_counts = Counter(
        node.depth for node in nodes if len(node.text) == node.depth
    )
    usable_depths = (
        n.depth
        for n in nodes
        if n.depth < truncated_depth and prefix_counts[n.depth] <= _MAX_PREFIXES
    )
    prefix_length = max(usable_depths, default=0)
    exact_keys = [text for depth, text in nodes if len(text) < depth <= prefix_length]
    predicates = [
        value.startswith(text)
        for depth, text in nodes
        if len(text) == depth == prefix_length
    ]
    predicates.append(value.isin(exact_keys))
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


def apply_bloom_filter(
    df: DataFrame, batch: DataFrame, *keys: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key may occur in the batch or, with ``left_anti``, all other rows.

    Rows are checked against a broadcast Bloom filter of bounded size, so ``df`` isn't shuffled.
    There are no false negatives, and the false positive rate is about 5% at eight million keys.
    """
    key_hash = f"xxhash64(`{'`, `'.join(keys)}`)"
    word_index = F.expr(f"pmod({key_hash}, {_BLOOM_WORDS})")
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (46, 52, 58)
    )
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(bit_mask) == 0
    )
    return df.join(F.broadcast(bloom), might_contain, how)


def build_key_prefilter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free transform that keeps the batch's string ``key`` values and few others.

    ``build_key_prefix_filter`` reduces I/O, but matches everything if the values are numerous and
    scattered, so it is followed by ``apply_bloom_filter``.
    """
    prefix_filter = build_key_prefix_filter(batch, key)
    return lambda df: apply_bloom_filter(df.where(prefix_filter), batch, key)


def lookup_by_keys(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return the table's rows whose key occurs in the batch. The first key column must be a string.

    Spark can't broadcast the preserved side of an outer or anti join, so looking up a small batch
    in a large table would shuffle the table. This reads and shuffles only the rows matched by
    ``build_key_prefix_filter``.
    """
    # Avoid a semi join: the optimizer would drop the distinct and shuffle every row of a hot key.
    return table.where(build_key_prefix_filter(batch, keys[0])).join(
        batch.select(*keys).distinct(), list(keys)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema without starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, sorted by name."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return sort_report(union_all(counts), "table_name")


def sort_report(report: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort a small report in one partition to avoid the sampling job of range partitioning."""
    return report.coalesce(1).orderBy(*sort_columns)
