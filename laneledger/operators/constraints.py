"""Table-level checks for not-null, length, primary key and foreign key constraints."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.columns import any_of, sum_columns
from laneledger.operators.tables import count_table_rows, union_all
from laneledger.sources.schema import STAR_SCHEMA, Field, Table

# A constraint is identified by (table name, column name, violation type).
_Constraint = tuple[str, str, str]
_LABEL_COLUMNS = ("table_name", "column_name", "problem")

# Target number of rows per key-checking task, and how many of them are sampled to detect hot keys.
_KEYS_PER_TASK = 500_000
_SAMPLED_PER_TASK = 100

# Salt column that ``repartition_with_salt`` uses to split hot keys. Null for all other keys.
SHARE = "_share"


def lacks_required_value(table: Table) -> Column:
    """Return whether a row has a null in any required column."""
    return any_of(_build_null_checks(table).values())


def exceeds_max_length(table: Table) -> Column:
    """Return whether any value in a row exceeds its column's maximum length in code points."""
    return any_of(_build_length_checks(table).values())


def key_violations(
    tables: Mapping[str, DataFrame],
    tables_to_check: Iterable[Table],
    scope: Sequence[str] = (),
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per violated primary or foreign key, with its ``violations`` count.

    Keys are checked and reported per value of the ``scope`` columns. ``sizes`` holds approximate
    row counts of the large tables and sets the number of partitions; it is computed if omitted.
    """
    sizes = sizes or dict(count_table_rows(tables).collect())
    violations = (
        key_counts.select(*scope, *_build_label_columns(constraint), "count")
        for table in tables_to_check
        for constraint, key_counts in _find_key_violations(tables, table, sizes, scope)
    )
    return (
        union_all(violations)
        .groupBy(*scope, *_LABEL_COLUMNS)
        .agg(F.sum("count").alias("violations"))
    )


def build_constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the number of violating rows for every constraint declared in the star schema."""
    reports = []
    sizes = dict(count_table_rows(tables).collect())
    for table in STAR_SCHEMA.values():
        counts = [
            F.struct(
                *_build_label_columns(constraint),
                F.count_if(is_violation).alias("violations"),
            )
            for constraint, is_violation in (
                _build_null_checks(table) | _build_length_checks(table)
            ).items()
        ]
        check_results = tables[table.name].agg(F.array(*counts).alias("counts"))
        reports.append(check_results.select(F.inline("counts")))
        reports += [
            key_counts.agg(
                *_build_label_columns(constraint),
                F.zeroifnull(F.sum("count")).alias("violations"),
            )
            for constraint, key_counts in _find_key_violations(tables, table, sizes)
        ]
    return union_all(reports)


def find_duplicate_keys(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Return duplicate keys with their ``count``. ``size`` is the approximate input row count."""
    return _count_by_key(
        rows.select(*key), key, size, {"count": F.count("*")}, "count > 1"
    )


def estimate_num_partitions(size: int) -> int:
    """Return the number of partitions needed to check the keys of ``size`` rows."""
    return math.ceil(size / _KEYS_PER_TASK)


def repartition_with_salt(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by key and the ``SHARE`` salt column, salting only hot keys found by sampling."""
    hashed = rows.withColumn("_hash", F.xxhash64(*key))
    sample = rows.select(*key).sample(_SAMPLED_PER_TASK / _KEYS_PER_TASK, seed=0)
    sample_counts = sample.groupBy(F.xxhash64(*key).alias("_hash")).agg(
        F.count("*").alias("_flood")
    )
    hot_keys = sample_counts.filter(F.col("_flood") > _SAMPLED_PER_TASK / 2)
    return (
        hashed.join(F.broadcast(hot_keys), "_hash", "left")
        .withColumn(SHARE, F.when(F.isnotnull("_flood"), F.spark_partition_id()))
        .select(*rows.columns, SHARE)
        .repartition(num_partitions, *key, SHARE)
    )


def _build_null_checks(table: Table) -> dict[_Constraint, Column]:
    return {
        (table.name, field.name, "MISSING"): F.isnull(field.name)
        for field in table.fields
        if field.required
    }


def _build_length_checks(table: Table) -> dict[_Constraint, Column]:
    return {
        (table.name, field.name, "TOO_LONG"): F.length(field.name) > field.max_length
        for field in table.fields
        if field.max_length
    }


def _find_key_violations(
    tables: Mapping[str, DataFrame],
    table: Table,
    sizes: Mapping[str, int],
    scope: Sequence[str] = (),
) -> Iterator[tuple[_Constraint, DataFrame]]:
    """Yield each key constraint with its violating values and their ``count`` of violating rows."""
    rows = tables[table.name]
    size = sizes.get(table.name, 0)
    duplicates = find_duplicate_keys(rows, [*scope, table.key], size)
    yield (table.name, table.key, "DUPLICATE"), duplicates.withColumn(
        "count", F.col("count") - 1
    )
    for field in table.fields:
        if field.parent:
            row_counts = size, sizes.get(field.parent, 0)
            orphans = _find_orphan_keys(
                rows, field, tables[field.parent], scope, *row_counts
            )
            yield (table.name, field.name, "UNKNOWN"), orphans


def _find_orphan_keys(
    rows: DataFrame,
    field: Field,
    parent: DataFrame,
    scope: Sequence[str],
    size: int,
    parents: int,
) -> DataFrame:
    """Return non-null foreign keys with no parent row, matching on any shared ``scope`` columns too.

    Rows are aggregated by key before the join, so a hot key is looked up once. If the parent row
    count (``parents``) is large and all scope columns are shared, a union and aggregation replace
    the join.
    """
    shared_scope = [name for name in scope if name in parent.columns]
    parent_keys = parent.select(
        *shared_scope, F.col(STAR_SCHEMA[field.parent].key).alias(field.name)
    )
    parent_keys = parent_keys.withColumn("known", F.lit(True))
    child_keys = rows.dropna(subset=field.name).select(*scope, field.name)
    if parents > _KEYS_PER_TASK and len(shared_scope) == len(scope):
        all_keys = child_keys.unionByName(parent_keys, allowMissingColumns=True)
        counts = {"count": F.count("*"), "parents": F.count("known")}
        return _count_by_key(
            all_keys, child_keys.columns, size + parents, counts, "parents = 0"
        )
    joined = (
        child_keys.groupBy(child_keys.columns)
        .count()
        .join(parent_keys, [*shared_scope, field.name], "left")
    )
    return joined.filter("known IS NULL")


def _count_by_key(
    rows: DataFrame,
    key: Sequence[str],
    size: int,
    counts: Mapping[str, Column],
    predicate: str,
) -> DataFrame:
    """Compute exact ``counts`` by a mostly unique key over about ``size`` rows, filtered by ``predicate``.

    A plain aggregation holds all of a task's keys in memory before and after the shuffle, and Spark
    sizes those tasks by compressed bytes, which are very small for ids. Large inputs are therefore
    repartitioned by row count first. Merging the salted partial counts uses the same number of
    partitions, since every key may match the predicate.
    """
    aggregates = [count.alias(name) for name, count in counts.items()]
    if (num_partitions := estimate_num_partitions(size)) <= 1:
        return rows.groupBy(*key).agg(*aggregates).filter(predicate)
    return (
        repartition_with_salt(rows, key, num_partitions)
        .groupBy(*key, SHARE)
        .agg(*aggregates)
        .filter(F.expr(predicate) | F.isnotnull(SHARE))
        .drop(SHARE)
        .repartition(num_partitions, *key)
        .groupBy(*key)
        .agg(*sum_columns(counts))
        .filter(predicate)
    )


def _build_label_columns(constraint: _Constraint) -> list[Column]:
    return [
        F.expr(f"'{text}' AS {name}") for name, text in zip(_LABEL_COLUMNS, constraint)
    ]
