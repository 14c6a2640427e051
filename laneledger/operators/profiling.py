"""Data profiling of raw tables, before any quality rule is applied."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from laneledger.operators.tables import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null count, exact distinct count and top value frequency.

    Each column is scanned separately and counted in its native type. With columnar files each byte
    is still read once, and a skewed value is reduced to one row per partition before the shuffle.
    """
    row_count = F.col("row_count")
    value = F.col("value")
    metrics = [
        F.zeroifnull(F.sum(row_count)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(value.isNull(), row_count))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.zeroifnull(F.max(F.when(value.isNotNull(), row_count))).alias(
            "top_value_rows"
        ),
    ]
    return union_all(
        _with_column_labels(
            _count_values(tables[table], column).agg(*metrics), table, column
        )
        for table in tables
        for column in tables[table].columns
    )


def spelling_variants(
    tables: Mapping[str, DataFrame], columns: Iterable[tuple[str, str]]
) -> DataFrame:
    """Find strings that differ from a more frequent value only by case or spacing.

    ``columns`` lists the (table, column) pairs to check. Strings are matched exactly everywhere
    else, so these variants split groups, fail lane lookups or invalidate journeys. An underscore
    counts as spacing.
    """
    value_counts = union_all(
        _with_column_labels(_count_values(tables[table], column), table, column)
        for table, column in columns
    )
    normalized = F.lower(F.translate("value", " _\t", ""))
    variant_window = Window.partitionBy("table_name", "column_name", normalized)
    most_frequent = F.first("value").over(
        variant_window.orderBy(F.desc("row_count"), "value")
    )
    return value_counts.withColumn("usual_value", most_frequent).filter(
        F.col("value") != F.col("usual_value")
    )


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))


def _with_column_labels(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
    )


def compute_column_totals(name: str, df: DataFrame) -> DataFrame:
    """Return position, row count, distinct count and numeric sum per column of a small table."""

    def build_metrics(position: int, field: StructField) -> Column:
        total = (
            F.sum(field.name)
            if isinstance(field.dataType, NumericType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("mart"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            F.count_distinct(field.name).alias("distinct_count"),
            total.cast("decimal(28,2)").alias("total"),
        )

    columns = F.array(
        *(build_metrics(*indexed_field) for indexed_field in enumerate(df.schema, 1))
    )
    return df.agg(columns.alias("columns")).select(F.inline("columns"))
