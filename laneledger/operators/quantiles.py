"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.columns import integer_divide
from laneledger.sources.scratch import materialize_with_metric

# Number of sub-buckets that an oversized bucket is split into.
_REFINEMENT_FACTOR = 1000


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    bucket_width: int,
    max_rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute quantiles of a non-null integer column per group, one column per named quantile.

    Quantile q of n values is the value at ascending rank ``ceil(q * n)``. A histogram locates the
    bucket containing that rank and is refined while the bucket exceeds ``max_rows_per_task`` rows.
    A final pass counts only the values in that bucket, so no task ever sorts a group's rows.
    ``df`` is read once per pass. Null keys are grouped like any other value.
    """
    values = df.select(
        F.struct(*keys).alias("group"), F.col(value_column).alias("value")
    )
    values = values.withColumn("bucket", integer_divide(F.col("value"), bucket_width))
    group_size = F.sum("count").over(Window.partitionBy("group"))
    ranks = (
        F.struct(
            F.lit(name).alias("quantile"), _quantile_rank(probability).alias("place")
        )
        for name, probability in quantiles.items()
    )
    histogram = values.groupBy("group", "bucket").count().withColumn("size", group_size)
    histogram = histogram.select("*", F.inline(F.array(*ranks)))
    while True:
        target_buckets = _find_quantile_buckets(histogram, "bucket")
        target_buckets, max_bucket_rows = materialize_with_metric(
            target_buckets, F.max("count")
        )
        join_keys = [
            name for name in ("group", "quantile", "bucket") if name in values.columns
        ]
        values = values.drop("place", "count").join(target_buckets, join_keys)
        if (max_bucket_rows or 0) <= max_rows_per_task or bucket_width == 1:
            break
        bucket_width = max(bucket_width // _REFINEMENT_FACTOR, 1)
        values = values.withColumn(
            "bucket", integer_divide(F.col("value"), bucket_width)
        )
        histogram = values.groupBy("group", "quantile", "place", "bucket").count()
    exact_values = _find_quantile_buckets(
        values.groupBy("group", "quantile", "place", "value").count(), "value"
    )
    quantile_columns = [
        F.min(F.when(F.col("quantile") == q, F.col("value"))).alias(q)
        for q in quantiles
    ]
    return (
        exact_values.groupBy("group")
        .agg(*quantile_columns)
        .select("group.*", *quantiles)
    )


def _find_quantile_buckets(histogram: DataFrame, bucket_column: str) -> DataFrame:
    """Per group and quantile, find the bucket containing rank ``place`` and the rank within it."""
    bucket_window = Window.partitionBy("group", "quantile").orderBy(bucket_column)
    preceding_count = F.sum("count").over(bucket_window) - F.col("count")
    rank_in_bucket = (F.col("place") - preceding_count).alias("place")
    buckets = histogram.select(
        "group", "quantile", bucket_column, "count", rank_in_bucket
    )
    return buckets.filter(F.col("place").between(1, F.col("count")))


def _quantile_rank(probability: Fraction) -> Column:
    scaled = F.col("size") * probability.numerator + (probability.denominator - 1)
    return F.greatest(integer_divide(scaled, probability.denominator), F.lit(1))
