"""Ordered window operations for skewed keys that are too large for one task.

A window over ``partitionBy(key)`` sorts all of a key's rows in a single task. This module samples
a few rows as split points (``cuts``), the way a range partitioner picks its bounds, and divides
each key's rows into segments (numbered by ``piece``) at its own split points. A key gets split
points in proportion to its size: nearly all keys get none and a hot key gets many, even if its
rows share one timestamp. A split point is itself the first row of a segment, so the row that
follows the previous segment is known without another pass.

Every row is processed, and results don't depend on which split points were sampled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.sources.scratch import materialize_with_metric

# Caps the number of broadcast split points, regardless of data or cluster size.
MAX_SPLIT_POINTS = 100_000

_SPLIT_POINTS_PER_PARTITION = 8


class Timelines:
    """The rows of each ``key``, sorted by ``order``, split into segments smaller than a partition.

    ``order`` must uniquely identify the rows within a key. ``carry`` lists additional columns to
    expose from the next row. ``cuts`` is the target number of split points across all keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        carry: Sequence[str] = (),
        cuts: int | None = None,
    ) -> None:
        if cuts is None:
            num_partitions = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            cuts = min(
                _SPLIT_POINTS_PER_PARTITION * num_partitions, MAX_SPLIT_POINTS // 2
            )
        self._rows = rows
        self._key = key
        self._shown = [*order, *carry]
        self._piece = Window.partitionBy(key, "piece").orderBy(*order)
        sample_fraction = min(cuts / max(rows.count(), 1), 1.0)
        sampled = (
            rows.select(key, *self._shown)
            .sample(fraction=sample_fraction, seed=0)
            .limit(MAX_SPLIT_POINTS)
        )
        sorted_splits = F.sort_array(F.collect_list(F.struct(*self._shown))).alias(
            "_cuts"
        )
        # Materialize the sample so that every use and every retried task sees the same splits.
        split_points, max_splits_per_key = materialize_with_metric(
            sampled.groupBy(key).agg(sorted_splits), F.max(F.array_size("_cuts"))
        )
        self._cuts = F.broadcast(split_points)
        self._search_steps = (max_splits_per_key or 0).bit_length()

    def with_next(self) -> DataFrame:
        """Return the rows with their ``piece`` and the next row's values as ``next_<column>``."""
        lead_columns = {
            f"next_{name}": F.expr(f"lead({name}, 1, _cut_{name})").over(self._piece)
            for name in self._shown
        }
        next_split = {
            f"_cut_{name}": F.expr(f"get(_cuts, piece).{name}") for name in self._shown
        }
        segments = self._numbered(self._rows.join(self._cuts, self._key, "left"))
        return (
            segments.withColumns(next_split)
            .drop("_cuts")
            .withColumns(lead_columns)
            .drop(*next_split)
        )

    def with_running_count(
        self, segments: DataFrame, name: str, condition: Column
    ) -> DataFrame:
        """Add a per-key running count of rows matching ``condition`` to ``with_next`` output."""
        offset_window = Window.partitionBy(self._key).orderBy("piece")
        # One row per segment of a key that was split, so at most two per split point.
        offsets = (
            self._numbered(self._rows.join(self._cuts, self._key))
            .groupBy(self._key, "piece")
            .agg(F.count_if(condition).alias("_count"))
            .withColumn("_count", F.sum("_count").over(offset_window) - F.col("_count"))
        )
        running_window = self._piece.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            segments.withColumn(name, F.count_if(condition).over(running_window))
            .join(F.broadcast(offsets), [self._key, "piece"], "left")
            .withColumn(name, F.col(name) + F.zeroifnull("_count"))
            .drop("_count")
        )

    def on_every_piece(self, per_key_df: DataFrame) -> DataFrame:
        """Replicate each key's single row across its segments, for joining on key and ``piece``."""
        last_segment = F.zeroifnull(F.array_size("_cuts"))
        return (
            per_key_df.join(self._cuts, self._key, "left")
            .withColumn("piece", F.explode(F.sequence(F.lit(0), last_segment)))
            .drop("_cuts")
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        """Add ``piece``, the number of split points at or before each row, using binary search."""
        sort_key = f"struct({', '.join(self._shown)})"
        rows = rows.withColumn("piece", F.lit(0))
        # The optimizer traces join keys back through every reference, so minimize references.
        for stride in (2**bit for bit in reversed(range(self._search_steps))):
            step = f"piece + if(get(_cuts, piece + {stride - 1}) <= {sort_key}, {stride}, 0)"
            rows = rows.withColumn("piece", F.expr(step))
        return rows
