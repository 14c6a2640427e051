"""Helpers for creating and tuning a Spark session and running actions concurrently."""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Target number of job input rows per shuffle partition.
_ROWS_PER_PARTITION = 2_000_000

# Performance settings only; they never affect results.
TUNING = {
    # Use shuffled hash joins instead of sort-merge joins when runtime partition sizes fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single refresh generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Local mode settings, where jobs are small enough for fixed overhead to matter.
LOCAL_TUNING = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    app_name: str = "laneledger",
    local_cores: int | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Return a tuned session: local if ``local_cores`` is set, else on spark-submit's master."""
    builder = SparkSession.builder.appName(app_name).config(map=TUNING)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=LOCAL_TUNING)
        )
    return builder.config(map=settings or {}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory used for intermediate data, which all executors must share.

    It must be configured on a cluster. In local mode it falls back to the system temp directory.
    The session configuration is not modified.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return checkpoint_dir or tempfile.gettempdir()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def scale_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count with the input ``rows`` to limit task size.

    Spark starts from a fixed partition count and coalesces by compressed size, which is small for
    IDs and timestamps. Unlike ``repartition``, this adds no shuffle and still allows skew join
    optimization. Requires adaptive query execution; explicit session settings take precedence.
    """
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(default_partitions, math.ceil(rows / _ROWS_PER_PARTITION))
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return default_settings(spark, settings)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so large jobs don't block small ones.

    Waits for all actions to finish before returning or raising.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
