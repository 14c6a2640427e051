"""Scratch storage for intermediate data that survives executor loss."""

import logging
from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from laneledger.session import run_concurrently, get_shared_folder
from laneledger.sources.files import SharedPath
from laneledger.sources.store import Store

logger = logging.getLogger(__name__)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the shared checkpoint folder, deleted when the application exits."""
    folder = SharedPath(
        spark, f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid4().hex}"
    )
    folder.create_temporary_folder()
    return str(folder)


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in a scratch folder, to run a job without publishing its output."""
    return Store(spark, create_scratch_folder(spark, label))


def open_persistent_store(spark: SparkSession, path: str | None, label: str) -> Store:
    """Open the store at ``path``, or a new one in the Spark warehouse, and log its location."""
    root = (
        path
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/{label}-{uuid4().hex[:12]}"
    )
    logger.info("keeping the %s in %s", label, root)
    return Store(spark, root)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and read it back, so it is computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics, so a later join
    broadcasts the result only if it really is small.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/parquet"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize one or more tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(spark, lambda name: materialize(tables[name]), tables)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("value")))
    return materialized, observation.get["value"]
