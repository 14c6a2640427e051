"""Shared Spark helpers for reading document columns and materializing intermediate tables."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laneledger.session import default_settings
from laneledger.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]
Model = TypeVar("Model")

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\v\f\r"

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, version: int>"

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def document_key() -> Column:
    """Build a join key that sorts by ``doc_id`` and tolerates null or duplicate ids.

    Null ids sort first. A hash of the text distinguishes and orders rows that share an id.
    """
    return F.struct(doc_id(), F.hash(text()).alias("version")).alias("doc")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating or copying the value once even if it's used in a loop."""
    return F.transform(F.array(value), body)[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage, where it survives executor loss, and read it back.

    Its shuffle files are cleaned up immediately, so disk usage doesn't accumulate across steps.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, compression="zstd")


def broadcast_model(
    df: DataFrame, model_factory: Callable[[], Model]
) -> Callable[[], Model]:
    """Broadcast a model factory, along with the bounded data it captures, to the executors.

    Tasks call the returned function to get the model. Each Python worker builds it once, so the
    model's caches are reused by that worker's later tasks.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"build": cloudpickle.dumps(model_factory)}
    )

    def get_model() -> Model:
        if "model" not in broadcast.value:
            broadcast.value["model"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["model"]

    return get_model


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with 4 MB batches, unless the session already sets a batch size.

    Intermediate arrays are many times the size of the input text, so Spark's default is too large.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, "4m")
    return df.mapInArrow(func, schema)
