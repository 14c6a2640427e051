"""Shared code for supervised models: features, training on aggregated rows, and persistence."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import TypeVar

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.functions.clock import DAY, HOUR
from laneledger.sources.files import SharedPath
from laneledger.sources.scratch import materialize_with_metric
from laneledger.sources.store import Store

Model = TypeVar("Model", bound="TrainedModel")


def before(time_column: str, cutoff: date) -> Column:
    """Return whether a wall-clock timestamp is before the start of the cutoff date."""
    return F.col(time_column) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def log_days(micros: Column) -> Column:
    """Return the log of a duration in days, clamping the duration to at least one hour."""
    return F.log(F.greatest(micros, F.lit(HOUR)) / DAY)


@dataclass(frozen=True)
class Features:
    """A model's input features. Unseen ``categories`` are ignored; ``numbers`` must not be null.

    Features should have low cardinality, because training rows with identical features are
    aggregated into one weighted example. The data is then scanned once, and the solver iterates
    over a table whose size is nearly independent of the input size.
    """

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)

    def of(self, df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Select ``passthrough_cols`` followed by the feature columns."""
        tokens = [
            F.concat_ws("=", F.lit(name), value)
            for name, value in self.categories.items()
        ]
        numeric_cols = [value.alias(name) for name, value in self.numbers.items()]
        return df.select(
            *passthrough_cols, F.array(*tokens).alias("tokens"), *numeric_cols
        )

    def class_examples(self, df: DataFrame, label: Column, weight: Column) -> DataFrame:
        """Build one example per combination of features and label, summing the row weights."""
        labelled = self.of(df, label.alias("label"), weight.alias("weight"))
        return labelled.groupBy("label", "tokens", *self.numbers).agg(
            F.sum("weight").alias("weight")
        )

    def mean_examples(self, df: DataFrame, target: Column) -> DataFrame:
        """Build one weighted example per feature combination, preserving the least-squares fit."""
        labelled = self.of(df, target.alias("label"))
        return labelled.groupBy("tokens", *self.numbers).agg(
            F.avg("label").alias("label"), F.count("*").alias("weight")
        )

    def fit(
        self, examples: DataFrame, build_stages: Callable[[float], list[Estimator]]
    ) -> PipelineModel | None:
        """Fit a pipeline on the examples, or return None if there are none.

        ``build_stages`` takes the total weight and returns stages that read ``features``, ``label``
        and ``weight``. Every category in the examples gets an indicator, however rare.
        """
        examples, total_weight = materialize_with_metric(examples, F.sum("weight"))
        if not total_weight:
            return None
        vocab_size = examples.select(F.explode("tokens")).distinct().count()
        encoder = CountVectorizer(
            inputCol="tokens", outputCol="indicators", vocabSize=vocab_size
        )
        assembler = VectorAssembler(
            inputCols=["indicators", *self.numbers], outputCol="features"
        )
        # A fitted model's training session is serialized into every scoring task, and Spark 4.1
        # can't serialize a session that has used an Observation, so train in a new session.
        training_session = examples.sparkSession.newSession()
        examples = training_session.read.schema(examples.schema).parquet(
            *examples.inputFiles()
        )
        return Pipeline(stages=[encoder, assembler, *build_stages(total_weight)]).fit(
            examples
        )


@dataclass(frozen=True)
class TrainedModel:
    """A fitted pipeline (None if there was no training data) and its fitted constants."""

    pipeline: PipelineModel | None
    constants: dict[str, float] = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new path. The summary is written last, so a partial save can't be loaded."""
        if self.pipeline is not None:
            self.pipeline.save(f"{path}/pipeline")
        summary = {"trained": self.pipeline is not None, "constants": self.constants}
        SharedPath(spark, f"{path}/summary.json").create_text(json.dumps(summary))

    @classmethod
    def load(cls: type[Model], spark: SparkSession, path: str) -> Model:
        """Load a saved model for scoring."""
        summary = json.loads(SharedPath(spark, f"{path}/summary.json").read_text())
        pipeline = (
            PipelineModel.load(f"{path}/pipeline") if summary["trained"] else None
        )
        return cls(pipeline, summary["constants"])

    def publish(self: Model, store: Store) -> Model:
        """Save the model to a store, superseding the previous model of the same class."""
        with store.transaction() as tx:
            tx.notes[type(self).__name__] = folder = tx.new_folder(type(self).__name__)
            self.save(store.spark, folder)
        return self

    @classmethod
    def published_in(cls: type[Model], store: Store) -> Model:
        """Load the store's latest model of this class. Raises FileNotFoundError if none exists."""
        if not (folder := store.snapshot().notes.get(cls.__name__)):
            raise FileNotFoundError(
                f"no {cls.__name__} has been trained into {store.root}"
            )
        return cls.load(store.spark, folder)
