"""Gradients and optimizer state as regular tables with one row per weight, for use in queries and joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, posexplode

from inkstream.models import Classifier, Model
from inkstream.storage.tables import VersionedTable
from inkstream.training.adam import Adam
from inkstream.training.checkpoints import CheckpointError, to_checkpoint_df
from inkstream.training.gradient import sum_gradients

_SCHEMA = "tensor string, pos int, weight double, m double, v double, step bigint"


def to_parameter_df(
    spark: SparkSession, model: Model, vector: np.ndarray, value_col: str
) -> DataFrame:
    """Convert a flat vector to one row per weight, with ``tensor``, row-major ``pos`` and a value in ``value_col``."""
    tensors_df = to_checkpoint_df(spark, Classifier(model, vector), value_col)
    return tensors_df.select("tensor", posexplode("weights").alias("pos", value_col))


def compute_gradient_table(samples: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute the ``gradient`` of the mean loss over the given valid samples. Empty input yields no rows."""
    spark = samples.sparkSession
    model = classifier.model
    (totals,) = sum_gradients(
        samples.select(col("pixels").alias("image"), "label"),
        model,
        [classifier.weights],
    )
    if not totals.n:
        return spark.createDataFrame([], "tensor string, pos int, gradient double")
    return to_parameter_df(spark, model, totals.gradient, "gradient")


class ParameterTable:
    """A persistent table of a model's weights, Adam moment estimates and step count."""

    def __init__(self, spark: SparkSession, path: str, model: Model) -> None:
        self.model = model
        self._table = VersionedTable(spark, path, _SCHEMA)

    def reset(self, weights: np.ndarray) -> None:
        """Overwrite the table with the given weights and reset the moments and step count to zero."""
        df = to_parameter_df(self._table.spark, self.model, weights, "weight")
        self._table.replace(
            df.withColumns(
                {"m": lit(0.0), "v": lit(0.0), "step": lit(0).cast("bigint")}
            )
        )

    def read(self) -> DataFrame:
        """Return one row per weight, with its moments and the step count."""
        return self._table.read()

    def step(self, samples: DataFrame, optimizer: Adam = Adam()) -> None:
        """Apply one optimizer step to the stored state using the samples' mean loss. No-op for empty input."""
        classifier, steps_taken = self._load()
        gradient_df = compute_gradient_table(samples, classifier)
        if gradient_df.isEmpty():
            return
        step = steps_taken + 1
        weight, m, v = optimizer.update(
            col("weight"), col("m"), col("v"), col("gradient"), step
        )
        updates = {"weight": weight, "m": m, "v": v, "step": lit(step).cast("bigint")}
        self._table.replace(
            self.read().join(gradient_df, ["tensor", "pos"]).withColumns(updates)
        )

    def _load(self) -> tuple[Classifier, int]:
        tensor_index = array_position(lit(list(self.model.shapes)), col("tensor"))
        params = (
            self.read()
            .select(tensor_index.alias("place"), "pos", "weight", "step")
            .toArrow()
        )
        if params.num_rows != self.model.size:
            raise CheckpointError(
                f"{self._table.path} does not hold the parameters of {self.model.name}"
            )
        sorted_params = params.sort_by([("place", "ascending"), ("pos", "ascending")])
        return (
            Classifier(self.model, sorted_params["weight"].to_numpy()),
            params["step"][0].as_py(),
        )
