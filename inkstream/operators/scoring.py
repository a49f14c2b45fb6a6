"""Run classifier inference on batch or streaming images. Weights are broadcast, so samples are not shuffled."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode

from inkstream.functions import logits
from inkstream.functions.arrow import matrix_to_lists
from inkstream.models import Classifier, Model
from inkstream.operators.tasks import map_column

MAX_BROADCAST_BYTES = 512 << 20


def broadcast_weights(spark: SparkSession, weights: Sequence[np.ndarray]) -> Broadcast:
    """Broadcast weight vectors to the executors. Their size depends on the models, not on the data volume."""
    size_bytes = sum(vector.nbytes for vector in weights)
    if size_bytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{size_bytes} bytes of weights exceed the {MAX_BROADCAST_BYTES} that every task may hold"
        )
    return spark.sparkContext.broadcast(list(weights))


def to_model_inputs(images: pa.Array) -> np.ndarray:
    """Convert equal-length images to a matrix with one row per image.

    Lists of floats are not rescaled. Lists of integers and packed bytes are 8-bit pixels, which are
    transferred in that compact form and scaled to -1..1 only here.
    """
    if pa.types.is_binary(images.type) or pa.types.is_large_binary(images.type):
        values = np.frombuffer(b"".join(images.to_pylist()), np.uint8)
    else:
        values = images.flatten().to_numpy()
    if values.dtype.kind != "f":
        values = ((np.arange(256) / 255 - 0.5) / 0.5).take(values)
    return values.astype(np.float64, copy=False).reshape(len(images), -1)


def score(
    df: DataFrame, classifier: Classifier, image_col: str = "pixels"
) -> DataFrame:
    """Replace ``image_col`` with ``logits``, ``prediction`` and, if there is a ``label`` column, ``loss``.

    All three are null when the image is null.
    """
    return score_with_classifiers(df, [classifier], image_col).drop("member")


def score_with_classifiers(
    df: DataFrame, classifiers: Sequence[Classifier], image_col: str = "pixels"
) -> DataFrame:
    """Like ``score``, but run several classifiers in one pass. ``member`` is the index into ``classifiers``."""
    models = [classifier.model for classifier in classifiers]
    weights_bc = broadcast_weights(
        df.sparkSession, [classifier.weights for classifier in classifiers]
    )
    logits_cols = [f"_logits_{i}" for i in range(len(models))]

    def predict_batch(images: pa.Array) -> list[pa.Array]:
        not_null = images.is_valid().to_numpy(zero_copy_only=False)
        if not not_null.any():
            return [pa.nulls(len(images), pa.list_(pa.float64()))] * len(models)
        inputs = to_model_inputs(images.drop_null())
        indices = pa.array(not_null.cumsum() - 1, mask=~not_null)
        return [
            matrix_to_lists(_compute_logits(*pair, inputs)).take(indices)
            for pair in zip(models, weights_bc.value)
        ]

    schema = ", ".join(f"{name} array<double>" for name in logits_cols)
    scored = map_column(df, image_col, predict_batch, schema, chunk_rows=512)
    exploded = scored.select(
        "*", posexplode(array(*logits_cols)).alias("member", "logits")
    )
    return with_predictions(exploded.drop(*logits_cols))


def with_predictions(df: DataFrame) -> DataFrame:
    """Add the ``prediction`` from each row's ``logits`` and, if there is a ``label`` column, its ``loss``."""
    logits_col = col("logits")
    predictions = df.withColumn("prediction", logits.predict_label(logits_col))
    if "label" not in df.columns:
        return predictions
    return predictions.withColumn(
        "loss", logits.cross_entropy(logits_col, col("label"))
    )


def _compute_logits(
    model: Model, weights: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    tensors = model.unflatten(weights)
    starts = range(0, len(inputs), model.chunk_rows)
    return np.concatenate(
        [
            model.forward(tensors, inputs[start : start + model.chunk_rows])[0]
            for start in starts
        ]
    )
