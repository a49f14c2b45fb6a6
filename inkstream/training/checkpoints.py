"""Checkpoints as tables with one row per tensor: ``model_name``, ``tag``, ``tensor``, ``shape``, ``weights``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_size,
    col,
    collect_set,
    count,
    every,
    explode,
    lit,
    map_keys,
    sequence,
    size,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from inkstream.functions.arrays import all_finite, typed_literal
from inkstream.functions.arrow import arrays_to_lists
from inkstream.models import Classifier, Model
from inkstream.operators.tasks import generate_rows_on_executor
from inkstream.storage.tables import KeyedTable

CHECKPOINT_KEY = ["model_name", "tag"]
CHECKPOINT_SCHEMA = "model_name string, tag string, tensor string, shape array<int>, weights array<double>"


class CheckpointError(ValueError):
    """Raised when a checkpoint is missing or is not valid for its model."""


class RemoteClassifier(NamedTuple):
    """A model paired with a function that fetches its weights on an executor."""

    model: Model
    fetch: Callable[[], np.ndarray]


class CheckpointStore:
    """A folder of model checkpoints. Saving a tag atomically replaces its entire checkpoint."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, CHECKPOINT_SCHEMA, CHECKPOINT_KEY)

    def save(self, classifier: Classifier | RemoteClassifier, tag: str) -> None:
        """Save a classifier's weights under ``tag``."""
        self.save_all(to_checkpoint_df(self._table.spark, classifier, tag))

    def save_all(self, checkpoints: DataFrame) -> None:
        """Upsert all checkpoints in a DataFrame in a single write."""
        self._table.upsert(
            checkpoints.withColumn("weights", col("weights").cast("array<double>"))
        )

    def clear(self) -> None:
        """Truncate the checkpoint table."""
        self._table.clear()

    def load(self, model: Model, tag: str) -> Classifier:
        """Load a checkpoint as a classifier, or raise ``CheckpointError``."""
        return load_checkpoint(self.read(), model, tag)

    def read(self) -> DataFrame:
        """Return the tensor rows of all checkpoints."""
        return self._table.read()


def to_checkpoint_df(
    spark: SparkSession, classifier: Classifier | RemoteClassifier, tag: str
) -> DataFrame:
    """Convert a classifier's weights to a checkpoint DataFrame."""
    model = classifier.model
    if isinstance(classifier, RemoteClassifier):
        return generate_rows_on_executor(
            spark,
            lambda: _build_tensor_table(model, classifier.fetch(), tag),
            CHECKPOINT_SCHEMA,
        )
    return spark.createDataFrame(
        _build_tensor_table(model, classifier.weights, tag)
    ).coalesce(1)


def _build_tensor_table(model: Model, weights: np.ndarray, tag: str) -> pa.Table:
    tensors = model.unflatten(weights)
    columns = {
        "model_name": [model.name] * len(tensors),
        "tag": [tag] * len(tensors),
        "tensor": list(tensors),
        "shape": pa.array(model.shapes.values(), pa.list_(pa.int32())),
        "weights": arrays_to_lists(list(tensors.values()), np.float64),
    }
    return pa.table(columns)


def compute_init_bounds(model: Model) -> dict[str, float]:
    """Return each tensor's initialization bound, ``1 / sqrt(fan_in)`` for its layer."""
    fan_ins = {
        name: math.prod(model.shapes[f"{name.rpartition('.')[0]}.weight"][1:])
        for name in model.shapes
    }
    return {name: 1 / math.sqrt(fan_in) for name, fan_in in fan_ins.items()}


def init_checkpoint(
    spark: SparkSession, model: Model, seed: int, tag: str = "init"
) -> DataFrame:
    """Generate initial weights, uniformly distributed within the bounds from ``compute_init_bounds``.

    Each weight is derived deterministically from a hash of the seed, tensor name and position.
    """
    bounds = compute_init_bounds(model)
    specs = [
        {
            "tensor": name,
            "shape": shape,
            "size": math.prod(shape),
            "bound": bounds[name],
        }
        for name, shape in model.shapes.items()
    ]
    specs_type = (
        "array<struct<tensor: string, shape: array<int>, size: int, bound: double>>"
    )
    tensors = (
        spark.range(len(specs))
        .select(typed_literal(specs, specs_type)[col("id")].alias("it"))
        .select("it.*")
    )
    weights = transform(
        sequence(lit(0), col("size") - 1),
        lambda pos: xxhash64(lit(seed).cast("bigint"), "tensor", pos)
        / 2.0**63
        * col("bound"),
    )
    key_cols = (lit(model.name).alias("model_name"), lit(tag).alias("tag"))
    return tensors.select(*key_cols, "tensor", "shape", weights.alias("weights"))


def init_classifier(spark: SparkSession, model: Model, seed: int = 0) -> Classifier:
    """Create an untrained classifier with weights from ``init_checkpoint``."""
    return _build_classifier(
        model, init_checkpoint(spark, model, seed).select("tensor", "weights").toArrow()
    )


def audit_checkpoints(checkpoints: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Return the ``status`` of each stored or expected tensor. A checkpoint is ``loadable`` if all are ``ok``.

    The other statuses are ``missing``, ``unexpected``, ``bad_shape``, ``bad_count`` and ``bad_value``.
    No tensors are expected for a model name that is not in ``models``.
    """
    shapes = _expected_shapes(models)
    status, tensor = col("status"), col("tensor")
    stored_df = checkpoints.select(
        *CHECKPOINT_KEY, tensor, _tensor_status(shapes).alias("status")
    )
    present_tensors = collect_set(when(status != "unexpected", tensor))
    summary_df = (
        stored_df.groupBy(*CHECKPOINT_KEY)
        .agg(
            array_except(map_keys(shapes), present_tensors).alias("missing"),
            every(status == "ok").alias("sound"),
        )
        .withColumn("loadable", col("sound") & (size("missing") == 0))
    )
    missing_df = summary_df.withColumns(
        {"tensor": explode("missing"), "status": lit("missing")}
    )
    audit_df = stored_df.join(summary_df, CHECKPOINT_KEY).unionByName(missing_df)
    return audit_df.select(*CHECKPOINT_KEY, tensor, status, "loadable")


def find_loadable_tags(checkpoints: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Return the ``model_name`` and ``tag`` of checkpoints that contain exactly the expected tensors, all valid."""
    shapes = _expected_shapes(models)
    is_loadable = every(_tensor_status(shapes) == "ok") & (count("*") == size(shapes))
    return (
        checkpoints.groupBy(*CHECKPOINT_KEY)
        .agg(is_loadable.alias("loadable"))
        .filter("loadable")
        .drop("loadable")
    )


def load_checkpoint(checkpoints: DataFrame, model: Model, tag: str) -> Classifier:
    """Load a checkpoint as a classifier, or raise ``CheckpointError`` listing all validation errors."""
    return load_checkpoints(checkpoints, [(model, tag)])[0]


def load_checkpoints(
    checkpoints: DataFrame, model_tags: Sequence[tuple[Model, str]]
) -> list[Classifier]:
    """Load the checkpoints for several ``(model, tag)`` pairs in a single scan. See ``load_checkpoint``.

    Weights are collected only for valid tensors, so model size bounds the amount fetched regardless of table contents.
    """
    predicate = reduce(
        or_,
        (
            (col("model_name") == model.name) & (col("tag") == tag)
            for model, tag in model_tags
        ),
    )
    validated_df = checkpoints.filter(predicate).withColumn(
        "status", _tensor_status(_expected_shapes(model for model, _ in model_tags))
    )
    tensor_table = validated_df.withColumn(
        "weights", when(col("status") == "ok", col("weights"))
    ).toArrow()

    def load_classifier(model: Model, tag: str) -> Classifier:
        tensors = tensor_table.filter(
            (pc.field("model_name") == model.name) & (pc.field("tag") == tag)
        )
        if not tensors.num_rows:
            raise CheckpointError(f"there is no checkpoint {model.name}/{tag}")
        statuses = dict.fromkeys(model.shapes, "missing")
        statuses.update(
            zip(tensors["tensor"].to_pylist(), tensors["status"].to_pylist())
        )
        if errors := [
            f"{name}: {status}"
            for name, status in sorted(statuses.items())
            if status != "ok"
        ]:
            raise CheckpointError(
                f"checkpoint {model.name}/{tag} is not loadable ({', '.join(errors)})"
            )
        return _build_classifier(model, tensors)

    return [load_classifier(model, tag) for model, tag in model_tags]


def _build_classifier(model: Model, tensors: pa.Table) -> Classifier:
    weights_by_name = dict(zip(tensors["tensor"].to_pylist(), tensors["weights"]))
    ordered_weights = [weights_by_name[name].values.to_numpy() for name in model.shapes]
    return Classifier(model, np.concatenate(ordered_weights, dtype=np.float64))


def _expected_shapes(models: Iterable[Model]) -> Column:
    """Return a map from tensor name to expected shape for each row's model."""
    model_shapes = typed_literal(
        {model.name: model.shapes for model in models},
        "map<string, map<string, array<int>>>",
    )
    return try_element_at(model_shapes, col("model_name"))


def _tensor_status(expected_shapes: Column) -> Column:
    expected_shape = try_element_at(expected_shapes, col("tensor"))
    expected_size = aggregate(expected_shape, lit(1), lambda acc, dim: acc * dim)
    return (
        when(expected_shape.isNull(), "unexpected")
        .when(~col("shape").eqNullSafe(expected_shape), "bad_shape")
        .when(~array_size("weights").eqNullSafe(expected_size), "bad_count")
        .when(~all_finite(col("weights")), "bad_value")
        .otherwise("ok")
    )
