"""Queries that initialise, save and validate model weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, size, stddev_pop, transform

from inkstream.functions.arrays import checksum, typed_literal
from inkstream.models import BUILT_IN_MODELS, ConvNet
from inkstream.sources.tables import Tables
from inkstream.storage.folders import create_scratch_folder
from inkstream.training.checkpoints import (
    CHECKPOINT_KEY,
    CheckpointStore,
    audit_checkpoints,
    init_checkpoint,
    compute_init_bounds,
    find_loadable_tags,
)


def model_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise and save seeded network weights sized for the vocabulary, and return per-tensor statistics."""
    model = ConvNet(num_classes=len(Tables(spark, data_dir).vocabulary()))
    store = CheckpointStore(spark, create_scratch_folder(spark, "checkpoints"))
    store.save_all(init_checkpoint(spark, model, seed=0))
    values = store.read().select("tensor", explode("weights").alias("value"))
    return values.groupBy("tensor").agg(
        count("*").alias("n_values"),
        typed_literal(compute_init_bounds(model), "map<string,double>")[
            col("tensor")
        ].alias("bound"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("std_value"),
    )


def checkpoint_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy loadable checkpoints to a new store, set ``cnn/latest`` to epoch 1 then epoch 5, and list the store."""
    tables = Tables(spark, data_dir)
    weights = tables.read("model_weights")
    store = CheckpointStore(spark, create_scratch_folder(spark, "checkpoints"))
    store.save_all(
        weights.join(
            find_loadable_tags(weights, BUILT_IN_MODELS.values()),
            CHECKPOINT_KEY,
            "left_semi",
        )
    )
    for tag in ("epoch-1", "epoch-5"):
        store.save(tables.classifier(ConvNet(), tag), "latest")
    return store.read().select(
        *CHECKPOINT_KEY,
        "tensor",
        "shape",
        size("weights").cast("bigint").alias("n_values"),
        checksum(transform("weights", lambda weight: F.abs(weight)), "double").alias(
            "checksum"
        ),
    )


def checkpoint_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate every saved checkpoint against its model's layout, and report any mismatches."""
    return audit_checkpoints(
        Tables(spark, data_dir).read("model_weights"), BUILT_IN_MODELS.values()
    )
