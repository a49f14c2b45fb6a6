"""Queries on the logged model outputs of past evaluation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, posexplode_outer, transform

from inkstream.functions.arrays import array_sum
from inkstream.jobs.reports import parse_reports, report_runs
from inkstream.operators import evaluation
from inkstream.operators.gallery import first_examples
from inkstream.operators.metrics import (
    TEST_SCORES,
    build_confusion_matrices,
    compute_summary_metrics,
    compute_class_metrics,
    compute_confusion_counts,
)
from inkstream.sources.tables import Tables
from inkstream.storage.folders import create_scratch_folder


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logits into predicted classes and compute the loss for each labelled sample."""
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary()
    label = col("label")
    prediction = col("prediction")
    return evaluation.decode_outputs(tables.read("scored_samples")).select(
        "score_id",
        prediction,
        vocabulary.name(prediction).alias("predicted_class"),
        vocabulary.name(label).alias("true_class"),
        (vocabulary.name(prediction) == vocabulary.name(label)).alias("correct"),
        "loss",
    )


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, loss, macro precision, macro recall and F1 for every batch of every run."""
    return compute_summary_metrics(
        _read_valid_outputs(Tables(spark, data_dir)), ["run_id", "batch_id"]
    )


def pooled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics over all its samples, avoiding the bias of per-batch averaging."""
    return evaluation.compute_pooled_metrics(
        Tables(spark, data_dir).read("scored_samples"), ["run_id"]
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision and recall for each run."""
    tables = Tables(spark, data_dir)
    class_name = tables.vocabulary().name(col("label")).alias("class_name")
    return compute_class_metrics(_read_valid_outputs(tables), ["run_id"]).select(
        "run_id",
        "label",
        class_name,
        "n_actual",
        "n_predicted",
        "n_correct",
        "class_precision",
        "class_recall",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's full confusion matrix, with a row of counts per true label."""
    tables = Tables(spark, data_dir)
    matrices = build_confusion_matrices(_read_valid_outputs(tables), ["run_id"])
    return matrices.select(
        "run_id", posexplode_outer("matrix").alias("label", "counts")
    ).select(
        "run_id",
        "label",
        tables.vocabulary().name(col("label")).alias("class_name"),
        "counts",
        array_sum(col("counts"), "bigint").alias("n"),
    )


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ten most frequently confused class pairs across all its runs."""
    tables = Tables(spark, data_dir)
    vocabulary = tables.vocabulary()
    counts = compute_confusion_counts(_read_valid_outputs(tables), ["run_id"]).join(
        tables.read("run_configs"), "run_id", "left"
    )
    return evaluation.get_top_confusions(
        counts.fillna({"model_name": "unknown"}), ["model_name"]
    ).select(
        "model_name",
        "place",
        vocabulary.name(col("label")).alias("true_class"),
        vocabulary.name(col("prediction")).alias("predicted_class"),
        "n",
        "share",
    )


def cumulative_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's five cumulative test scores after every batch."""
    tables = Tables(spark, data_dir)
    scores = evaluation.compute_cumulative_run_scores(
        tables.read("scored_samples"), tables.read("run_configs")
    )
    return scores.select(
        "run_id", "batch_id", "step", "total_batches", *TEST_SCORES, "mean_accuracy"
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's final report, then parse the scores and counts from its text."""
    tables = Tables(spark, data_dir)
    reports = report_runs(
        tables.read("scored_samples"),
        tables.read("run_configs"),
        create_scratch_folder(spark, "reports"),
    )
    diagonal = transform("matrix", lambda counts, label: counts[label])
    return parse_reports(reports.read().select("run_id", "file_name", "text")).select(
        "run_id",
        "file_name",
        *TEST_SCORES,
        array_sum(flatten("matrix"), "bigint").alias("n"),
        array_sum(diagonal, "bigint").alias("n_correct"),
    )


def costliest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten highest-loss misclassifications for error analysis."""
    errors = evaluation.get_highest_loss_errors(
        _read_valid_outputs(Tables(spark, data_dir)), ["run_id"]
    )
    return errors.select("run_id", "place", "score_id", "label", "prediction", "loss")


def loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 loss per class, since the mean does not capture tail behaviour."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return evaluation.estimate_loss_quantiles(
        _read_valid_outputs(Tables(spark, data_dir)), ["label"], quantiles
    )


def examples_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten samples per run and predicted class, with a gallery title and file name."""
    tables = Tables(spark, data_dir)
    predictions = _read_valid_outputs(tables).select(
        "run_id", "prediction", "score_id", "label"
    )
    galleries = first_examples(
        predictions, ["run_id"], ["score_id"], tables.vocabulary()
    )
    return galleries.select(
        "run_id",
        "prediction",
        col("examples.score_id").alias("score_ids"),
        "title",
        "file_name",
    )


def _read_valid_outputs(tables: Tables) -> DataFrame:
    return evaluation.decode_valid_outputs(tables.read("scored_samples"))
