"""Classification metrics for any grouping.

The input is either scored samples (``label``, ``prediction``, ``loss``) or the output of
``compute_confusion_counts``. All metrics are derived from sums, so partial aggregation reduces a group
of any size to one row per class before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    stack,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from inkstream.glyphs import NUM_CLASSES

METRICS = ("accuracy", "loss", "macro_precision", "macro_recall", "f1")
SMOOTH_METRICS = (
    "smooth_accuracy",
    "smooth_loss",
    "smooth_precision",
    "smooth_recall",
    "smooth_f1",
)
TEST_SCORES = ("test_accuracy", "test_loss", "test_precision", "test_recall", "test_f1")

METRICS_SCHEMA = ", ".join(f"{metric} double" for metric in METRICS)
CONFUSION_COUNTS_SCHEMA = "label int, prediction int, n bigint, loss_sum double"


def compute_confusion_counts(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` and ``loss_sum`` for each observed (label, prediction) pair. Results are additive."""
    n, loss_sum = _get_count_and_loss_columns(scored)
    return scored.groupBy(*keys, "label", "prediction").agg(
        F.sum(n).alias("n"), F.sum(loss_sum).alias("loss_sum")
    )


def compute_class_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision and recall for each class that appears in a group as a label or prediction.

    0/0 is treated as 0. Rows whose label and prediction are both null are counted under a null ``label``.
    """
    n, loss_sum = _get_count_and_loss_columns(scored)
    label = col("label")
    prediction = col("prediction")
    zero = lit(0).cast("bigint")
    label_row = (label, n, zero, when(label == prediction, n).otherwise(zero), loss_sum)
    prediction_row = (prediction, zero, n, zero, lit(0.0))
    sum_cols = ("n_actual", "n_predicted", "n_correct", "loss_sum")
    return (
        scored.select(
            *keys, stack(lit(2), *label_row, *prediction_row).alias("label", *sum_cols)
        )
        .groupBy(*keys, "label")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns(
            {
                "class_precision": _safe_divide(col("n_correct"), col("n_predicted")),
                "class_recall": _safe_divide(col("n_correct"), col("n_actual")),
            }
        )
    )


def compute_summary_metrics(
    scored: DataFrame, keys: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``n`` and ``METRICS`` for each group. The metrics are null for groups with no labelled rows.

    Macro averages weight all classes seen in the group equally. ``f1`` is the harmonic mean of macro precision
    and recall, not the mean of per-class F1. ``extra_aggs`` are additional aggregates over the group's rows
    from ``compute_class_metrics``.
    """

    def mask_unlabelled(name: str) -> Column:
        return when(col("label").isNotNull(), col(name))

    n = F.sum(mask_unlabelled("n_actual"))
    precision = avg(mask_unlabelled("class_precision"))
    recall = avg(mask_unlabelled("class_recall"))
    return (
        compute_class_metrics(scored, keys)
        .groupBy(*keys)
        .agg(
            coalesce(n, lit(0)).alias("n"),
            *extra_aggs,
            (F.sum("n_correct") / n).alias("accuracy"),
            (F.sum(mask_unlabelled("loss_sum")) / n).alias("loss"),
            precision.alias("macro_precision"),
            recall.alias("macro_recall"),
            when(
                n.isNotNull(), _safe_divide(2 * precision * recall, precision + recall)
            ).alias("f1"),
        )
    )


def build_confusion_matrices(
    scored: DataFrame, keys: Sequence[str] = (), num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Build a dense confusion ``matrix`` for each group, with a row per true label and a column per prediction."""
    zero = lit(0).cast("bigint")

    def collect_sparse(index: str, value: Column) -> Column:
        return map_from_entries(collect_list(struct(index, value))).alias("sparse")

    def to_dense(fill_value: Column) -> Column:
        classes = sequence(lit(0), lit(num_classes - 1))
        return transform(
            classes, lambda index: coalesce(try_element_at("sparse", index), fill_value)
        )

    cells = scored.groupBy(*keys, "label", "prediction").agg(
        F.sum(_get_count_and_loss_columns(scored)[0]).alias("n")
    )
    matrix_rows = cells.groupBy(*keys, "label").agg(
        collect_sparse("prediction", col("n"))
    )
    matrices = matrix_rows.groupBy(*keys).agg(collect_sparse("label", to_dense(zero)))
    return matrices.select(
        *keys, to_dense(array_repeat(zero, num_classes)).alias("matrix")
    )


def explode_matrix_cells(matrices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode each dense ``matrix`` into rows of ``label``, ``prediction`` and ``n``, including zero counts."""
    matrix_rows = matrices.select(
        *keys, posexplode_outer("matrix").alias("label", "counts")
    )
    return matrix_rows.select(
        *keys, "label", posexplode_outer("counts").alias("prediction", "n")
    )


def _get_count_and_loss_columns(scored: DataFrame) -> tuple[Column, Column]:
    if "loss_sum" in scored.columns:
        return col("n"), col("loss_sum")
    return lit(1).cast("bigint"), col("loss")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
