"""Batch inference and evaluation of trained classifiers on stored files and samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from inkstream.functions.labels import GLYPHS, Vocabulary
from inkstream.functions.logits import confidence
from inkstream.glyphs import BATCH_SIZE
from inkstream.models import BUILT_IN_MODELS, Classifier, Model
from inkstream.operators.files import (
    decode_samples,
    encode_images,
    label_files,
    validate_files,
)
from inkstream.operators.gallery import first_examples, tile
from inkstream.operators.metrics import METRICS_SCHEMA, compute_summary_metrics
from inkstream.operators.ordering import Ordering
from inkstream.operators.samples import assign_batches, sample_per_group
from inkstream.operators.scoring import score, score_with_classifiers
from inkstream.operators.tasks import spread
from inkstream.storage.folders import materialize
from inkstream.storage.quarantine import QuarantineResult, write_with_quarantine
from inkstream.storage.tables import VersionedTable
from inkstream.training.checkpoints import load_checkpoints, find_loadable_tags

ALL_BATCHES = -1

_MAX_WEIGHTS_PER_PASS = 16_000_000


def classify(
    files: DataFrame, classifier: Classifier, vocabulary: Vocabulary = GLYPHS
) -> DataFrame:
    """Replace each file's ``content`` with ``predicted_class`` and ``confidence``, or a ``reason`` if unreadable."""
    return score(decode_samples(files), classifier).select(
        *files.drop("content").columns,
        vocabulary.name(col("prediction")).alias("predicted_class"),
        confidence(col("logits")).alias("confidence"),
        when(col("logits").isNull(), "unreadable").alias("reason"),
    )


def classify_directory(
    files: DataFrame,
    classifier: Classifier,
    output: str,
    vocabulary: Vocabulary = GLYPHS,
) -> QuarantineResult:
    """Write a prediction for every readable file, with the ``folder_class`` derived from its path, if any."""
    folder_class = vocabulary.name(col("label")).alias("folder_class")
    labeled_files = label_files(files, vocabulary).select(
        "path", folder_class, "content"
    )
    return write_with_quarantine(
        classify(labeled_files, classifier, vocabulary), f"{output}/predictions"
    )


def evaluate_root(
    files: DataFrame,
    root: str,
    classifier: Classifier,
    vocabulary: Vocabulary = GLYPHS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute metrics for the valid files under ``root``, per batch and overall (``ALL_BATCHES``).

    Batches are assigned the same way as when publishing.
    """
    root_files = files.filter(col("path").startswith(f"{root}/")).select(
        "path", "content"
    )
    valid_files = validate_files(root_files, vocabulary).filter(col("reason").isNull())
    samples = valid_files.select("root", "folder", "file_name", "label", "pixels")
    scored = materialize(score(samples, classifier).drop("logits"))
    batches = assign_batches(
        scored, Ordering(scored, "root", ["folder", "file_name"]), batch_size
    )
    with_overall_batch = batches.withColumn(
        "batch_id", explode(array("batch_id", lit(ALL_BATCHES)))
    )
    return compute_summary_metrics(
        with_overall_batch,
        ["batch_id"],
        [count_if(col("n_actual") > 0).cast("int").alias("n_labels")],
    )


def evaluate_classifiers(
    samples: DataFrame, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Compute metrics per classifier (``member``) in one pass over valid samples. Empty input returns no rows."""
    return compute_summary_metrics(
        score_with_classifiers(samples.select("label", "pixels"), classifiers),
        ["member"],
    )


def rank_checkpoints(
    samples: DataFrame,
    checkpoints: DataFrame,
    models: Mapping[str, Model] = BUILT_IN_MODELS,
) -> DataFrame:
    """Evaluate every loadable checkpoint on valid samples and add its accuracy rank as ``place``.

    Each pass over the samples scores as many checkpoints as fit in a fixed-size broadcast.
    Only the metrics, one row per checkpoint, move to a single partition for ranking.
    """
    checkpoints_per_pass = max(
        _MAX_WEIGHTS_PER_PASS // max(model.size for model in models.values()), 1
    )
    schema = f"model_name string, tag string, n bigint, {METRICS_SCHEMA}"
    results = [samples.sparkSession.createDataFrame([], schema).limit(0)]
    for group in batched(
        find_loadable_tags(checkpoints, models.values()).toLocalIterator(),
        checkpoints_per_pass,
    ):
        classifiers = load_checkpoints(
            checkpoints, [(models[name], tag) for name, tag in group]
        )
        names, tags = (lit(list(values))[col("member")] for values in zip(*group))
        metrics = (
            evaluate_classifiers(samples, classifiers)
            .withColumns({"model_name": names, "tag": tags})
            .drop("member")
        )
        results.append(materialize(metrics))
    accuracy_window = Window.orderBy(desc("accuracy"), "model_name", "tag")
    return reduce(DataFrame.unionByName, results).withColumn(
        "place", row_number().over(accuracy_window)
    )


def estimate_accuracy(
    samples: DataFrame,
    classifier: Classifier,
    by: Sequence[str] = ("split",),
    size: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each group's ``accuracy`` on a random subset of at most ``size`` valid samples.

    ``n`` is the number of valid samples in the group and ``n_scored`` is the size of the subset.
    """
    sampled = sample_per_group(
        samples.select(*by, "sample_id", "label", "pixels"), by, "sample_id", size, seed
    )
    is_correct = (col("label") == col("prediction")).cast("double")
    scored = score(spread(sampled, "sample_id"), classifier)
    return scored.groupBy(*by, "n").agg(
        count("*").alias("n_scored"), avg(is_correct).alias("accuracy")
    )


def write_contact_sheets(
    samples: DataFrame,
    classifier: Classifier,
    output: str,
    vocabulary: Vocabulary = GLYPHS,
) -> DataFrame:
    """Write and return a table with a captioned PNG of the first valid samples of each predicted class."""
    scored = score(
        samples.select("sample_id", "label", "pixels", col("pixels").alias("tile")),
        classifier,
    )
    galleries = first_examples(
        scored.drop("logits", "loss"), [], ["sample_id"], vocabulary
    )
    sheet_columns = {
        "sample_ids": col("examples.sample_id"),
        "image": tile(col("examples.tile")),
    }
    sheets = encode_images(galleries.withColumns(sheet_columns).drop("examples"))
    table = VersionedTable(samples.sparkSession, f"{output}/sheets", sheets.schema)
    table.replace(sheets)
    return table.read()
