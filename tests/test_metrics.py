"""Test metrics and metric history against small, manually calculated examples."""

import math

import pytest

from inkstream.jobs.history import HistoryTable
from inkstream.operators import evaluation, history
from inkstream.operators.metrics import (
    build_confusion_matrices,
    compute_summary_metrics,
    compute_confusion_counts,
)
from tests.support import made_up
from tests.support.compare import assert_rows_match

BATCHES = [([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 3, 1]), ([0, 0], [1, 1]), ([2], [2])]


def make_model_output(score_id, run_id, batch_id, label, prediction):
    logits = [float(class_index == prediction) for class_index in range(39)]
    return {
        "score_id": score_id,
        "run_id": run_id,
        "batch_id": batch_id,
        "label": label,
        "logits": logits,
    }


def entry(batch_id, seconds=0, n=10, run_id=1, **metrics):
    return {
        "run_id": run_id,
        "batch_id": batch_id,
        "logged_at": made_up.timestamp_at(seconds),
        "n": n,
        **metrics,
    }


@pytest.fixture(scope="module")
def outputs(spark):
    """Return model outputs for the three batches, plus duplicates and a second run with only invalid rows."""
    samples = [
        (batch_id, *pair)
        for batch_id, batch in enumerate(BATCHES)
        for pair in zip(*batch)
    ]
    rows = [
        make_model_output(score_id, 1, *sample)
        for score_id, sample in enumerate(samples)
    ]
    invalid_fields = [
        {"label": None},
        {"label": 39},
        {"logits": None},
        {"logits": [1.0]},
        {"logits": [math.nan] * 39},
    ]
    rows += [
        make_model_output(100 + i, 2, 0, 1, 1) | override
        for i, override in enumerate(invalid_fields)
    ]
    return made_up.make_df(spark, "scored_samples", [*rows, rows[0], rows[-1]])


def test_macro_averages_include_classes_in_labels_or_predictions(outputs):
    scored_df = evaluation.decode_valid_outputs(outputs)
    for source_df in (scored_df, compute_confusion_counts(scored_df, ["batch_id"])):
        first, second, third = sorted(
            compute_summary_metrics(source_df, ["batch_id"]).drop("loss").collect()
        )
        assert tuple(first) == pytest.approx(
            (0, 6, 0.5, 0.333333, 0.291667, 0.311111), abs=1e-6
        )
        assert (tuple(second), tuple(third)) == ((1, 2, 0, 0, 0, 0), (2, 1, 1, 1, 1, 1))


def test_run_without_valid_rows_has_null_metrics(outputs):
    valid_run, invalid_run = sorted(
        evaluation.compute_pooled_metrics(outputs, ["run_id"]).collect()
    )
    assert (valid_run.n, valid_run.n_invalid, valid_run.accuracy) == (9, 0, 4 / 9)
    assert tuple(invalid_run) == (2, 0, 5, None, None, None, None, None)


def test_confusion_matrix_is_dense(outputs):
    matrix = (
        build_confusion_matrices(
            evaluation.decode_valid_outputs(outputs), num_classes=4
        )
        .first()
        .matrix
    )
    assert matrix == [[2, 3, 0, 0], [0, 1, 0, 1], [0, 1, 1, 0], [0, 0, 0, 0]]


@pytest.mark.parametrize(
    ("batch_size", "total"), [(None, 156), (-3, 156), (5000, 2), (10_001, 0)]
)
def test_scores_are_divided_by_assumed_batch_count(spark, outputs, batch_size, total):
    configs_df = made_up.make_df(
        spark, "run_configs", [{"run_id": 1, "batch_size": batch_size}]
    )
    scores_df = evaluation.compute_cumulative_run_scores(outputs, configs_df)
    expected = [
        dict(
            step=step,
            total_batches=total,
            test_accuracy=accuracy_sum / total if total else None,
            mean_accuracy=mean,
        )
        for step, accuracy_sum, mean in ((1, 0.5, 0.5), (2, 0.5, 0.25), (3, 1.5, 0.5))
    ]
    assert_rows_match(scores_df.select(*expected[0]), expected, "step")


@pytest.mark.usefixtures("small_blocks")
def test_running_means_skip_nulls_and_propagate_nan(spark):
    losses = [None, 2.0, None, 4.0, math.nan, *[1.0] * 25]
    rows = [
        entry(10 * batch_id, seconds=5, loss=loss)
        for batch_id, loss in enumerate(losses)
    ]
    rows += [entry(10, seconds=1, loss=99.0), entry(15, n=0, loss=99.0)]
    rows += [entry(25, loss=99.0), entry(25, seconds=1, n=0)]
    smoothed_df = history.smooth_metrics(
        made_up.make_df(spark, "metric_history", rows)
    ).select("step", "smooth_loss")
    means = [None, 2.0, 2.0, 3.0, *[math.nan] * 26]
    assert_rows_match(
        smoothed_df,
        [
            {"step": step, "smooth_loss": mean}
            for step, mean in enumerate(means, start=1)
        ],
        "step",
    )


def test_best_epoch_is_earliest_complete_epoch_with_lowest_finite_loss(spark):
    losses = [
        math.nan,
        1.0,
        None,
        None,
        2.0 + 1e-12,
        None,
        1.0,
        3.0,
        -math.inf,
        0.0,
        0.1,
    ]
    history_df = made_up.make_df(
        spark, "metric_history", [entry(i, loss=loss) for i, loss in enumerate(losses)]
    )
    configs_df = made_up.make_df(
        spark, "run_configs", [{"run_id": 1, "num_samples": 64}]
    )
    best_epoch = history.get_best_epochs(
        history.summarize_epochs(history_df, configs_df)
    ).first()
    assert (best_epoch.epoch, best_epoch.tag, best_epoch.n_candidates) == (
        3,
        "epoch-3",
        2,
    )


def test_history_merge_ignores_stale_and_duplicate_entries(spark, output):
    table = HistoryTable(spark, output)
    batches = [
        [entry(1, seconds=5), entry(2, loss=1.0)],
        [entry(1, loss=7.0), entry(2, seconds=9, loss=2.0)],
    ]
    for batch in batches * 2:
        table.merge(made_up.make_df(spark, "metric_history", batch))
    assert sorted(map(tuple, table.read().select("batch_id", "loss").collect())) == [
        (1, None),
        (2, 2.0),
    ]
