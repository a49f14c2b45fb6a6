"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from inkstream.plans import evaluation, history, messages, prediction, tensors
from inkstream.sources.tables import Tables
from tests.support.session import physical_plan, setting


@pytest.mark.parametrize(
    "query", [evaluation.costliest_errors, evaluation.examples_per_class]
)
def test_top_k_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", physical_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.batch_metrics,
        evaluation.confusion_matrix,
        history.best_epoch,
        messages.message_decode,
    ],
)
def test_relational_queries_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, data_dir, query
):
    plan = physical_plan(query(spark, data_dir))
    assert not re.search(
        "Python|Arrow|SinglePartition|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize("query", [prediction.model_score, tensors.transform_chain])
def test_per_image_queries_avoid_shuffle_with_enough_input_splits(
    spark, data_dir, query
):
    with setting(spark, "spark.sql.files.openCostInBytes", "1"):
        plan = physical_plan(query(spark, data_dir))
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1


def test_split_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "EqualTo(split,test)" in physical_plan(
        Tables(spark, data_dir).spread("glyph_samples", split="test")
    )
