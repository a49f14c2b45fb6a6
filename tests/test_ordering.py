"""Test that block-partitioned running sums match a standard window without sending a hot key to a single task."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when, xxhash64

from inkstream.operators.ordering import Ordering
from inkstream.operators.samples import assign_batches, sample_per_group
from tests.support.compare import assert_rows_match
from tests.support.session import setting

pytestmark = pytest.mark.usefixtures("small_blocks")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data with sparse sort values, where key 7 has half of the rows and key 8 has a sixth."""
    row_id = col("id")
    key = (
        when(row_id % 2 == 0, 7).when(row_id % 3 == 0, 8).otherwise(row_id % 200 - 100)
    )
    value = when(row_id == 2000, math.nan).when(row_id % 7 != 0, row_id / 3)
    return spark.range(6000).select(
        row_id, key.alias("key"), xxhash64(row_id).alias("at"), value.alias("value")
    )


@pytest.mark.parametrize("key", ["key", None])
@pytest.mark.parametrize(
    ("outlined", "ordered"),
    [("true", "true"), ("at > 0", "true"), ("true", "abs(at) > 8e18")],
)
def test_running_sums_are_independent_of_block_boundaries(
    skewed, key, outlined, ordered
):
    df = skewed.filter(ordered)
    sum_exprs = {"step": lit(1), "total": col("value")}
    window = Window.partitionBy(key or lit(0)).orderBy("at")
    expected_df = df.withColumns(
        {
            name: F.sum(coalesce(expr, lit(0))).over(window)
            for name, expr in sum_exprs.items()
        }
    )
    assert_rows_match(
        Ordering(skewed.filter(outlined), key, ["at"]).running_sums(df, sum_exprs),
        expected_df,
        "id",
    )


def test_hot_key_is_split_across_partitions(spark, skewed):
    attributes_df = spark.range(-50, 9).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        ordering = Ordering(skewed, "key", ["at"])
        sums_df = ordering.running_sums(skewed, {"step": lit(1)}, attributes_df)
        for result_df in (sums_df, ordering.attach(skewed, attributes_df)):
            partition_ids = [
                row.task
                for row in result_df.withColumn("task", spark_partition_id()).collect()
            ]
            assert max(map(partition_ids.count, set(partition_ids))) < 600
            assert_rows_match(
                result_df.drop("step"), skewed.join(attributes_df, "key", "left"), "id"
            )


def test_names_are_ordered_by_code_point_across_blocks(spark):
    names = [
        f"{prefix}{i}"
        for prefix in ("Z", "a", "é", "ｚ", "𝒵", '"\\', " ")
        for i in range(19)
    ]
    df = spark.createDataFrame(
        [("train", name) for name in names], "root string, name string"
    )
    result = assign_batches(df, Ordering(df, "root", ["name"])).collect()
    expected = {name: (seq, *divmod(seq, 64)) for seq, name in enumerate(sorted(names))}
    assert {row.name: (row.seq, row.batch_id, row.pos) for row in result} == expected


def test_sample_per_group_has_exact_size_and_is_deterministic_per_seed(skewed):
    def collect_sample(df, seed):
        return {
            (row.key, row.id)
            for row in sample_per_group(df, ["key"], "id", 20, seed).collect()
        }

    sample = collect_sample(skewed, seed=1)
    for key, group_size in skewed.groupBy("key").count().collect():
        assert sum(sampled_key == key for sampled_key, _ in sample) == min(
            group_size, 20
        )
    assert (
        sample
        == collect_sample(skewed.repartition(5), seed=1)
        != collect_sample(skewed, seed=2)
    )
