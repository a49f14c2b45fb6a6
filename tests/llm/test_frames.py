"""Tests for the join helpers and array expressions shared by the operators."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from inkstream.llm.frames import lookup, prefilter_by_keys, salted_lookup
from inkstream.llm.text import locate_all, scan, split_word_chunks
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.support.session import physical_plan, setting


@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_lookup_preserves_rows_and_matches_null_keys(spark, join):
    df = spark.createDataFrame(
        [(1, "a", 0), (1, "a", 0), (2, None, 0), (None, "z", 0)],
        "id int, _key string, v int",
    )
    lookup_df = spark.createDataFrame(
        [("a", 10), (None, 20), ("unused", 30)], "k string, v int"
    )
    joined = join(df, col("_key"), lookup_df, "v", col("id"))
    expected = [(1, "a", 10), (1, "a", 10), (2, None, 20), (None, "z", None)]
    assert sorted(map(tuple, joined.collect()), key=str) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_large_lookup_skips_broadcast_and_salts_hot_key(spark):
    df = spark.range(4000).withColumn("k", col("id") % 1)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = lookup(
            df,
            col("k"),
            spark.range(3).toDF("k").withColumn("v", col("k") + 1),
            "v",
            col("id"),
        )
        partition_sizes = [
            n for _, n in joined.groupBy(spark_partition_id()).agg(F.sum("v")).collect()
        ]
        assert "Broadcast" not in physical_plan(joined)
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 2000


@pytest.mark.usefixtures("no_broadcast")
def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(50_000), col("id"), spark.range(0, 50_000, 10)
        ).collect()
    }
    assert matched_ids >= set(range(0, 50_000, 10)) and len(matched_ids) < 5050


def test_scan_computes_running_totals(spark):
    arrays = [list(range(n)) for n in (0, 1, 2, 3, 8, 9, 100)]
    actual = (
        spark.createDataFrame([(values,) for values in arrays], "v array<int>")
        .select(scan(col("v")))
        .collect()
    )
    assert [row[0] for row in actual] == [list(accumulate(values)) for values in arrays]


def test_match_offsets_use_code_points_and_word_chunks_round_trip(spark):
    df = spark.createDataFrame(
        [(text,) for text in [*EDGE_CASE_TEXTS, " 😀 ab\n\nc "]], "text string"
    )
    matches_col = locate_all(col("text"), "[a-z7]+")
    for text, matches, chunks in df.select(
        "text", matches_col, split_word_chunks("text")
    ).collect():
        assert [(m.start, m.end) for m in matches] == [
            m.span() for m in re.finditer("[a-z7]+", text or "")
        ]
        assert len(chunks) == len(split_words(text)) and "".join(chunks) == (
            text if chunks else ""
        )
