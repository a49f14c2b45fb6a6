"""Test that stored tables remain consistent across failures, batch replays and reruns."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lit, raise_error

from inkstream.storage.folders import materialize, get_shared_folder, temporary_table
from inkstream.storage.tables import KeyedTable, VersionedTable

SCHEMA = "key bigint, value int"


def rows(spark, keys, value):
    return spark.range(keys.start, keys.stop, 1, 1).select(
        col("id").alias("key"), lit(value).alias("value")
    )


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_unwritten_table_is_empty(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"])
    assert (table.read().columns, content(table)) == (["key", "value"], [])


def test_append_is_idempotent_for_replayed_batch(spark, output):
    for batch_id in (0, 1, 1):
        VersionedTable(spark, output, SCHEMA).append(
            rows(spark, range(1), batch_id), batch_id
        )
    assert content(VersionedTable(spark, output, SCHEMA)) == [(0, 0), (0, 1)]


def test_read_ignores_failed_and_uncommitted_writes(spark, output):
    table = VersionedTable(spark, output, SCHEMA)
    committed_version = table.replace(rows(spark, range(2), 1))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            rows(spark, range(2), 2).withColumn(
                "value", raise_error(lit("made-up failure")).cast("int")
            )
        )
    uncommitted_path = f"{output}/version=000000000001-since-1-torn"
    shutil.copytree(
        committed_version.path,
        uncommitted_path,
        ignore=shutil.ignore_patterns("_SUCCESS"),
    )
    assert (
        content(table)
        == content(VersionedTable(spark, output, SCHEMA))
        == [(0, 1), (1, 1)]
    )
    table.replace(rows(spark, range(1), 3))
    assert content(VersionedTable(spark, output, SCHEMA)) == [(0, 3)]


def test_cleanup_removes_only_superseded_versions_from_current_run(spark, output):
    prior_run_version = VersionedTable(spark, output, SCHEMA).replace(
        rows(spark, range(1), 0)
    )
    table = VersionedTable(spark, output, SCHEMA)
    new_versions = [table.replace(rows(spark, range(1), value)) for value in (1, 2, 3)]
    table.discard(prior_run_version)
    assert [
        Path(version.path).exists() for version in (prior_run_version, *new_versions)
    ] == [True, False, True, True]
    assert [version.number for version in table.superseded()] == [0, 2]
    assert content(table) == [(0, 3)]


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"], max_versions=2)
    expected = {}
    base_versions = set()
    key_ranges = [
        range(900),
        range(2),
        range(1, 4),
        range(0),
        range(3, 5),
        range(4, 4000),
        range(9),
        range(1),
    ]
    for value, keys in enumerate(key_ranges):
        rows_per_key = 1 + value % 2
        table.upsert(
            rows(spark, keys, value).withColumn(
                "copy", explode(lit(list(range(rows_per_key))))
            )
        )
        expected |= {key: [(key, value)] * rows_per_key for key in keys}
        assert content(KeyedTable(spark, output, SCHEMA, ["key"])) == sorted(
            sum(expected.values(), [])
        )
        assert len(table.versions()) <= 3
        base_versions.add(table.versions()[0].number)
    assert (
        len(base_versions) == 2
    ), "the oldest version is rewritten once, when the others have outgrown it"


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(folder in file for file in files)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3)) as temp_df:
        files = [Path(file.removeprefix("file:")) for file in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
