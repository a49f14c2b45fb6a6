"""Tests for jobs on real directory trees. All files, including the corrupt ones, are synthetic."""

import gzip
import json
import logging
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from inkstream.formats import png
from inkstream.sources import tree
from inkstream.sources.tree import read_tree, write_tree
from inkstream.storage.folders import resolve_arrow_path, qualify_path
from tests.support import made_up, plain
from tests.support.imageio import ImageIO

SAMPLE_PNG = made_up.make_glyph_png(0)
FILES = {
    "train/A/_first.png": (made_up.make_glyph_png(1), "ok"),
    "train/A/kopié 𝒵 a+b#1%.gz": (made_up.make_glyph_png(2), "ok"),
    "train/#/.hidden": (made_up.make_glyph_png(3), "ok"),
    "train/0/zero.png": (made_up.make_glyph_png(4), "ok"),
    "test/&/only.png": (made_up.make_glyph_png(5), "ok"),
    "train/A/empty.png": (b"", "unreadable"),
    "train/A/cut.png": (SAMPLE_PNG[:-1], "unreadable"),
    "train/%23/a.png": (SAMPLE_PNG, "unknown_class"),
    "train/_old/a.png": (b"no image", "unknown_class"),
    "train/stray.png": (SAMPLE_PNG, "misplaced"),
    "train/A/deep/deeper/a.png": (SAMPLE_PNG, "misplaced"),
}


@pytest.fixture(scope="module")
def top(spark, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("tables") / "image_files"
    rows = [{"path": path, "content": content} for path, (content, _) in FILES.items()]
    write_tree(made_up.make_df(spark, "image_files", rows), str(root_dir))
    return root_dir


@pytest.fixture(scope="module")
def files(spark, top):
    return read_tree(spark, str(top))


def read_published_lines(archive, split):
    parts = sorted(
        Path(archive.folder, f"split={split}").rglob("part-*"),
        key=lambda part: int(part.parent.name[12:]),
    )
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def test_read_tree_returns_all_files_regardless_of_name(files):
    assert {row.path: row.content for row in files.collect()} == {
        path: content for path, (content, _) in FILES.items()
    }


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_default_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./models", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert qualify_path(spark, "/models/x") == "viewfs://cluster/models/x"
        assert qualify_path(spark, "file:///models/x") == "file:/models/x"
    finally:
        hadoop_conf.set("fs.defaultFS", original_default_fs)
    assert resolve_arrow_path(qualify_path(spark, "a b%20/c"))[1] == str(
        Path("a b%20/c").resolve()
    )


def test_directory_listing_uses_bounded_memory(tmp_path):
    (tmp_path / "deep").mkdir()
    for index in range(3000):
        (tmp_path / "deep" / f"{index:0100}").touch()
    tracemalloc.start()
    try:
        assert (
            sum(
                1
                for _ in tree._iter_entries(
                    *resolve_arrow_path(f"file:{tmp_path}"), "", recursive=True
                )
            )
            == 3000
        )
        assert tracemalloc.get_traced_memory()[1] < 30_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("path", ["../outside.png", "/absolute.png"])
def test_write_tree_rejects_paths_outside_root(spark, output, path):
    with pytest.raises(Exception, match="not a plain relative path"):
        write_tree(
            made_up.make_df(spark, "image_files", [{"path": path, "content": b""}]),
            output,
        )


def assert_lossless_compression(compressed, uncompressed):
    gzip_parts, raw_parts = (
        sorted(Path(archive.folder).rglob("part-*"))
        for archive in (compressed, uncompressed)
    )
    assert [gzip.decompress(part.read_bytes()) for part in gzip_parts] == [
        part.read_bytes() for part in raw_parts
    ]
    assert 3 * sum(part.stat().st_size for part in gzip_parts) < sum(
        part.stat().st_size for part in raw_parts
    )
