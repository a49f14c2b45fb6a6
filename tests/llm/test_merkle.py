"""Tests for Merkle trees against reference implementations based on hashlib and line multisets."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from inkstream.llm.merkle import (
    compare_trees,
    fingerprint_documents,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    DUPLICATE_ID_ROWS,
    make_doc,
    make_docs_df,
    make_docs,
    generate_text,
)
from tests.support.session import physical_plan

LINES = [generate_text(seed, 6) for seed in range(60)]


def reference_merkle_root(text):
    def hash_node(level, parts):
        return hashlib.sha256(":".join([level, *parts]).encode()).hexdigest()

    lines = (text or "").split("\n")
    sections = []
    leaves = []
    for line, next_line in zip(lines, [*lines[1:], "# end"]):
        leaves.append(hash_node("paragraph", [line]))
        if (
            re.match(r"#{1,6}\s", next_line)
            or not line.strip(" \t\r\x0b\x0c")
            or leaves[-1][0] in "01"
        ):
            sections.append(hash_node("section", leaves))
            leaves = []
    return hash_node("document", sections)


def reference_similarity(old, new):
    old_counts, new_counts = (Counter((text or "").split("\n")) for text in (old, new))
    return (
        2
        * sum(len(line) + 1 for line in (old_counts & new_counts).elements())
        / (len(old or "") + len(new or "") + 2)
    )


def test_root_hashes_match_iff_texts_match(spark):
    texts = [
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "a:b",
        "a\n# Title\nb\n\nc",
        "\n".join(LINES * 300),
    ]
    docs = fingerprint_documents(
        make_docs_df(spark, make_docs(texts) + EDGE_CASE_ROWS + DUPLICATE_ID_ROWS)
    )
    rows = docs.select("text", "fingerprint").collect()
    assert len(rows) == len(texts + EDGE_CASE_ROWS + DUPLICATE_ID_ROWS)
    assert all(fingerprint == reference_merkle_root(text) for text, fingerprint in rows)
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert not re.search("Python|Pandas|MapInArrow", physical_plan(docs))


def test_tree_diff_contains_exactly_the_edited_paragraphs(spark):
    rng = random.Random(0)
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        ("a\n" * 9000, "a\n" * 9002),
        ("😀\nb", "😀\nb"),
    ]
    for _ in range(40):
        old = rng.choices(LINES, k=50)
        retained_lines = [line for line in old if rng.random() < 0.9]
        new = [
            rng.choice(LINES) if rng.random() < 0.1 else line for line in retained_lines
        ]
        pairs.append(("\n".join(old), "😀\n" + "\n".join(new)))
    diff_col = compare_trees(build_merkle_tree("old"), build_merkle_tree("new"))
    for old, new, edits in (
        spark.createDataFrame(pairs, "old string, new string")
        .select("*", diff_col)
        .collect()
    ):
        old_counts, new_counts = (
            Counter((text or "").split("\n")) for text in (old, new)
        )
        assert (
            Counter((old or "")[start:end] for start, end in edits.removed)
            == old_counts - new_counts
        )
        assert (
            Counter((new or "")[start:end] for start, end in edits.added)
            == new_counts - old_counts
        )
        assert edits.likeness == pytest.approx(reference_similarity(old, new))


def test_insertion_changes_only_its_own_section(spark):
    old, new = (
        build_merkle_tree(lit("\n".join(lines)))["sections"]["hash"]
        for lines in (LINES, ["inserted", *LINES])
    )
    old_hashes, new_hashes = spark.range(1).select(old, new).first()
    assert len(old_hashes) > 3 and len(set(old_hashes) - set(new_hashes)) <= 1


def test_locate_edits_diffs_snapshots_without_text_column(spark):
    old = [
        make_doc(1, "a\nb"),
        make_doc(1, "a\nb"),
        make_doc(2, "same"),
        make_doc(3, "gone"),
        make_doc(None, "x"),
        make_doc(5, None),
    ]
    new = [
        make_doc(1, "a\nc"),
        make_doc(2, "same"),
        make_doc(4, "new"),
        make_doc(5, ""),
    ]
    edits = locate_edits(
        *(
            fingerprint_documents(make_docs_df(spark, rows)).drop("text")
            for rows in (old, new)
        )
    )
    actual = {
        row.doc_id: (row.likeness, *map(tuple, row.removed)) for row in edits.collect()
    }
    assert actual == {1: (0.5, (2, 3)), 3: (0, (0, 4)), 4: (0, (0, 0))}


def test_empty_input(spark):
    assert fingerprint_documents(make_docs_df(spark, [])).collect() == []
