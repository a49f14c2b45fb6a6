"""Tests for SimHash grouping and the Gray index against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from inkstream.llm import queries
from inkstream.llm.components import connected_components
from inkstream.llm.gray_index import GrayIndex, find_close_pairs, gray_rank
from inkstream.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_doc,
    make_docs_df,
    make_docs,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows_match


def reference_fingerprint(text):
    tokens = [token.encode().lower() for token in split_words(text)]
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows):
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_ids[doc_id],
        }
        for doc_id in fingerprints
    ]


def make_clustered_fingerprints(count):
    """Generate 64-bit fingerprints, most of which differ from an earlier one by a few random bit flips."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.7
            else rng.getrandbits(64)
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


def hamming_distances(left, right):
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64))


def test_simhash_groups_matches_brute_force(spark, data_dir, documents):
    assert_rows_match(
        queries.simhash_groups(spark, data_dir),
        reference_duplicate_groups(documents),
        "doc_id",
    )


def test_gray_rank_follows_gray_code_order(spark):
    ranks = [0, 1, 2, 3, 77, 2**63 - 1, 2**63, 2**64 - 1]
    codes = (
        np.array([rank ^ rank >> 1 for rank in ranks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    actual = (
        spark.createDataFrame([(code,) for code in codes], "code long")
        .select(gray_rank(col("code")))
        .collect()
    )
    assert [row[0] + 2**63 for row in actual] == ranks


@pytest.mark.parametrize(
    ("sizes", "limit"), [((1, 1), 3), ((700, 300), 3), ((5, 513), 0), ((90, 90), 63)]
)
def test_find_close_pairs_matches_brute_force(sizes, limit):
    left, right = (
        np.random.default_rng(size).choice(
            make_clustered_fingerprints(900), size, replace=False
        )
        for size in sizes
    )
    searches = (
        find_close_pairs(left, right, limit, half_mask)
        for half_mask in (-(2**32), 2**32 - 1)
    )
    actual = {
        pair
        for search in searches
        for i, j in search
        for pair in zip(i.tolist(), j.tolist())
    }
    assert sorted(actual) == list(
        map(tuple, np.argwhere(hamming_distances(left, right) <= limit).tolist())
    )


@pytest.mark.usefixtures("no_broadcast", "small_blocks")
def test_multilevel_index_prunes_most_page_pairs_and_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(3000)
    index = GrayIndex(
        spark.createDataFrame(
            [(value,) for value in fingerprints.tolist()], "fingerprint long"
        ),
        page_size=8,
    )
    assert index.page_pairs(3).count() < 0.25 * (index.pages.count() / 2) ** 2
    expected = reference_connected_components(
        fingerprints.tolist(),
        fingerprints[
            np.argwhere(hamming_distances(fingerprints, fingerprints) <= 3)
        ].tolist(),
    )
    assert (
        reference_connected_components(fingerprints.tolist(), index.links(3).collect())
        == expected
    )


def test_connected_components_merges_path_and_star_graphs_across_tasks(spark):
    path = random.Random(1).sample(range(-100, 100), 120)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1100)),
        (7000, 7000),
        (7001, 7002),
    ] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=60
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    base = generate_text(0, 2000)
    rows = (
        make_docs(
            [
                base,
                base.upper(),
                *(f"{base} extra{i}" for i in range(20)),
                "A b",
                "a  B",
                "É",
                "é",
            ]
        )
        + EDGE_CASE_ROWS
    )
    component_ids = {row["component_id"] for row in reference_duplicate_groups(rows)}
    assert len(component_ids) < len(rows) - 20
    docs_df = make_docs_df(spark, rows + DUPLICATE_ID_ROWS + rows[:2])
    deduplicated_df = drop_near_duplicates(docs_df, SimHashConfig(page_size=4))
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*component_ids, 900, None, None]
    )


@pytest.mark.parametrize(("step", "partitions"), [(1, 1), (-1, 4)])
def test_keeps_one_row_per_group_when_different_texts_share_an_id(
    spark, step, partitions
):
    first_text, second_text, third_text = (generate_text(seed, 80) for seed in range(3))
    expected = [
        make_doc(1, first_text),
        make_doc(5, second_text),
        make_doc(5, third_text),
    ]
    rows = [
        make_doc(5, first_text),
        make_doc(5, second_text, source="b"),
        *expected,
        make_doc(7, third_text),
    ]
    deduplicated_df = drop_near_duplicates(
        make_docs_df(spark, rows[::step], partitions)
    ).select(*rows[0])
    assert sorted(map(tuple, deduplicated_df.collect())) == sorted(
        tuple(row.values()) for row in expected
    )


def test_rows_with_null_doc_id_inherit_group_component_id(spark):
    docs_df = make_docs_df(
        spark,
        [
            make_doc(None, "same"),
            make_doc(4, "same"),
            make_doc(4, "same"),
            make_doc(None, "alone"),
        ],
    )
    group_counts = Counter(
        (row.doc_id, row.component_id)
        for row in group_near_duplicates(docs_df).collect()
    )
    assert group_counts == {(None, 4): 1, (4, 4): 2, (None, None): 1}


def test_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
