"""Tests for sequence packing, using a brute-force best-fit reference and text round trips."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from inkstream.llm import queries
from inkstream.llm.packing import (
    BestFitPacker,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    SCHEMA,
    make_doc,
    make_docs_df,
    generate_text,
    split_words,
)
from tests.support.compare import collect_rows


def assert_packed(placements, rows, config):
    """Assert that each word is placed exactly once and all bin constraints hold. Return the number of bins."""
    expected = Counter(
        (row["doc_id"], start, min(size - start, config.capacity))
        for row, size in ((row, len(split_words(row["text"]))) for row in rows)
        for start in range(0, size or 1, config.capacity)
    )
    assert (
        Counter(
            (piece["doc_id"], piece["start"], piece["length"]) for piece in placements
        )
        == expected
    )
    bins = defaultdict(list)
    for piece in placements:
        bins[piece["bin_id"]].append(piece)
    assert not any(piece["length"] for piece in bins.pop(None, []))
    for pieces in bins.values():
        bin_size = 0
        for piece in sorted(pieces, key=lambda piece: piece["offset"]):
            assert piece["offset"] == bin_size
            bin_size += piece["length"]
        assert bin_size <= config.capacity and len(
            {piece["cluster"] for piece in pieces}
        ) == len(pieces)
        assert (
            max(Counter(piece["source"] for piece in pieces).values())
            <= config.max_per_source
        )
    return len(bins)


def test_query_packs_all_words_with_high_utilization(spark, data_dir, documents):
    num_bins = assert_packed(
        collect_rows(queries.packed_pieces(spark, data_dir)), documents, PackingConfig()
    )
    assert (
        sum(len(split_words(row["text"])) for row in documents)
        > 0.97 * num_bins * PackingConfig.capacity
    )


def test_query_separates_near_duplicates_regardless_of_id(spark, tmp_path):
    text = generate_text(1, 600)
    rows = [
        make_doc(1, text),
        make_doc(2, f"{text} more"),
        make_doc(None, text.upper()),
        make_doc(1, generate_text(2, 100)),
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "documents.parquet")
    assert (
        assert_packed(
            collect_rows(queries.packed_pieces(spark, str(tmp_path))),
            rows,
            PackingConfig(),
        )
        == 3
    )


@pytest.mark.parametrize("max_per_source", [1, 2, 50])
def test_packer_selects_best_fit_compatible_bin(max_per_source):
    rng = random.Random(max_per_source)
    packer = BestFitPacker(100, max_per_source)
    bins = defaultdict(list)
    for _ in range(600):
        length, source, cluster = (
            rng.randint(1, 60),
            rng.choice([0, 0, 1, 2, 70]),
            rng.randrange(9),
        )
        bin_sizes = {
            bin_id: sum(piece[0] for piece in pieces)
            for bin_id, pieces in bins.items()
            if sum(piece[1] == source for piece in pieces) < max_per_source
            and all(p[2] != cluster for p in pieces)
        }
        best_size = max(
            (size for size in bin_sizes.values() if size + length <= 100), default=0
        )
        bin_id, offset = packer.place(length, 1 << source, 1 << cluster)
        assert offset == best_size and (
            bin_sizes[bin_id] == best_size if best_size else bin_id == len(bins)
        )
        bins[bin_id].append((length, source, cluster))


def test_packing_edge_cases_and_skewed_cluster_is_partition_invariant_and_round_trips(
    spark,
):
    rows = [
        make_doc(i, f" {generate_text(i, 5 + i)}\n", "ab"[i % 2]) for i in range(100)
    ] + [make_doc(7000, "hot copy")] * 4200
    rows, config = rows + EDGE_CASE_ROWS + DUPLICATE_ID_ROWS, PackingConfig(
        capacity=500, max_per_source=2, shard_pieces=300
    )
    placements = pack_documents(make_docs_df(spark, rows), config)
    actual = collect_rows(placements)
    assert_packed(actual, rows, config)
    assert sorted(map(str, actual)) == sorted(
        map(
            str,
            collect_rows(pack_documents(make_docs_df(spark, rows[::-1], 7), config)),
        )
    )
    assert sorted(piece["copy"] for piece in actual if piece["doc_id"] == 7000) == list(
        range(4200)
    )
    assert (
        max(
            Counter(
                piece["bin_id"] >> 24 for piece in actual if piece["length"]
            ).values()
        )
        < 400
    )

    pieces_by_doc = defaultdict(dict)
    for sequence in collect_rows(
        assemble_sequences(placements, make_docs_df(spark, rows), config)
    ):
        assert [len(split_words(text)) for text in sequence["texts"]] == sequence[
            "lengths"
        ]
        for doc_id, start, text in zip(
            sequence["doc_ids"], sequence["starts"], sequence["texts"]
        ):
            pieces_by_doc[doc_id][start] = text
    rebuilt = {
        doc_id: "".join(text for _, text in sorted(pieces.items()))
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert rebuilt == {
        row["doc_id"]: row["text"] for row in rows if split_words(row["text"])
    }


def test_custom_size_and_cluster_columns(spark):
    docs = make_docs_df(
        spark,
        [make_doc(i, "same", lang="twins" if i < 2 else None) for i in range(4)]
        + [make_doc(9, None)],
    )
    placements = pack_documents(docs, size=col("n_chars"), cluster=col("lang"))
    assert {row.doc_id: row.bin_id for row in placements.collect()} == {
        0: 0,
        1: 1,
        2: 0,
        3: 0,
        9: None,
    }


def test_empty_input(spark):
    assert (
        assemble_sequences(
            pack_documents(make_docs_df(spark, [])), make_docs_df(spark, [])
        ).collect()
        == []
    )
