"""Tests for the token store: parity with full-text tokenization and Parquet file layout."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from inkstream.llm import queries
from inkstream.llm.encoding import CachingEncoder
from inkstream.llm.tokens import TokenLayout, TokenStore
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_docs_df,
    make_docs,
    generate_text,
)
from tests.support.compare import assert_rows_match, collect_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


def reference_encode(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    for row in sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            row["text"] or "",
        ),
    ):
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            2,
        ]
        yield {
            "doc_id": row["doc_id"],
            "start": offset,
            "n_tokens": len(token_ids),
            "token_ids": token_ids,
        }
        offset += len(token_ids)


@pytest.mark.usefixtures("small_blocks")
def test_token_index_matches_tokenizer(spark, data_dir, documents, tokenizer_file):
    expected = reference_encode(documents, tokenizer_file)
    expected = [
        row | {"ids_crc32": zlib.crc32(np.array(row["token_ids"], "<u4"))}
        for row in expected
    ]
    assert_rows_match(queries.token_index(spark, data_dir), expected, "doc_id")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    rng = random.Random(0)
    fragments = [
        *"    \n\t\r\x0b\x1c\x00\x7f\x85  　éàíЖ×😀語'.,!<1sl",
        "'s",
        "'ll",
        "the",
        "The",
        "<|endoftext|>",
    ]
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for count in (0, 1, 3000, 3000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(count)
        ]
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert (
            encoder.encode(pa.array(["skipped", *texts])[1:], 2).to_pylist() == expected
        )
    assert encoder.encode(pa.array(["", ""]), 2).to_pylist() == [[2], [2]]


def test_edge_case_rows_round_trip_in_order(spark, output, tokenizer_file):
    store = TokenStore(spark, output)
    store.write(
        make_docs_df(spark, EDGE_CASE_ROWS + DUPLICATE_ID_ROWS), tokenizer_file, 2
    )
    actual = collect_rows(store.index(col("token_ids")).orderBy("start"))
    assert actual == list(
        reference_encode(EDGE_CASE_ROWS + DUPLICATE_ID_ROWS, tokenizer_file)
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_enables_page_pruning(
    spark, output, tokenizer_file, encoding, stored_as
):
    rows = make_docs(generate_text(i, 100) for i in range(2400))
    store = TokenStore(spark, output)
    store.write(
        make_docs_df(spark, rows),
        tokenizer_file,
        2,
        TokenLayout(encoding, row_group_bytes=32 << 10, page_rows=8),
    )
    files = [pq.ParquetFile(file) for file in sorted(Path(output).glob("part-*"))]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(2400))
    column_metadata = files[0].metadata.row_group(0).column(2)
    assert (
        files[0].num_row_groups > 1
        and stored_as in column_metadata.encodings
        and column_metadata.has_offset_index
    )

    lookup_df = store.read().filter(col("doc_id") == 1234)
    assert [row.token_ids for row in lookup_df.collect()] == [
        next(reference_encode([rows[1234]], tokenizer_file))["token_ids"]
    ]
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 8


def test_empty_input(spark, output, tokenizer_file):
    store = TokenStore(spark, output)
    store.write(make_docs_df(spark, []), tokenizer_file, 2)
    assert store.index().collect() == []
