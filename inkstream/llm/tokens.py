"""Store token ids as Parquet list columns, laid out for point lookups and metadata-only reads."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, regexp_extract

from inkstream.llm.encoding import shared_encoder
from inkstream.llm.text import null_to_empty
from inkstream.operators.ordering import Ordering
from inkstream.operators.tasks import get_shuffle_partitions
from inkstream.session import prepare_session

SCHEMA = "doc_id bigint, n_tokens bigint, token_ids array<int>"

_MAX_TOKENIZER_BYTES = 64 << 20


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout settings: token id encoding (``dictionary`` or ``delta``) and row group and page sizes.

    The file statistics and page index store the ``doc_id`` range of every row group and page. Files are sorted by
    ``doc_id``, so reading a few documents decodes only the pages that contain them.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding: {self.encoding!r}")

    def options(self) -> dict[str, object]:
        """Return the Spark Parquet writer options. Format v2 delta-encodes integers when no dictionary is used."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class TokenStore:
    """A folder of Parquet files with one row per document, in ascending order of ``doc_id``. See ``SCHEMA``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        prepare_session(spark)
        self.spark, self.folder = spark, str(folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        layout: TokenLayout = TokenLayout(),
    ) -> None:
        """Tokenize each document in full, append ``eos_id``, and write the store. The folder must not exist yet.

        ``tokenizer_file`` is a ``tokenizers`` JSON file that only the driver needs to access. No special tokens
        are added. Null or empty text produces only ``eos_id``. Duplicate rows are preserved. Null document ids
        sort first, and ties are broken by text. Empty input produces an empty store.
        """
        tokenizer_path = Path(tokenizer_file)
        if tokenizer_path.stat().st_size > _MAX_TOKENIZER_BYTES:
            raise ValueError(f"{tokenizer_path} is too large to broadcast")
        tokenizer_broadcast = self.spark.sparkContext.broadcast(
            tokenizer_path.read_text(encoding="utf-8")
        )

        def tokenize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                token_ids = shared_encoder(tokenizer_broadcast.value).encode(
                    batch["text"], eos_id
                )
                columns = [
                    batch["doc_id"],
                    token_ids.value_lengths().cast(pa.int64()),
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "token_ids"])

        texts_df = docs.select(
            col("doc_id").cast("long"), null_to_empty("text").alias("text")
        )
        sorted_df = texts_df.repartitionByRange(
            get_shuffle_partitions(self.spark), "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        sorted_df.mapInArrow(tokenize_batches, SCHEMA).write.options(
            **layout.options()
        ).parquet(self.folder)

    def read(self) -> DataFrame:
        """Read the store. Filters on ``doc_id`` skip row groups and pages; token ids are decoded only if selected."""
        return self.spark.read.schema(SCHEMA).parquet(self.folder)

    def index(self, *extra_cols: Column) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` and ``n_tokens``, plus ``extra_cols`` computed from its row.

        ``start`` is the document's global token offset in file order, computed from the metadata columns alone.
        """
        part_number = (
            regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
            .cast("long")
            .alias("_part")
        )
        position_cols = (
            part_number,
            col("_metadata.file_name").alias("_file"),
            col("_metadata.row_index").alias("_row"),
        )
        docs_df = self.read().select(*position_cols, "doc_id", "n_tokens", *extra_cols)
        offsets_df = Ordering(docs_df, None, docs_df.columns[:3]).running_sums(
            docs_df, {"_end": col("n_tokens")}
        )
        return offsets_df.select(
            "doc_id",
            (col("_end") - col("n_tokens")).alias("start"),
            *docs_df.columns[4:],
        )


def ids_crc32(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of token ids as little-endian 32-bit integers, so readers can verify a document."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = np.concatenate(
            [[0], np.cumsum(id_lists.value_lengths().to_numpy())]
        ).tolist()
        return pa.array(
            [zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "bigint")(token_ids)
