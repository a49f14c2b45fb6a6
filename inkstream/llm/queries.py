"""Predefined queries that each run one operator, with production settings, on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from inkstream.llm.frames import lookup, store
from inkstream.llm.identifiers import IDENTIFIERS
from inkstream.llm.language import fit_languages, identify_languages
from inkstream.llm.mixing import cyclic_weights, plan_mix
from inkstream.llm.packing import pack_documents
from inkstream.llm.privacy import TERM_KIND, sanitize
from inkstream.llm.quality import evaluate_documents
from inkstream.llm.simhash import group_near_duplicates
from inkstream.llm.text import digest
from inkstream.llm.tokens import TokenStore, ids_crc32
from inkstream.llm.warc import payload_digest, read_warc, resolve_revisits, write_warc
from inkstream.operators.tasks import spread
from inkstream.session import prepare_session
from inkstream.storage.folders import create_scratch_folder

# Weights 5, 2 and 1 are assigned round-robin. The mix targets 1.5x the corpus size, with at most 2 epochs per source.
MIX_CONFIG = {"weighting": cyclic_weights((5, 2, 1)), "budget": 1.5, "max_epochs": 2.0}
# File name within the tokenizer directory, and the end-of-document token ID.
TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def read_table(
    spark: SparkSession, folder: str, name: str = "documents", key: str = "doc_id"
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with enough partitions to use all cores."""
    prepare_session(spark)
    return spread(spark.read.parquet(f"{folder}/{name}.parquet"), key)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and its source's target size."""
    plan = plan_mix(read_table(spark, sf_dir), **MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back with the fault-tolerant reader and summarize each record."""
    pages = read_table(spark, sf_dir, "pages", "page_id")
    folder = create_scratch_folder(spark, "warc")
    write_warc(pages, f"{folder}/archives")
    summary = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": payload_digest("payload"),
    }
    records = resolve_revisits(
        read_warc(spark, f"{folder}/archives", f"{folder}/gaps", summary), *summary
    )
    return records.select("page_id", *summary, "record_type", "refers_to")


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return text statistics and quality check results for each document, using its source as the host."""
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = evaluate_documents(read_table(spark, sf_dir))
    return results.select(
        "doc_id",
        *stat_cols,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, a hash of their spans, and all spans as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    return sanitize(read_table(spark, sf_dir)).select(
        "doc_id",
        *(count_spans(identifier.kind) for identifier in IDENTIFIERS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, splitting long ones, and return each chunk's placement.

    Near duplicates never share a sequence. Their ``cluster`` is the smallest text digest in their SimHash group.
    """
    docs = read_table(spark, sf_dir).select("doc_id", "source", "text")
    text_key = lower(F.hex(digest("text")))
    # Key by text digest, since document IDs may be null or duplicated.
    groups = group_near_duplicates(docs.withColumn("doc_id", text_key))
    cluster_map = store(
        groups.filter(col("doc_id") != col("component_id"))
        .select("doc_id", "component_id")
        .distinct()
    )
    clustered = lookup(docs, text_key, cluster_map, "leader", col("doc_id"))
    return pack_documents(clustered, cluster=coalesce("leader", text_key)).drop(
        "digest"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_index(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token IDs, then read back each document's location and token ID checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    token_store = TokenStore(spark, f"{create_scratch_folder(spark, 'tokens')}/store")
    token_store.write(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path, END_ID
    )
    return token_store.index(ids_crc32("token_ids").alias("ids_crc32"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds of the corpus and flagging the rest as held out."""
    docs = read_table(spark, sf_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
