"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. All stages except the last
return only the document ``COLUMNS``, dropping any others. Empty input produces empty output.
Run ``python corpus_pipeline.py TABLES OUTPUT`` to write the sequences.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from inkstream.llm.frames import store
from inkstream.llm.language import fit_languages, identify_languages
from inkstream.llm.mixing import plan_mix, repeat_documents
from inkstream.llm.packing import assemble_sequences, pack_documents
from inkstream.llm.privacy import sanitize
from inkstream.llm.queries import MIX_CONFIG, read_table
from inkstream.llm.simhash import drop_near_duplicates
from inkstream.session import create_session, prepare_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently assigned to one of the corpus's labelled languages.

    Texts that are null, empty, contain no letters or tie between languages are dropped, as are all rows of an
    unlabelled corpus. Nulls in other columns and duplicate rows are preserved.
    """
    return (
        identify_languages(docs, fit_languages(docs))
        .filter(~col("rejected"))
        .select(COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates.

    Texts without words form a single group. Duplicate rows are reduced to one, but all rows with a null id are kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def sanitize_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and terms that could reveal them, then recompute ``n_chars``.

    All rows are preserved, including duplicates. Null texts and texts with nothing to redact are unchanged.
    """
    prepare_session(spark)
    text = col("sanitized")
    return (
        sanitize(docs)
        .withColumns({"text": text, "n_chars": length(text).cast("long")})
        .select(COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion. Copies keep the original document id.

    A null source is treated as its own source, null and empty texts have zero weight, and rows with the same id
    are sampled together.
    """
    prepare_session(spark)
    return repeat_documents(plan_mix(docs, **MIX_CONFIG)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, each with no duplicate text and at most four chunks per source.

    Long texts are split and all duplicate rows are packed. Texts without words use no space. Ties are broken by id.
    """
    return assemble_sequences(pack_documents(docs), docs)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", sanitize_personal_data),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    run(create_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
