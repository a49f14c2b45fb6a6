"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "_key _salt _fields _quota _fate _revealing key value count size draw term digest spans score x_1".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed,
    num_words,
    syllables=("th", "er", "on", "an", "ing", "ed", "sh", "ou", "wh", "ly", "ble"),
):
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_doc(doc_id, text, source="a", lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_docs(texts, **columns):
    return [make_doc(doc_id, text, **columns) for doc_id, text in enumerate(texts)]


def make_docs_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    table = pa.Table.from_pylist(list(rows), SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "a b c 😀 İß ΟΔΟΣ\x00\x1c",
    "x" * 200_000,
    "7 " * 30_000,
]
EDGE_CASE_ROWS = [
    *(
        make_doc(-100 - i, text, source=None, lang=None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    make_doc(2**63 - 1, generate_text(-1, 30_000), source=""),
    make_doc(-(2**63), generate_text(-2, 60), source="😀"),
]
DUPLICATE_ID_ROWS = [make_doc(900, generate_text(-3, 70))] * 3 + [
    make_doc(None, generate_text(-4, 70)),
    make_doc(None, None, None, None),
]
