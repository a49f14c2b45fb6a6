"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    isnotnull,
    length,
    row_number,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from inkstream.functions.arrays import typed_literal
from inkstream.llm.frames import store, unpack
from inkstream.session import prepare_session

UNDETERMINED = "und"

_MAX_MODEL_BYTES = 64 << 20
# Replace non-letter ASCII characters with spaces, since they carry little language signal.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Compress in chunks, or back-references within a long text would outweigh the dictionary.
_CHUNK_BYTES = 2048
# Without compressible padding, a short text would be stored uncompressed under every dictionary.
_PADDING = bytes(64)
# Lazy matching finds every short word in the dictionary. The fast and optimal strategies skip many of them.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
    "hash_log": 15,
    "chain_log": 15,
}

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A Zstandard raw-content dictionary for each language."""

    dictionaries: Mapping[str, bytes]


def fit_languages(
    labeled_docs: DataFrame, sample_texts: int = 1000, dictionary_bytes: int = 32 << 10
) -> LanguageModel:
    """Build per-language dictionaries from ``text`` and ``lang``, skipping documents with no label or no letters.

    Each language is trained on at most ``sample_texts`` distinct texts, sampled by hash, so the result is independent
    of ids, duplicates and partitioning. Its dictionary holds the words with the highest document frequency, most
    frequent last, where back-references are cheapest. If there are no valid rows, the model is empty.
    """
    prepare_session(labeled_docs.sparkSession)
    valid_docs = labeled_docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    texts = valid_docs.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    max_languages = _MAX_MODEL_BYTES // dictionary_bytes
    counts = dict(
        texts.groupBy("lang").agg(count_distinct("draw")).take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"the dictionaries of more than {max_languages} languages are too large to broadcast"
        )

    sampling_rates = typed_literal(
        {lang: 2 * sample_texts / n for lang, n in counts.items()},
        "map<string, double>",
    )
    candidates = texts.filter(col("draw") <= sampling_rates[col("lang")]).distinct()
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = store(ranked.filter(col("rank") <= sample_texts))

    distinct_words_udf = arrow_udf(_extract_distinct_words, "array<binary>")
    doc_frequencies = (
        sample.select("lang", explode(distinct_words_udf("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("count"), length("word"), "word"
    )
    with_cumulative_bytes = doc_frequencies.withColumn(
        "filled", F.sum(length("word") + 1).over(frequency_window)
    )
    top_words = with_cumulative_bytes.filter(
        col("filled") - length("word") <= dictionary_bytes
    )
    entries = sort_array(
        collect_list(struct("filled", substring("word", 1, dictionary_bytes))),
        asc=False,
    )
    entries_by_lang = top_words.groupBy("lang").agg(entries).collect()
    return LanguageModel(
        {
            lang: b" ".join(word for _, word in rows)[-dictionary_bytes:]
            for lang, rows in entries_by_lang
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred`` (the language whose dictionary compresses the full ``text`` best), ``score`` and ``rejected``.

    The score is a margin from 0 to 1: the fraction of bytes saved over the runner-up. Predictions below ``min_margin``
    are rejected, as is typical of mixed-language, unknown-language and very short texts. Ties go to the first language
    in code point order, with score 0. A single-language model is compared against a no-dictionary baseline.

    Null texts and texts without letters are labeled ``und`` with score 0 and rejected, as are all texts if the model is
    empty. Rows are processed independently and no other column is read, so duplicates and null ids pass through.
    """
    prepare_session(docs.sparkSession)
    if sum(map(len, model.dictionaries.values())) > _MAX_MODEL_BYTES:
        raise ValueError("the dictionaries are too large to broadcast")
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(model.dictionaries)
    )

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _LanguageClassifier(broadcast_dictionaries.value)
        for texts in batches:
            predictions = map(classifier.choose, texts.to_pylist())
            rows = [
                (
                    (UNDETERMINED, 0.0, True)
                    if pred is None
                    else (*pred, pred[1] < min_margin)
                )
                for pred in predictions
            ]
            yield pa.array(rows, _PREDICTION_TYPE)

    # Mark the UDF nondeterministic so that a downstream filter does not make Spark compress every text twice.
    return unpack(
        docs,
        arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()(
            col("text").cast("string")
        ),
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self._languages = sorted(dictionaries)
        contents = [dictionaries[lang] for lang in self._languages] + [b""] * (
            len(dictionaries) == 1
        )
        self._compressors = [_build_compressor(content) for content in contents]
        self._overhead = len(_build_compressor(b"").compress(_PADDING))

    def choose(self, text: str | None) -> tuple[str, float] | None:
        """Return the best language and its margin, or ``None`` if the model is empty or the text has no letters."""
        if not self._languages or not text or not any(map(str.isalpha, text)):
            return None
        sizes = self._sizes(_tokenize(text))
        best_index = min(range(len(self._languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        margin = (min(sizes) - best_size) / max(min(sizes), 1)
        return self._languages[best_index], min(max(margin, 0.0), 1.0)

    def _sizes(self, words: list[bytes]) -> list[int]:
        content = b" ".join(words)
        chunk_size = math.ceil(len(content) / math.ceil(len(content) / _CHUNK_BYTES))
        chunks = [
            b" " + content[start : start + chunk_size] + b" " + _PADDING
            for start in range(0, len(content), chunk_size)
        ]
        return [
            sum(len(compressor.compress(chunk)) - self._overhead for chunk in chunks)
            for compressor in self._compressors
        ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    window_log = max((len(content) + 2 * _CHUNK_BYTES).bit_length(), 17)
    parameters = zstandard.ZstdCompressionParameters(
        window_log=window_log, write_content_size=0, **_COMPRESSION_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _tokenize(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()


def _extract_distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [sorted(set(_tokenize(text))) for text in texts.to_pylist()],
        pa.list_(pa.binary()),
    )
