"""Rule-based quality filtering for documents and their hosts. Uses only built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
)

from inkstream.functions.arrays import array_sum, bind
from inkstream.llm.frames import lookup, store
from inkstream.llm.text import (
    WORD_PATTERN,
    find_all,
    indices,
    null_to_empty,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Bounds on the prior's effective sample size in documents, regardless of the variance between hosts.
_PRIOR_STRENGTH_BOUNDS = (4.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the failure rate above which an entire host is rejected.

    Failing a base rule (length or word repetition) rejects the document. The other rules only count toward the host's
    failure rate, since tables and lists fail them occasionally while spam sites fail them on most pages.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure condition for each base rule, using the columns from ``compute_text_stats``."""
        return {
            "too_short": col("n_words") < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
        }

    def failures(self) -> dict[str, Column]:
        """Return the failure condition for every rule, including the base rules."""
        min_chars, max_chars = (
            length * col("n_words") for length in self.mean_word_length
        )
        return self.base_failures() | {
            "symbols": 100 * col("n_symbols")
            > self.max_symbol_percent * col("word_chars"),
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
            "word_length": ~col("word_chars").between(min_chars, max_chars),
        }


class BetaPrior(NamedTuple):
    """Beta prior on failure rates, parameterized by its mean and effective sample size in documents."""

    mean: float
    strength: float


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def compute_text_stats(text: Column | str, repeat_window: int = 8) -> Column:
    """Return a struct of the counts used by the quality rules. All counts are 0 for null or empty text.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by any repeated n-gram of
    ``repeat_window`` words.
    """

    def build_stats(tokens: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(tokens),
            "word_chars": F.length(concat_ws("", tokens)),
            "n_symbols": size(find_all(text, SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens, repeat_window),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    non_blank_lines = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        split_words(text),
        lambda tokens: bind(non_blank_lines, lambda lines: build_stats(tokens, lines)),
    )


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's ``doc_id``, ``host``, counts from ``compute_text_stats`` and quality check results.

    ``failed_rules`` lists the rules that failed, and ``base_failed`` is true if any of them is a base rule.
    ``host_failure_rate`` and ``host_rejected`` come from ``evaluate_hosts``. ``kept`` is true unless the document
    fails a base rule or its host is rejected.

    Null and empty texts fail as too short. Documents with a null host have a null host failure rate and are evaluated
    individually. Duplicate rows are all counted and returned, regardless of ID. Empty input returns an empty DataFrame.
    """
    stats = docs.select(
        "doc_id", host, compute_text_stats("text", rules.repeat_window)
    ).toDF("doc_id", "host", "counts")
    failed_rules = array(
        *(when(condition, name) for name, condition in rules.failures().items())
    )
    checked_docs = store(stats.select("doc_id", "host", "counts.*")).withColumns(
        {
            "failed_rules": array_compact(failed_rules),
            "base_failed": greatest(*rules.base_failures().values()),
        }
    )
    hosts = evaluate_hosts(checked_docs, rules.max_host_failure_rate)
    host_results = hosts.select("host", struct("failure_rate", "rejected"))
    host_rejected = coalesce("verdict.rejected", lit(False))
    return lookup(
        checked_docs, col("host"), host_results, "verdict", col("doc_id")
    ).select(
        *checked_docs.columns,
        col("verdict.failure_rate").alias("host_failure_rate"),
        host_rejected.alias("host_rejected"),
        (~col("base_failed") & ~host_rejected).alias("kept"),
    )


def evaluate_hosts(checked_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate documents with ``host`` and ``failed_rules`` columns into one row per non-null host.

    ``failure_rate`` is the posterior mean given ``n_failed`` out of ``n_docs``, using a prior fitted on all hosts so
    that a few bad pages do not get a small host rejected. ``rejected`` is true if the rate is strictly greater than
    ``max_failure_rate``.
    """
    aggregations = count("*").alias("n_docs"), count_if(size("failed_rules") > 0).alias(
        "n_failed"
    )
    hosts = store(
        checked_docs.filter(isnotnull("host")).groupBy("host").agg(*aggregations)
    )
    prior = fit_prior(hosts)
    rate = (col("n_failed") + prior.mean * prior.strength) / (
        col("n_docs") + prior.strength
    )
    return hosts.withColumns(
        {"failure_rate": rate, "rejected": rate > max_failure_rate}
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to per-host ``n_failed`` and ``n_docs`` using the method of moments.

    Hosts are weighted equally so that a large host cannot dominate the prior. Sampling variance is subtracted first
    to estimate the true variance between hosts.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, sampling_noise = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or sampling_noise >= 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return BetaPrior(
        mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    )


def _count_repeated_words(tokens: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts, lambda s, i: least(get(starts, i + 1) - s, lit(ngram_size))
            ),
            "int",
        )

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            bind(bind(sort_array(indexed), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    def ngram_at(start: Column) -> Column:
        return concat_ws(" ", *(tokens[start + offset] for offset in range(ngram_size)))

    return bind(
        transform(indices(size(tokens) - (ngram_size - 1)), ngram_at), count_repeats
    )
