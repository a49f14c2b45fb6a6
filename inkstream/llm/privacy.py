"""Information-theoretic sanitization, based on Sánchez and Batet (2016). Uses only built-in DataFrame functions.

Masking an identifier is not enough if it can be inferred from context. A protected entity c has information content
IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log(p(c | t) / p(c)). Both are estimated from the corpus.
A term above the disclosure threshold is generalized to its stem, or redacted if the stem also exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from inkstream.functions.arrays import bind
from inkstream.llm.frames import (
    lookup,
    prefilter_by_keys,
    store,
    unpack,
    unique_column_name,
)
from inkstream.llm.identifiers import IDENTIFIERS, Identifier
from inkstream.llm.text import digest, find_all, locate_all, scan, with_substrings

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"

_STEM_SUFFIX = "*"


@dataclass(frozen=True)
class PrivacyPolicy:
    """Identifiers to protect and the disclosure threshold for revealing terms.

    A term and an entity co-occur if they appear anywhere in the same document. The term reveals the entity if it
    discloses more than ``max_disclosure`` of the entity's information content. A stem is the first ``stem_length``
    characters of a term.
    """

    identifiers: Sequence[Identifier] = IDENTIFIERS
    max_disclosure: float = 0.98
    stem_length: int = 3


def sanitize(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Redact PII, adding the detected ``spans`` and the ``sanitized`` text to each document.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets, and a ``replacement``. Identifiers are listed
    first, by kind and start, and are masked as ``[kind]``. Revealing terms follow with kind ``term`` and are replaced
    everywhere, even in texts that do not mention the entity. Overlapping spans use the replacement of the earliest
    span, with ties going to the longest.

    Null texts have no spans and stay null, and texts without spans are unchanged. Duplicate rows each count toward
    the probabilities. IDs may be null or duplicated. Empty input returns an empty DataFrame.
    """
    disclosures = _compute_disclosures(
        docs,
        store(_deduplicate_equivalent_entities(_find_entity_mentions(docs, policy))),
        policy,
    )
    revealing_terms = store(
        disclosures.groupBy("term").agg(F.max("disclosure").alias("disclosure"))
    )
    terms = docs.select(digest("text").alias("digest"), "text").select(
        "digest", _explode_terms(policy)
    )
    terms = prefilter_by_keys(terms, col("term"), revealing_terms.select("term"))
    matches = lookup(
        terms, col("term"), revealing_terms, "disclosure", col("digest")
    ).filter(isnotnull("disclosure"))
    terms_by_digest = store(
        matches.groupBy("digest").agg(collect_set("term").alias("terms"))
    )

    def build_result(spans: Column) -> Column:
        return struct(
            spans.alias("spans"), _replace(col("text"), spans).alias("sanitized")
        )

    terms_col = unique_column_name(docs, "_revealing")
    joined = lookup(docs, digest("text"), terms_by_digest, terms_col, col("doc_id"))
    return unpack(
        joined,
        bind(_find_redaction_spans(col("text"), col(terms_col), policy), build_result),
    ).drop(terms_col)


def find_revealing_terms(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Audit a corpus, returning the ``disclosure`` for each ``entity`` and lowercase ``term`` that reveals it.

    Disclosure is PMI / IC, with probabilities estimated over all documents. It is 1 for a term that only occurs with
    the entity, so even an entity mentioned in a single text is revealed by every term unique to that text.
    An entity that appears in every document has no information content and no revealing terms. Stems end in ``*``.
    """
    return _compute_disclosures(docs, _find_entity_mentions(docs, policy), policy)


def _find_entity_mentions(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return one row per ``entity`` and ``digest`` of a text mentioning it, with that text's number of ``copies``."""
    mentions = docs.select(digest("text").alias("digest"), "text").select(
        "digest", _explode_entities(policy)
    )
    return store(mentions.groupBy("entity", "digest").agg(count("*").alias("copies")))


def _deduplicate_equivalent_entities(mentions: DataFrame) -> DataFrame:
    """Deduplicate entities found in exactly the same texts (e.g. an address list), as the same terms reveal them."""
    signature = struct(count("*"), F.min("digest"), bit_xor(xxhash64("digest"))).alias(
        "texts"
    )
    representatives = (
        mentions.groupBy("entity")
        .agg(signature)
        .groupBy("texts")
        .agg(F.min("entity").alias("entity"))
    )
    return prefilter_by_keys(
        mentions, col("entity"), store(representatives.select("entity"))
    )


def _compute_disclosures(
    docs: DataFrame, mentions: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    n_docs = max(docs.count(), 1)
    text_key = col("digest")
    term = col("term")
    n_entity = col("n_entity")
    mentions = lookup(
        mentions,
        col("entity"),
        store(mentions.groupBy("entity").sum("copies")),
        "n_entity",
        text_key,
    )
    informative_mentions = mentions.filter(n_entity < n_docs)
    entities = store(
        informative_mentions.groupBy("digest").agg(
            collect_list(struct("entity", "n_entity"))
        )
    )

    texts = prefilter_by_keys(
        docs.select(digest("text").alias("digest"), "text"),
        text_key,
        entities.select("digest"),
    )
    context_terms = store(texts.select("digest", _explode_terms(policy)))
    corpus_terms = prefilter_by_keys(
        docs.select(_explode_terms(policy)),
        term,
        store(context_terms.select("term").distinct()),
    )
    doc_frequencies = corpus_terms.groupBy("term").agg(count("*").alias("n_term"))

    def disclosure(n_both: Column, n_entity: Column) -> Column:
        return 1 + try_divide(log(n_both / col("n_term")), -log(n_entity / n_docs))

    # Prune only terms that are too common to reveal an entity even if they appear in all of its documents.
    max_n_entity = lit(informative_mentions.agg(F.max("n_entity")).first()[0] or 1)
    rare_terms = store(
        doc_frequencies.filter(
            disclosure(max_n_entity, max_n_entity) > policy.max_disclosure
        )
    )
    with_counts = lookup(
        prefilter_by_keys(context_terms, term, rare_terms.select("term")),
        term,
        rare_terms,
        "n_term",
        text_key,
    )
    with_entities = lookup(
        store(with_counts.filter(isnotnull("n_term"))),
        text_key,
        entities,
        "entities",
        term,
    )
    pairs = with_entities.select("term", "n_term", inline("entities"))
    candidates = pairs.filter(disclosure(n_entity, n_entity) > policy.max_disclosure)

    cooccurrences = candidates.groupBy("entity", "n_entity", "term", "n_term").count()
    scored = cooccurrences.select(
        "entity", "term", disclosure(col("count"), n_entity).alias("disclosure")
    )
    return scored.filter(col("disclosure") > policy.max_disclosure)


def _stem(term: Column, policy: PrivacyPolicy) -> Column:
    return concat(F.substring(term, 1, policy.stem_length), lit(_STEM_SUFFIX))


def _vocabulary(tokens: Column, policy: PrivacyPolicy) -> Column:
    """Return the distinct lowercase terms and stems for an array of tokens."""
    lowercased = transform(tokens, lambda token: lower(token))
    return bind(
        lowercased,
        lambda terms: array_union(
            terms, transform(terms, lambda term: _stem(term, policy))
        ),
    )


def _explode_terms(policy: PrivacyPolicy) -> Column:
    return explode(_vocabulary(find_all("text", TERM_PATTERN), policy)).alias("term")


def _explode_entities(policy: PrivacyPolicy) -> Column:
    """Explode a text into one row per distinct ``entity`` it mentions."""

    def extract_entities(identifier: Identifier) -> Column:
        def entity_key(mention: Column) -> Column:
            return concat_ws(
                ":", lit(identifier.kind), identifier.canonical(mention["value"])
            )

        return transform(identifier.mentions(col("text")), entity_key)

    return explode(
        array_distinct(concat(*map(extract_entities, policy.identifiers)))
    ).alias("entity")


def _make_span(kind: str, match: Column, replacement: Column) -> Column:
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return struct(lit(kind).alias("kind"), start, end, replacement.alias("replacement"))


def _find_redaction_spans(
    text: Column, revealing_terms: Column, policy: PrivacyPolicy
) -> Column:
    def mask_identifier(identifier: Identifier) -> Column:
        mask = lit(f"[{identifier.kind}]")
        return transform(
            identifier.mentions(text),
            lambda mention: _make_span(identifier.kind, mention, mask),
        )

    def generalize_token(token: Column) -> Column:
        term = lower(token["value"])
        stem_is_safe = (length(term) > policy.stem_length) & ~array_contains(
            revealing_terms, _stem(term, policy)
        )
        return _make_span(
            TERM_KIND,
            token,
            when(stem_is_safe, _stem(token["value"], policy)).otherwise(
                f"[{TERM_KIND}]"
            ),
        )

    tokens = locate_all(when(revealing_terms.isNotNull(), text), TERM_PATTERN)
    revealing_tokens = F.filter(
        tokens, lambda token: array_contains(revealing_terms, lower(token["value"]))
    )
    return concat(
        *map(mask_identifier, policy.identifiers),
        transform(revealing_tokens, generalize_token),
    )


def _replace(text: Column, spans: Column) -> Column:
    def rebuild_text(
        sorted_spans: Column,
        max_ends: Column,
        substring: Callable[[Column, Column], Column],
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(substring(prev_end, span["start"]), span["replacement"]),
            )

        return concat_ws(
            "",
            transform(sorted_spans, build_segment),
            substring(element_at(max_ends, -1), length(text)),
        )

    def apply_spans(sorted_spans: Column) -> Column:
        running_max = scan(sorted_spans["end"], greatest)
        return bind(
            running_max,
            lambda max_ends: with_substrings(
                text, partial(rebuild_text, sorted_spans, max_ends)
            ),
        )

    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest"),
            span.alias("span"),
        )

    redacted = bind(sort_array(transform(spans, with_sort_key))["span"], apply_spans)
    return when(size(spans) > 0, redacted).otherwise(text)
