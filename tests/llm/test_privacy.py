"""Tests for PII sanitization against reference regexes and counts. All personal data here is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from inkstream.llm import queries
from inkstream.llm.identifiers import IDENTIFIERS, make_entity_identifier
from inkstream.llm.privacy import PrivacyPolicy, find_revealing_terms, sanitize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DUPLICATE_ID_ROWS,
    make_doc,
    make_docs_df,
    make_docs,
    generate_text,
)
from tests.support.compare import assert_rows_match, collect_rows

TERM_PATTERN = re.compile(r"[^\W_]+")


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def is_card(value):
    weighted = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def identifiers(text):
    candidates = (
        (kind, m)
        for kind, (pattern, _) in PII_RULES.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in candidates
        if PII_RULES[kind][1](match[0])
    ]


def vocabulary(tokens):
    return {
        term for token in tokens for term in (token.lower(), token.lower()[:3] + "*")
    }


def extract_entities(text):
    values = ((kind, text[start:end]) for kind, start, end in identifiers(text))
    return {
        f"{kind}:{extract_digits(value) if kind in ('card', 'phone') else value.lower()}"
        for kind, value in values
    }


def reference_disclosures(texts):
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    for text in texts:
        terms, entities = vocabulary(TERM_PATTERN.findall(text)), extract_entities(text)
        term_counts.update(terms)
        entity_counts.update(entities)
        pair_counts.update((entity, term) for entity in entities for term in terms)
    for (entity, term), pair_count in pair_counts.items():
        prior = entity_counts[entity] / len(texts)
        disclosure = math.log(pair_count / term_counts[term] / prior) / -math.log(prior)
        if disclosure > 0.98:
            yield {"entity": entity, "term": term, "disclosure": disclosure}


def test_query_finds_all_identifiers_and_revealing_terms(spark, data_dir, documents):
    revealing_terms = {
        row["term"]
        for row in reference_disclosures([row["text"] or "" for row in documents])
    }
    expected = []
    for row in documents:
        pii_spans = identifiers(row["text"])
        term_spans = [
            ("term", *m.span())
            for m in TERM_PATTERN.finditer(row["text"] or "")
            if m[0].lower() in revealing_terms
        ]
        encoded_spans = [":".join(map(str, span)) for span in pii_spans + term_spans]
        digest = hashlib.sha256(
            ",".join(encoded_spans[: len(pii_spans)]).encode()
        ).hexdigest()
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in pii_spans)
            for kind in PII_RULES
        }
        expected.append(
            row | counts | {"base_sha256": digest, "spans": ",".join(encoded_spans)}
        )
    assert_rows_match(queries.personal_data(spark, data_dir), expected, "doc_id")
    assert sum(row["spans"].startswith("term") for row in expected) <= 0.005 * len(
        expected
    )


def test_guarded_patterns_match_reference_patterns(spark):
    rng = random.Random(0)
    parts = [
        *"a@.+-( ) 0😀",
        "1",
        "42",
        "255",
        "256",
        "4111",
        "1111 1111",
        "b.c",
        "a@b.c",
        "1.2.3.4",
        "0" * 13,
        "+1 55",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "1.2.3.00000000000000000004"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, *matches_by_kind in df.select(
        "text", *(identifier.mentions(col("text")) for identifier in IDENTIFIERS)
    ).collect():
        assert [
            (kind, m.start, m.end)
            for kind, matches in zip(PII_RULES, matches_by_kind)
            for m in matches
        ] == identifiers(text), text


@pytest.mark.usefixtures("no_broadcast")
def test_revealing_terms_are_generalized_or_redacted_even_without_entity_mention(spark):
    revealing_texts = [
        f"the Thornwick zyxcorp clerk{i} is Ann@example.com {generate_text(i, 3)}"
        for i in range(30)
    ]
    clean_texts = [f"the thorough {generate_text(i, 30)} is" for i in range(300)]
    duplicates = ["a unique 10.0.0.1 remark"] * 3
    texts = [
        *revealing_texts,
        *clean_texts,
        *duplicates,
        "😀 ask THORNWICK",
        "the 4111 1111 1111 1111@10.1.1.1, the",
    ]
    docs = make_docs_df(spark, make_docs(texts))
    assert_rows_match(
        find_revealing_terms(docs), reference_disclosures(texts), "entity term"
    )
    sanitized = {row["text"]: row["sanitized"] for row in collect_rows(sanitize(docs))}
    assert (
        sanitized[revealing_texts[0]]
        == f"the Tho* [term] [term] is [email] {generate_text(0, 3)}"
    )
    assert sanitized["😀 ask THORNWICK"] == "😀 ask THO*"
    assert sanitized[duplicates[0]] == "[term] [term] [ip] [term]"
    assert sanitized[texts[-1]] == "the [card], the"
    assert all(sanitized[text] == text for text in clean_texts)


def test_name_far_from_email_is_masked_even_in_single_document(spark):
    body = generate_text(0, 40)
    pages = [f"Thornwick {body} {i} {body} t@example.com" for i in range(30)]
    texts = [
        *pages,
        f"Quillby {body} q@example.com",
        *(f"{body} {i}" for i in range(100)),
    ]
    sanitized = {
        row["text"]: row["sanitized"]
        for row in collect_rows(sanitize(make_docs_df(spark, make_docs(texts))))
    }
    assert all(
        sanitized.pop(page) == f"Tho* {body} {i} {body} [email]"
        for i, page in enumerate(pages)
    )
    assert sanitized.pop(texts[30]) == f"[term] {body} [email]"
    assert sanitized == {text: text for text in texts[31:]}


def test_edge_case_rows_pass_through_and_named_entities_are_masked(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *DUPLICATE_ID_ROWS,
        make_doc(1, "Dr. Émile Vex (not Vexing), ÉMILE VEX"),
        make_doc(2, "a" * 300_000 + "@"),
    ]
    policy = PrivacyPolicy(
        [*IDENTIFIERS, make_entity_identifier(["vex", "émile vex", r"\E("])]
    )
    result = collect_rows(sanitize(make_docs_df(spark, rows), policy))
    assert len(result) == len(rows) and {
        (row["term"], row["digest"]) for row in result
    } == {("mine", "mine")}
    changed = [
        row["sanitized"]
        for row in result
        if row["spans"] or row["sanitized"] != row["text"]
    ]
    assert changed == ["[term]. [name] ([term] [term]), [name]"]


def test_masking_many_identifiers_preserves_surrounding_text(spark):
    fillers = [
        f"😀\n{'é' * (i % 50) * (1 + 200 * (i % 999 == 1))} " for i in range(20_000)
    ]
    text = "".join(f"{filler}u{i}@example.com " for i, filler in enumerate(fillers))
    (row,) = (
        sanitize(make_docs_df(spark, [make_doc(1, text)])).select("sanitized").collect()
    )
    assert row.sanitized == "".join(f"{filler}[email] " for filler in fillers)


def test_entity_in_every_document_is_masked_without_flagging_terms(spark):
    result = sanitize(
        make_docs_df(spark, make_docs(["see a@b.c one", "see a@b.c two"]))
    ).select("sanitized")
    assert sorted(row[0] for row in result.collect()) == [
        "see [email] one",
        "see [email] two",
    ]


def test_empty_input(spark):
    assert sanitize(make_docs_df(spark, [])).collect() == []
