"""Tests for parsing and validating message lines. All lines, including the malformed ones, are synthetic."""

import json
import math

import pytest
from inkstream.operators.messages import (
    filter_accepted_samples,
    decode_messages,
    filter_rejected_messages,
    validate_messages,
)
from inkstream.sources.tables import Tables
from tests.support import made_up, plain
from tests.support.compare import assert_rows_match
from tests.support.session import physical_plan

VALID_SAMPLE = '{"a": 0.5, "b": 1, "label": 3}'
NON_NUMERIC_VALUES = (
    '"x"',
    '""',
    '"0.5"',
    '"NaN"',
    '"N\\u0061N"',
    '"-Infinity"',
    "+INF",
    "true",
    "[1]",
    "{}",
    "01",
    ".5",
)
BAD_FEATURES = ("null", "NaN", "1e999", "-Infinity")
BAD_LABELS = ("null", "NaN", "-1", "39", "2.5", "1e300")

MALFORMED_LINES = [
    None,
    "",
    "  ",
    "ping",
    "null",
    "7",
    f'[{{"0": {VALID_SAMPLE}}}]',
    f'{{"0": {VALID_SAMPLE}',
    f'{{"0": {VALID_SAMPLE}}} and more',
    f'{{"0": {VALID_SAMPLE}}}}}',
    f'{{"0": {VALID_SAMPLE}}}{{"0": {VALID_SAMPLE}}}',
    f'{{"0": {VALID_SAMPLE}}},{{"0": {VALID_SAMPLE}}}',
    f'{{"0": {VALID_SAMPLE}}}]',
    f'{{"0": {VALID_SAMPLE}}},null]',
    *(
        f'{{"0": {VALID_SAMPLE}}},{{"{marker}":null}}] junk'
        for marker in ("end", "end of line")
    ),
    f'{{"0": {VALID_SAMPLE},}}',
    "{'0': {'a': 1}}",
    *(
        f'{{"0": {VALID_SAMPLE}, "1": {value}}}'
        for value in ("null", "1", '""', '"text"', "[]")
    ),
    *(
        f'{{"0": {{"a": {value}, "b": {other}, "label": 3}}, "1": {VALID_SAMPLE}}}'
        for value in NON_NUMERIC_VALUES
        for other in ("1", "NaN")
    ),
]


def lines(spark, texts):
    return made_up.make_df(
        spark,
        "message_lines",
        [{"message_id": i, "line": text} for i, text in enumerate(texts)],
    )


def test_malformed_lines_are_rejected_entirely_with_raw_text(spark):
    assert all(plain.parse_line(text) is None for text in MALFORMED_LINES)
    validated_df = validate_messages(
        lines(spark, MALFORMED_LINES), num_features=2
    ).select("message_id", "pos", "reason", "raw")
    expected = [
        {"message_id": i, "pos": -1, "reason": "bad_line", "raw": text}
        for i, text in enumerate(MALFORMED_LINES)
    ]
    assert_rows_match(validated_df, expected, "message_id pos")
    assert decode_messages(lines(spark, MALFORMED_LINES)).isEmpty()


def test_decode_reads_values_by_position_without_validation(spark):
    text = ' {"z": {"f10": 1, "f2": null, ": \\"NaN\\"": NaN, "x": -2e1},\t"a": {}, "NaN": {"only": -Infinity}} '
    expected = [
        {"pos": 0, "features": [1, None, math.nan], "last_value": -20},
        {"pos": 1, "features": [], "last_value": None},
        {"pos": 2, "features": [], "last_value": -math.inf},
    ]
    assert_rows_match(
        decode_messages(lines(spark, [text, "{}"])).select(
            "pos", "features", "last_value"
        ),
        expected,
        "pos",
    )


def test_validation_reports_first_error_per_sample_and_keeps_valid_samples(spark):
    cases = [
        (VALID_SAMPLE, None),
        ("{}", "label_not_last"),
        ('{"label": 3, "a": 0, "b": 1}', "label_not_last"),
        ('{"a": 0, "b": 1, "Label": 3}', "label_not_last"),
        ('{"a": null, "label": 99}', "bad_count"),
        *(
            (f'{{"a": 0, "b": {value}, "label": null}}', "bad_feature")
            for value in BAD_FEATURES
        ),
        *(
            (f'{{"a": 0, "b": 1, "label": {value}}}', "bad_label")
            for value in BAD_LABELS
        ),
        ('{"a": -7, "b": 1e9, "label": 38.0}', None),
    ]
    text = (
        "{"
        + ", ".join(f'"{key}": {sample}' for key, (sample, _) in enumerate(cases))
        + "}"
    )
    validated_df = validate_messages(lines(spark, [text, "{}"]), num_features=2)
    rejected = {
        row.pos: row for row in filter_rejected_messages(validated_df).collect()
    }
    assert {pos: row.reason for pos, row in rejected.items()} == {
        pos: reason for pos, (_, reason) in enumerate(cases) if reason
    }
    assert list(json.loads(rejected[2].raw).items()) == [
        ("label", 3),
        ("a", 0),
        ("b", 1),
    ]
    accepted = [
        tuple(row)
        for row in filter_accepted_samples(validated_df)
        .select("pos", "label", "features")
        .collect()
    ]
    assert accepted == [(0, 3, [0.5, 1]), (len(cases) - 1, 38, [-7, 1e9])]


def test_filtering_does_not_duplicate_json_parsing(spark, data_dir):
    validated_df = validate_messages(Tables(spark, data_dir).read("message_lines"))
    filtered_parses, unfiltered_parses = (
        physical_plan(df).count("from_json")
        for df in (filter_accepted_samples(validated_df), validated_df)
    )
    assert filtered_parses == unfiltered_parses > 0
