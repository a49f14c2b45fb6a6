"""Tests for captured-message queries against Python's JSON parser and a single-process reference model."""

from pathlib import Path

import pytest

from inkstream.plans import messages
from tests.support import plain
from tests.support.compare import assert_rows_match


@pytest.fixture(scope="module")
def lines(data_dir):
    return plain.table(data_dir, "message_lines")


@pytest.fixture(scope="module")
def scored(data_dir, lines):
    return plain.score(
        plain.read_checkpoint(data_dir, "cnn", "epoch-5"),
        plain.parse_valid_samples(lines),
    )


@pytest.fixture(scope="module")
def splits(scored):
    return plain.group_rows(scored, "split")


def test_message_decode(spark, data_dir, lines):
    expected = []
    for line in lines:
        for pos, fields in enumerate(plain.parse_line(line["line"]) or []):
            *features, raw_label = fields.values() or [None]
            expected.append(
                line
                | {
                    "pos": pos,
                    "n_features": len(features),
                    "features": features,
                    "last_value": raw_label,
                }
            )
    assert_rows_match(
        messages.message_decode(spark, data_dir), expected, "message_id pos"
    )


def test_quarantine_invalid_messages(spark, data_dir, lines):
    expected = []
    for line in lines:
        records = plain.parse_line(line["line"])
        reasons = (
            [(-1, "bad_line")]
            if records is None
            else enumerate(map(plain.sample_defect, records))
        )
        expected += [
            line | {"pos": pos, "reason": reason} for pos, reason in reasons if reason
        ]
    assert_rows_match(
        messages.quarantine_invalid_messages(spark, data_dir),
        expected,
        "message_id pos",
    )


@pytest.fixture(scope="module")
def trained(data_dir, splits):
    return plain.train_by_window(
        plain.read_checkpoint(data_dir, "cnn", "init"), splits["train"]
    )
