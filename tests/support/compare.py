"""Helpers for row-by-row result comparison with a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from inkstream.sources.tables import SCHEMAS


def collect_rows(data):
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else list(data)


def is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_match(actual, expected, key_columns, tolerance=1e-10):
    """Assert that both inputs have the same unique keys and match on every column of ``actual``."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    actual_by_key, expected_by_key = (
        {tuple(row[column] for column in key_columns.split()): row for row in rows}
        for rows in (actual, expected)
    )
    assert (len(actual_by_key), len(expected_by_key)) == (
        len(actual),
        len(expected),
    ), "a key occurs twice"
    assert actual_by_key.keys() == expected_by_key.keys(), list(
        actual_by_key.keys() ^ expected_by_key.keys()
    )[:5]
    for row_key, row in actual_by_key.items():
        for column, value in row.items():
            expected_value = expected_by_key[row_key][column]
            assert is_close(
                value, expected_value, tolerance
            ), f"{column} of {row_key}: {value!r:.200} != {expected_value!r:.200}"


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return conn.sql(sql).to_arrow_table().to_pylist()
