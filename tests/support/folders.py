"""Helpers for reading a folder of input tables with Spark, DuckDB or plain Python and comparing the results."""

import json
import math
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


@contextmanager
def limits(spark, values):
    """Override size limits in the Spark config and unset them on exit."""
    for setting, value in values.items():
        spark.conf.set(setting.key, str(value))
    try:
        yield
    finally:
        for setting in values:
            spark.conf.unset(setting.key)


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_json_records(folder):
    return [
        json.loads(line)
        for part_file in sorted(Path(folder).glob("part-*"))
        for line in part_file.open(encoding="utf-8")
    ]


class DataFolder:
    def __init__(self, spark, path, size_limits=None):
        self.spark = spark
        self.path = str(path)
        self.size_limits = size_limits or {}

    @cache
    def table(self, name):
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    @cache
    def run(self, query):
        with limits(self.spark, self.size_limits):
            return collect_rows(query(self.spark, self.path))

    def sql(self, statement):
        with duckdb.connect() as connection:
            for table_path in Path(self.path).glob("*.parquet"):
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
            return connection.sql(statement).to_arrow_table().to_pylist()


@dataclass(frozen=True)
class Rounded:
    """Matcher for ``value`` rounded to ``places`` decimals. Values on a rounding boundary may round either way."""

    value: float
    places: int = 2

    def matches(self, actual):
        tolerance = 1e-9 + abs(self.value) * 1e-13
        is_close = abs(actual - self.value) <= 0.5 * 10**-self.places + tolerance
        return is_close and math.isclose(
            actual, round(actual, self.places), rel_tol=1e-15
        )


def _values_match(actual, expected):
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, Rounded):
        return expected.matches(actual)
    if isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[key], expected[key]) for key in expected
        )
    if isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return actual == expected


def index_by_key(rows, *key_columns):
    """Index rows by their key, which must be unique."""

    def normalize_timezone(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    rows_by_key = {
        tuple(normalize_timezone(row[column]) for column in key_columns): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def assert_rows_equal(actual, expected, *key_columns):
    """Assert that rows and columns match, ignoring order and allowing for floating-point error."""
    actual, expected = index_by_key(actual, *key_columns), index_by_key(
        list(expected), *key_columns
    )
    assert (
        actual.keys() == expected.keys()
    ), f"unexpected: {list(actual.keys() - expected.keys())[:3]}, missing: {list(expected.keys() - actual.keys())[:3]}"
    mismatched_keys = [
        key for key in expected if not _values_match(actual[key], expected[key])
    ]
    assert (
        not mismatched_keys
    ), f"{len(mismatched_keys)} of {len(expected)} differ:\n got {actual[mismatched_keys[0]]}\nwant {expected[mismatched_keys[0]]}"


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def group_by(rows, column):
    groups = {}
    for row in rows:
        groups.setdefault(row[column], []).append(row)
    return groups
