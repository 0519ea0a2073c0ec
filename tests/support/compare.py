"""Helpers for comparing query results as lists of dictionaries."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, converting timezone-aware timestamps to naive UTC."""
    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return [{name: _to_naive_utc(value) for name, value in row.items()} for row in rows]


def group_rows(rows: list[dict], *keys: str) -> defaultdict:
    """Group rows by the value of a single key, or by a tuple of values for multiple keys."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats within ``tolerance``."""
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict):
        names = sorted(row)
        return repr([row[name] for name in names if name not in float_cols]), [
            row[n] or 0 for n in names if n in float_cols
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        ) or repr(actual) == repr(expected)
    return actual == expected


def _to_naive_utc(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(timezone.utc).replace(tzinfo=None) if is_tz_aware else value
