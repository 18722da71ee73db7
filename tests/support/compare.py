"""Compare results as multisets of rows, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row) for row in rows), key=_order)


def _order(row: tuple) -> tuple:
    """Return a sort key with text before numbers, so float rounding errors do not misalign rows."""
    texts = [
        repr(value) for value in row if value is not None and not _is_number(value)
    ]
    numbers = [
        -math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if _is_number(value)
    ]
    return [value is None for value in row], texts, numbers


def _is_number(value: object) -> bool:
    return isinstance(value, int | float | Decimal)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and _is_number(expected):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
