"""Multiset comparison of result rows with a tolerance for floating-point values."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (2, round(value, 6))
    if isinstance(value, int):
        return (2, value)
    if isinstance(value, (list, tuple)):
        return (3, tuple(_norm(v) for v in value))
    if isinstance(value, dt.datetime):
        return (4, value.replace(tzinfo=None).isoformat())
    return (5, str(value))


def _same(a, b) -> bool:
    if isinstance(a, float) and math.isnan(a):
        a = None
    if isinstance(b, float) and math.isnan(b):
        b = None
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual, expected, label: str = "") -> None:
    """Rows equal as multisets, doubles within 1e-9 relative."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"

    def key(row):
        return tuple(_norm(v) for v in row)

    for i, (a, e) in enumerate(zip(sorted(actual, key=key), sorted(expected, key=key))):
        assert len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e)), \
            f"{label}: row {i} differs:\n  got      {a}\n  expected {e}"
