"""Order-insensitive comparison of result rows, with a tolerance for floating point."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(left, right) -> tuple[bool, str]:
    """True when both row lists hold the same rows in any order; else a short reason."""
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)} rows"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference: {ra} vs {rb}"
    return True, ""
