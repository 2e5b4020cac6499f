"""Order-insensitive row comparison with a relative tolerance on doubles."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, expected, rel: float = 1e-9) -> None:
    got = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    expected = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
