"""Row normalisation and tolerant comparison shared by the tests."""

from __future__ import annotations

import datetime
import math


def norm(v):
    """Bring a Spark or DuckDB value to a plain, comparable Python value."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def sort_key(row) -> str:
    """A key that puts rows equal within rounding next to each other."""
    def r(v):
        if isinstance(v, float):
            return float(f"{v:.5g}")
        if isinstance(v, tuple):
            return tuple(r(x) for x in v)
        return v
    return repr(r(row))


def close(a, b, rel: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, rel: float = 1e-6) -> None:
    """Compare two row multisets, order ignored, floats to a relative tolerance."""
    got_s = sorted((norm(tuple(r)) for r in got), key=sort_key)
    want_s = sorted((norm(tuple(r)) for r in want), key=sort_key)
    assert len(got_s) == len(want_s), f"{len(got_s)} rows, expected {len(want_s)}"
    bad = [(g, w) for g, w in zip(got_s, want_s) if not close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[0]}"
