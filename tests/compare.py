"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual, expected, columns=None) -> None:
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs{' ' + str(columns) if columns else ''}:\n spark  {x}\n oracle {y}"
