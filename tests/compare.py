"""Order-insensitive comparison of result rows with a float tolerance."""

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan") if math.isnan(v) else (2, f"{round(v, 4):.4f}")
        return (3, str(v))
    return tuple(one(v) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def same_rows(left, right, key_cols=None, rel=1e-9, abs_tol=1e-6):
    """True when two lists of tuples hold the same rows (as multisets)."""
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    if key_cols is None:
        key = _key
    else:
        key = lambda r: _key([r[i] for i in key_cols])
    a.sort(key=key)
    b.sort(key=key)
    for x, y in zip(a, b):
        if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
            return False, f"first difference: {x} vs {y}"
    return True, ""
