"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    if ordered:
        assert got == expected
        return
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    left = sorted(missing.elements(), key=_sort_key)
    right = sorted(extra.elements(), key=_sort_key)
    if len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right)):
        return
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


def _sort_key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, "") for v in row)


def _close(a: tuple, b: tuple) -> bool:
    """Rows equal but for floats one unit apart in the ninth digit (a rounding boundary)."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-8, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True
