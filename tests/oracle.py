"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import duckdb


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(a: tuple, b: tuple) -> bool:
    """Rows equal up to a relative 1e-9 in floating-point fields (summation order)."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 1e-9 * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True


def _pair_close(missing: Counter, extra: Counter) -> None:
    """Remove rows of ``missing`` and ``extra`` that match up to float rounding: rows equal in
    all other fields are paired in order of their floats."""
    by_rest = defaultdict(list)
    for row in extra.elements():
        by_rest[tuple("float" if isinstance(v, float) else v for v in row)].append(row)
    for rows in by_rest.values():
        rows.sort(key=lambda r: [v for v in r if isinstance(v, float)], reverse=True)
    for row in sorted(missing.elements(), key=lambda r: [v for v in r if isinstance(v, float)]):
        rows = by_rest[tuple("float" if isinstance(v, float) else v for v in row)]
        if rows and _close(row, rows[-1]):
            extra[rows.pop()] -= 1
            missing[row] -= 1
    missing += Counter()
    extra += Counter()


def assert_same_bag(spark_df, root: str, sql: str, columns=None):
    cols = columns or spark_df.columns
    got = bag(tuple(r) for r in spark_df.select(*cols).collect())
    want = bag(duck_rows(root, sql))
    missing = want - got
    extra = got - want
    _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(want.values())
