"""Compare a Spark result with the rows an embedded SQL engine computes from the same feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

FEED_TABLES = (
    "products",
    "organizations",
    "locations",
    "inventory_positions",
    "supply_plans",
    "purchase_orders",
    "shipments",
    "order_products",
    "organization_changes",
)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(source_dir, t + ".parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        return (1, round(v, digits))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), digits)) if digits < 10 else (1, v)
    if isinstance(v, int):
        return (1, v)
    if isinstance(v, dt.datetime):
        return (2, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    return (3, str(v))


def normalize(rows, digits: int = 6, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return out if ordered else sorted(out)


def assert_same_rows(df, sql: str, source_dir: str, ordered: bool = False, digits: int = 6) -> None:
    names, expected = duckdb_rows(sql, source_dir)
    assert df.columns == names, (df.columns, names)
    got = df.collect()
    a = normalize(got, digits, ordered)
    b = normalize(expected, digits, ordered)
    assert len(a) == len(b), (len(a), len(b))
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, (i, x, y)
