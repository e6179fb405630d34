"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("website_sessions", "website_pageviews", "shop_orders", "order_items",
          "order_item_refunds", "products", "product_pages", "csv_export_lines")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, float_round: int = 6) -> int:
    """Compare row sets; floats are matched after rounding to ``float_round`` places."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref_cols, ref = duckdb_rows(root, sql)
    assert [c.lower() for c in ref_cols] == [c.lower() for c in cols], (ref_cols, cols)
    ref = [tuple(_norm(v) for v in r) for r in ref]

    def rounded(row):
        return tuple(round(v, float_round) if isinstance(v, float) else v for v in row)

    g = sorted((rounded(r) for r in got), key=_key)
    e = sorted((rounded(r) for r in ref), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
    return len(g)
