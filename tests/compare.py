"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("prices", "nft_trades", "transactions", "logs", "traces", "token_transfers", "native_transfers",
          "redeem_calls", "dex_trades", "proposals", "nft_fees", "market_events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{os.environ.get('CHECK_DUCKDB_TZ', 'UTC')}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) if v != v.to_integral_value() else int(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places=6):
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, places=6):
    return [tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def _places(rows, j) -> int:
    """Decimal places of a column: the most that any of its values has."""
    texts = [repr(float(r[j])) for r in rows if isinstance(r[j], float)]
    return max([99 if "e" in t else len(t.split(".")[1].rstrip("0")) for t in texts if "." in t], default=0)


def _close(u, v, rel, places) -> bool:
    if math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
        return True
    # In a column rounded to 2 or 4 places a value may differ by one unit in the last place, when
    # the exact amount ends in 5 and one side rounds the exact decimal, the other its binary double.
    return places in (2, 3, 4) and abs(u - v) <= 1.01 * 10 ** -places


def assert_same(spark_rows, duck_rows, rel=1e-9, ordered=False):
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = duck_rows if ordered else sorted(duck_rows, key=_key)
    places = [_places([*a, *b], j) for j in range(len(a[0]))] if a else []
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
                assert _close(u, v, rel, places[j]), f"row {i} col {j}: {u} != {v}\n{x}\n{y}"
            elif isinstance(v, float) and isinstance(u, int) and not isinstance(u, bool):
                assert _close(u, v, rel, places[j]), f"row {i} col {j}: {u} != {v}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
