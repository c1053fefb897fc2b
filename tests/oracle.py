"""Helpers to compare a Spark query with reference SQL run by DuckDB."""

import datetime
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("ledger_txns", "accounts", "blocks", "genesis_balances", "exceptional_list", "exchange_list",
          "daily_prices", "price_pages", "account_snapshots")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        v = v.date()
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v != v:
        return None
    return v


def rows_of_sql(con, sql: str, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    pos = [names.index(c) for c in cols]
    return sorted(tuple(_norm(r[i]) for i in pos) for r in cur.fetchall())


def rows_of_spark(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def assert_same(spark_rows, sql_rows, tol: float = 0.0):
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    for a, b in zip(spark_rows, sql_rows):
        if tol:
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert abs(x - y) <= tol, (a, b)
                else:
                    assert x == y, (a, b)
        else:
            assert a == b, (a, b)
