import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["price_sources", "fetch_log", "raw_payloads", "quote_history", "gold_history"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(folder, sql, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cols = ", ".join(f'"{c}"' for c in columns)
    out = con.execute(f"SELECT {cols} FROM ({sql})").fetchall()
    return sorted((tuple(norm(x) for x in r) for r in out), key=repr)
