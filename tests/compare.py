"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import Row

TABLES = ("log_messages", "indexed_logs", "model_vectors", "stop_words", "run_requests")


def norm(v, places: int = 6):
    if isinstance(v, Row):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        if v and all(isinstance(k, str) for k in v) and not any(k.startswith("synonym_") for k in v):
            return tuple(norm(x, places) for x in v.values())
        return tuple(sorted((norm(k, places), norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def same_rows(spark_rows, duck, places: int = 6):
    a = sorted((norm(r, places) for r in spark_rows), key=repr)
    b = sorted((norm(tuple(r), places) for r in duck), key=repr)
    return a, b
