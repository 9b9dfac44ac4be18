"""Shared helpers: tiny raw tables built in the test, and result comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from arenastat.schemas import RAW_SCHEMAS

RAW_NAMES = ("generalstats", "replayinfo", "players", "teamgeneralstats", "battletag_toonhandle_lookup", "heroes")


def write_raw(spark, folder: str, **tables) -> str:
    """Write the given raw tables (lists of tuples) as Parquet; missing tables are empty."""
    os.makedirs(folder, exist_ok=True)
    for name in RAW_NAMES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql).select(*[f'"{c}"' for c in columns])
    return sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
