"""Helpers comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("landing_lines", "landing_files", "raw_events", "products", "catalog_snapshot",
          "pipeline_runs", "quarantined_events", "quarantine_archive",
          "catalog_history", "mart_refreshes")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in values)


def diff(spark_df, con, sql: str, places: int = 6, limit: int = 5):
    """(missing_from_spark, extra_in_spark) multisets, empty when equal."""
    got = rows_of([tuple(r) for r in spark_df.collect()], places)
    want = rows_of(con.execute(sql).fetchall(), places)
    missing = want - got
    extra = got - want
    return list(missing.elements())[:limit], list(extra.elements())[:limit], sum(want.values())
