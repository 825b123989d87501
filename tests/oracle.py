"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["book_lines", "friend_lines", "browse_sessions", "rating_rows",
          "feature_points", "seed_centers", "image_patches"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value.asDict().values())
    return value


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in row) for row in df.collect()), key=repr)


def rows_of_sql(tables_dir, sql, digits=6):
    rows = duck(tables_dir).sql(sql).fetchall()
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def assert_same(df, tables_dir, sql, digits=6):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(tables_dir, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
