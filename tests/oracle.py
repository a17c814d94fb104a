"""Comparing Spark results with DuckDB over the same stored tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["forum_threads", "thread_pages", "post_html", "forum_posts", "forum_likes",
          "like_pages", "forum_users", "profile_pages", "participants", "teams", "region_map"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql: str):
    got, want = bag(df.collect()), bag(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
