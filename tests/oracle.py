"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("accounts", "bootstrap_keys", "email_password_logins", "sessions", "upkeep_items",
          "request_log", "item_creates", "item_commands", "login_attempts", "login_adds",
          "password_changes", "bootstrap_attempts", "replay_log")


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(root: str, sql: str):
    con = duck(root)
    try:
        return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    finally:
        con.close()


def assert_matches_sql(df, root: str, sql: str):
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
