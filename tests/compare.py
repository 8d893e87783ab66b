"""Helpers to compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from reelstar import schemas
from reelstar.plans import star
from reelstar.sources import read_table


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<folder>/<name>.parquet`` registered as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def diff(spark_df, sql: str, folder: str, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between a Spark result and the SQL's result (empty when they agree)."""
    cols, expected = duckdb_rows(sql, folder)
    got_rows = spark_df.collect()
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
    got = [tuple(_norm(x) for x in r) for r in got_rows]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    if len(got) != len(exp):
        problems.append(f"row count: spark {len(got)} sql {len(exp)}")
    if got != exp:
        gs, es = set(got), set(exp)
        only_g = [r for r in got if r not in es][:limit]
        only_e = [r for r in exp if r not in gs][:limit]
        problems.append(f"rows differ; only spark: {only_g}; only sql: {only_e}")
    return problems


def warehouse_content(spark, warehouse):
    """All ten tables and the quarantine without generated ids: people by name and gender."""
    w, out = star.WrittenStar(spark, warehouse), {}
    for name in ("dim_user", "dim_date", "dim_genre", "dim_keyword", "dim_movie"):
        out[name] = w.table(name)
    for bridge, dim, key in star.PERSON_ROLES.values():
        out[dim] = w.table(dim).drop("id")
        people = w.table(dim).select(F.col("id").alias(key), "name", "gender")
        out[bridge] = w.table(bridge).drop("id").join(people, key).drop(key)
    out["star_fact"] = w.table("star_fact").drop("id")
    out["rejects"] = star.read_quarantine(spark, warehouse).select(*schemas.FACT_REJECTS.fieldNames())
    out["overview"] = read_table(spark, f"{warehouse}/movie_overview")
    out["answers"] = read_table(spark, f"{warehouse}/answers/current").select("question", "answer")
    return {name: normalized(df.collect()) for name, df in out.items()}
