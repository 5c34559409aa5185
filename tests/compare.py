"""Helpers comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["census_lines", "respondents", "record_updates", "score_requests", "request_outcomes",
          "survey_states", "category_domains"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    names, expected = duckdb_rows(data_dir, sql)
    got_names = spark_df.columns
    if names != got_names:
        return False, f"columns differ: spark {got_names} vs sql {names}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got == want:
        return True, f"{sum(want.values())} rows equal"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark-only {extra} sql-only {missing} (spark {sum(got.values())}, sql {sum(want.values())})"
