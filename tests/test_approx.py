"""Approximate profiles stay within their stated error against exact computation."""

from __future__ import annotations

from pyspark.sql import functions as F

from arboretum.plans import ingest_jobs, profile_jobs
from arboretum.schema import NUMERIC
from arboretum.sources.tables import read_table


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    respondents = read_table(spark, sf001, "respondents")
    exact = respondents.agg(*[F.count_distinct(c).alias(c) for c in respondents.columns]).first().asDict()
    approx = {r.column_name: r.approx_distinct for r in profile_jobs.approx_distinct_counts(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for column, n in exact.items():
        if n < 100:
            assert approx[column] == n, column
        else:
            assert abs(approx[column] - n) <= 0.05 * n, column


def test_approx_quantiles_rank_error_and_order(spark, sf001):
    clean = ingest_jobs.clean_rows(spark, sf001)
    got = profile_jobs.approx_quantiles(spark, sf001).collect()
    total = clean.count()
    by_attr: dict[str, list] = {}
    for r in got:
        below, at_most = clean.agg(F.count_if(F.col(r.attribute) < r.value),
                                   F.count_if(F.col(r.attribute) <= r.value)).first()
        lo, hi = below / total, at_most / total
        assert at_most > below, (r.attribute, r.q)
        assert lo - 0.01 <= r.q <= hi + 0.01, (r.attribute, r.q, lo, hi)
        by_attr.setdefault(r.attribute, []).append((r.q, r.value))
    assert set(by_attr) == set(NUMERIC)
    for values in by_attr.values():
        ordered = [v for _, v in sorted(values)]
        assert ordered == sorted(ordered)
