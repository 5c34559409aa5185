"""Streaming jobs: after a stop and a restart from the checkpoint, results equal the batch jobs."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arboretum.operators import changes, ingest
from arboretum.plans import  modeling
from arboretum.schema import NUMERIC
from arboretum.sources.tables import read_table
from arboretum.streaming import changes as stream_changes
from arboretum.streaming import ingest as stream_ingest


def _land(df: DataFrame, order: str, n_files: int, folder: str) -> list[str]:
    """Write ``df`` as ``n_files`` Parquet files in ``order``, one folder per file, and return them."""
    ranked = df.withColumn("_bucket", F.ntile(n_files).over(Window.orderBy(order)))
    paths = []
    for b in range(1, n_files + 1):
        path = f"{folder}/part{b:03d}"
        ranked.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream_in_two_runs(spark, df, order, scratch, start):
    """Feed half of the files, stop, add the rest, restart from the same checkpoint."""
    staged = _land(df, order, 6, f"{scratch}/staged")
    source = f"{scratch}/source"
    for path in staged[:3]:
        spark.read.parquet(path).write.mode("append").parquet(source)
    start(source)
    for path in staged[3:]:
        spark.read.parquet(path).write.mode("append").parquet(source)
    start(source)


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_matches_batch_across_restart(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "census_lines")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _stream_in_two_runs(spark, lines, F.xxhash64("line_id"), scratch,
                        lambda src: stream_ingest.ingest_lines_stream(spark, src, out, ck, max_files=1))
    records, quarantine = stream_ingest.read_ingested(spark, out)
    assert _same(records, ingest.clean_lines(lines, ["line_id"]))
    assert _same(quarantine, ingest.quarantine_lines(lines, ["line_id"], with_text=True))


def test_stream_clean_respondents_keeps_late_rows(spark, sf0001, scratch):
    respondents = read_table(spark, sf0001, "respondents")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _stream_in_two_runs(spark, respondents, F.col("loaded_at"), scratch,
                        lambda src: stream_ingest.clean_respondents_stream(spark, src, out, ck, max_files=1))
    assert _same(stream_ingest.read_clean(spark, out), ingest.clean_respondents(respondents))


def test_stream_updates_match_batch_merge_across_restart(spark, sf0001, scratch):
    respondents = read_table(spark, sf0001, "respondents")
    updates = read_table(spark, sf0001, "record_updates")
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    stream_changes.create_records(respondents, table, n_buckets=3)
    _stream_in_two_runs(spark, updates, F.col("update_id"), scratch,
                        lambda src: stream_changes.updates_stream(spark, src, table, ck, max_files=2))
    expected = changes.apply_record_updates(respondents, updates)
    assert _same(stream_changes.current_records(spark, table), expected)
    # Parts of the feed merged again, the newest changes first, change nothing.
    for part in (updates.where("update_id % 3 = 0"), updates):
        stream_changes.merge_updates(part, table)
    assert _same(stream_changes.current_records(spark, table), expected)


def test_stale_upsert_after_delete_never_revives(spark):
    # A feed made up for the test: person 7 is deleted, then a stale upsert
    # (older changed_at) arrives later; person 8 has two changes at the same time.
    cols = "update_id bigint, person_id bigint, op string, changed_at timestamp_ntz, " + ", ".join(
        f"{n} {'int' if n in NUMERIC else 'string'}" for n in changes.FIELD_NAMES)
    nulls = [None] * len(changes.FIELD_NAMES)
    feed = spark.createDataFrame([
        (1, 7, "delete", datetime(2026, 5, 2), *nulls),
        (2, 7, "upsert", datetime(2026, 5, 1), 40, *nulls[1:]),
        (3, 8, "upsert", datetime(2026, 5, 1), 41, *nulls[1:]),
        (4, 8, "upsert", datetime(2026, 5, 1), 42, *nulls[1:]),
    ], cols)
    latest = {r.person_id: r.change for r in changes.latest_changes(feed).collect()}
    assert latest[7].op == "delete" and latest[8].update_id == 4 and latest[8].age == 42
