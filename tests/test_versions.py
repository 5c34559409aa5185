"""Tables that change in place: whole versions, untouched buckets, and runs that break off."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arboretum.sources import versions


def _rows(df) -> dict:
    return {r.id: r.v for r in df.collect()}


def _replace(rows, changes):
    kept = rows.join(changes.select("id"), "id", "left_anti")
    return kept.unionByName(changes)


def test_updates_make_versions_and_rewrite_only_touched_buckets(spark, scratch):
    table = f"{scratch}/table"
    versions.create_table(spark.range(100).withColumn("v", F.lit("old")), table, "id", n_buckets=16)
    change = spark.createDataFrame([(7, "new"), (500, "added")], "id bigint, v string")
    assert versions.update_table(change, table, "id", _replace) == 1
    expected = {i: "old" for i in range(100)}
    assert _rows(versions.read_version(spark, table, 0)) == expected
    assert _rows(versions.read_version(spark, table)) == expected | {7: "new", 500: "added"}
    written = [set(os.listdir(f"{table}/data/{d}")) for d in os.listdir(f"{table}/data")]
    assert sorted(sum(name.startswith("_bucket=") for name in names) for names in written)[0] <= 2
    assert versions.update_table(change.limit(0), table, "id", _replace) == 1


def test_a_broken_run_leaves_the_table_as_it_was(spark, scratch):
    table = f"{scratch}/table"
    versions.create_table(spark.range(20).withColumn("v", F.lit("old")), table, "id", n_buckets=4)
    change = spark.createDataFrame([(i, "new") for i in range(20)], "id bigint, v string")

    def breaks_off(rows, changes):
        return _replace(rows, changes).withColumn("v", F.when(F.col("id") == 19, F.raise_error(F.lit("lost"))).otherwise(F.col("v")))

    with pytest.raises(Exception, match="lost"):
        versions.update_table(change, table, "id", breaks_off)
    assert versions.current_version(spark, table) == 0 and set(_rows(versions.read_version(spark, table)).values()) == {"old"}
    assert versions.update_table(change, table, "id", _replace) == 1
    assert set(_rows(versions.read_version(spark, table)).values()) == {"new"}
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        versions.create_table(change, table, "id")
