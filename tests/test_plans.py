"""Physical plans keep the properties the jobs rely on at scale: pruned scans, pushed filters,
bounded broadcasts and no shuffle of raw text."""

from __future__ import annotations

import contextlib
import io
import os
import re

from arboretum.operators import changes, ingest, quality
from arboretum.plans import change_jobs, ingest_jobs, model_jobs, modeling, profile_jobs
from arboretum.session import small_splits
from arboretum.sources import census_text
from arboretum.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*?)>", plan)


def test_profiles_read_only_the_columns_they_need(spark, sf001):
    schemas = read_schemas(plan_text(profile_jobs.late_rows_report(spark, sf001)))
    assert schemas and all(set(s.split(",")) <= {"dataset:string", "interviewed_at:timestamp_ntz",
                                                 "loaded_at:timestamp_ntz"} for s in schemas)
    stats = read_schemas(plan_text(profile_jobs.numeric_stats(spark, sf001)))
    assert stats and all("loaded_at" not in s and "household_id" not in s for s in stats)


def test_dataset_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(profile_jobs.numeric_correlations(spark, sf001))
    assert re.search(r"PushedFilters: \[.*EqualTo\(dataset,train\)", plan)


def test_fixed_reference_tables_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(profile_jobs.profile_by_state(spark, sf001))
    domains = read_table(spark, sf001, "category_domains")
    violations = quality.domain_violations(read_table(spark, sf001, "respondents"), domains)
    assert "BroadcastHashJoin" in plan_text(violations)


def test_text_lines_are_numbered_without_a_shuffle(spark, sf0001, scratch):
    census_text.write_lines(ingest_jobs.census_lines(spark, sf0001), f"{scratch}/text")
    plan = plan_text(census_text.scan_text(spark, f"{scratch}/text"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_text_is_read_in_small_splits_while_models_are_tuned(spark, sf001):
    def n_splits() -> int:
        return ingest_jobs.census_lines(spark, sf001).rdd.getNumPartitions()

    whole = n_splits()
    with small_splits(spark, "32k"):
        assert n_splits() > 4 * whole
        with small_splits(spark, "1m"):  # the session has a size of its own by now
            assert n_splits() > 4 * whole
    assert n_splits() == whole


def test_a_line_is_split_once(spark, sf0001):
    records = ingest.clean_lines(ingest_jobs.census_lines(spark, sf0001), ["line_id"])
    plan = plan_text(records.where("dataset = 'test'"))
    assert plan.count("split(") == 1
    # Lines of other files are left out before they are split; the plan lists its steps from the scan on.
    assert plan.index("EndsWith(file_name") < plan.index("split(")


def test_naive_bayes_leaves_test_rows_where_they_are(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "SortMergeJoin" not in plan_text(model_jobs.naive_bayes_baseline(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_profile_by_state_takes_any_number_of_states(spark, sf0001, scratch):
    states = spark.read.parquet(f"{sf0001}/survey_states.parquet")
    more = spark.range(2000).selectExpr("concat('X', id) state_code", "'made up' state_name", "'none' region", "id + 1 population_16plus")
    states.unionByName(more).write.parquet(f"{scratch}/survey_states.parquet")
    os.symlink(f"{sf0001}/respondents.parquet", f"{scratch}/respondents.parquet")
    assert profile_jobs.profile_by_state(spark, scratch).count() == profile_jobs.profile_by_state(spark, sf0001).count()


def test_as_of_far_in_the_future_equals_the_full_merge(spark, sf0001):
    respondents = read_table(spark, sf0001, "respondents")
    updates = read_table(spark, sf0001, "record_updates")
    late = change_jobs.respondents_as_of(spark, sf0001, as_of="2100-01-01 00:00:00")
    full = changes.apply_record_updates(respondents, updates)
    assert late.exceptAll(full).count() == 0 and full.exceptAll(late).count() == 0
