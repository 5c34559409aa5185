"""The same rows give the same tree, and figures derived from trees agree with the rows."""

from __future__ import annotations

import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from arboretum.plans import ingest_jobs, model_jobs, modeling
from arboretum.schema import FEATURES, LABEL


@pytest.fixture(scope="module")
def fit_rows(spark):
    """More rows than Spark uses whole when it chooses thresholds."""
    clean = ingest_jobs.clean_rows(spark, os.path.join(data_root(), "sf0.1"))
    return modeling.split_training(clean)[0].select("person_id", *FEATURES, LABEL)


def test_trees_do_not_depend_on_the_layout_of_the_rows(fit_rows, spark, scratch):
    assert fit_rows.count() > 20_000
    fit_rows.repartition(5, "age").write.parquet(f"{scratch}/rows")
    first = modeling.fit_tree_on(spark, fit_rows.coalesce(1), 7)
    second = modeling.fit_tree_on(spark, spark.read.parquet(f"{scratch}/rows").repartition(13), 7)
    assert first.tree.toDebugString.split("\n", 1)[1] == second.tree.toDebugString.split("\n", 1)[1]


def test_large_training_sets_have_few_partitions(fit_rows):
    # Each partition sends statistics of all nodes at every level of a tree.
    assert modeling.arranged(fit_rows, 10_000_000).rdd.getNumPartitions() <= 48


def test_train_tree_reports_the_error_of_its_own_scores(spark, sf001):
    reported = model_jobs.train_tree(spark, sf001).first()
    fitted, fit, validation = model_jobs._fit_share_tree(spark, sf001)
    scored = fitted.pipeline().transform(fit)
    assert reported.n_fit == fit.count()
    assert reported.training_error == pytest.approx(scored.where(F.col("predicted_income") != F.col(LABEL)).count() / reported.n_fit)
    rows = model_jobs.score_rows(spark, sf001)
    expected = fitted.pipeline().transform(validation).select("person_id", "prediction")
    assert rows.count() == expected.count() and rows.select("person_id", "prediction").exceptAll(expected).count() == 0


def test_calibration_covers_the_test_rows_in_order(spark, sf001):
    rows = sorted(model_jobs.calibration_by_decile(spark, sf001).collect())
    test = ingest_jobs.clean_rows(spark, sf001).where("dataset = 'test'")
    total, below = test.count(), 0
    for i, row in enumerate(rows):
        assert row.decile == 1 + 10 * below // total
        assert row.min_probability <= row.mean_probability <= row.max_probability
        assert i == 0 or row.min_probability > rows[i - 1].max_probability
        below += row.n
    assert below == total
    share = sum(r.n * r.observed_share for r in rows) / total
    assert share == pytest.approx(test.where("income = '>50K'").count() / total)
