"""Laws of the end-to-end model jobs on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arboretum.operators import features, metrics
from arboretum.operators import tree as trees
from arboretum.plans import ingest_jobs, model_jobs, modeling
from arboretum.sources.tables import read_table


@pytest.fixture(scope="module")
def majority(spark, sf0001):
    return {r.dataset: r.error for r in metrics.majority_class_error(ingest_jobs.clean_rows(spark, sf0001)).collect()}


def test_error_by_segment_adds_up_to_the_test_error(spark, sf0001):
    final = model_jobs.final_test_error(spark, sf0001).first()
    rows = model_jobs.error_by_segment(spark, sf0001).collect()
    for attribute in ("sex", "race"):
        part = [r for r in rows if r.attribute == attribute]
        assert sum(r.n for r in part) == final.n_test
        assert sum(r.n * r.error for r in part) / final.n_test == pytest.approx(final.error)


def test_row_paths_are_short_and_agree_with_predictions(spark, sf0001):
    paths = model_jobs.explain_row_paths(spark, sf0001)
    depth = model_jobs.refit_best_tree(spark, sf0001).first().depth
    clean_test = ingest_jobs.clean_rows(spark, sf0001).where("dataset = 'test'")
    assert paths.count() == clean_test.count() == paths.select("person_id").distinct().count()
    assert paths.where(F.size("path") > depth).count() == 0
    assert paths.where(~F.col("prediction").isin(">50K", "<=50K")).count() == 0
    per_leaf = paths.groupBy("leaf_id").agg(F.countDistinct("prediction").alias("k"), F.countDistinct("path").alias("p"))
    assert per_leaf.where("k > 1 OR p > 1").count() == 0


def test_scoring_a_saved_model(spark, sf0001):
    scored = model_jobs.score_saved_model(spark, sf0001)
    respondents = read_table(spark, sf0001, "respondents")
    complete = respondents.dropna(subset=["age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
                                          "hours_per_week"])
    assert scored.count() == complete.count() == scored.select("person_id").distinct().count()
    assert scored.where(~F.col("probability_over_50k").between(0, 1)).count() == 0
    disagree = scored.where((F.col("prediction") == ">50K") != (F.col("probability_over_50k") > 0.5))
    assert disagree.count() == 0


def test_tune_refit_test(spark, sf0001, majority):
    rows = model_jobs.tune_refit_test_tree(spark, sf0001).collect()
    assert sorted(r.max_depth for r in rows) == [3, 5, 7, 9]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    best = min(rows, key=lambda r: (r.validation_error, r.max_depth))
    assert chosen[0].max_depth == best.max_depth and chosen[0].test_error is not None
    assert all(r.test_error is None for r in rows if not r.chosen)


def test_train_validate_beats_the_majority_class(spark, sf0001):
    row = model_jobs.train_validate_tree(spark, sf0001).first()
    assert row.max_depth == 3 and row.error == pytest.approx(1 - row.accuracy)
    assert 0 < row.error < 0.5 and row.n_fit > row.n_validation > 0


def test_best_depth_and_refit(spark, sf0001, majority):
    sweep = model_jobs.depth_sweep(spark, sf0001).collect()
    best = model_jobs.select_best_depth(spark, sf0001).first()
    assert best.error == min(r.error for r in sweep)
    assert best.max_depth == min(r.max_depth for r in sweep if r.error == best.error)
    refit = model_jobs.refit_best_tree(spark, sf0001).first()
    assert refit.max_depth == best.max_depth and refit.depth <= refit.max_depth
    assert refit.n_train == ingest_jobs.clean_rows(spark, sf0001).where("dataset = 'train'").count()
    final = model_jobs.final_test_error(spark, sf0001).first()
    assert final.error < majority["test"]
    interval = model_jobs.test_error_interval(spark, sf0001).first()
    assert interval.lower <= interval.error <= interval.upper and interval.n_test == final.n_test


def test_kfold_errors_equal_direct_fits(spark, sf0001):
    """Three folds, each against a tree fitted with Spark ML's own steps on the other two; and again on another layout of the rows."""
    train = ingest_jobs.clean_rows(spark, sf0001).where("dataset = 'train'").cache()
    found = {(r.fold, r.max_depth): r.error for r in modeling.kfold_errors(spark, train, (2, 4), 3).collect()}
    assert found == {(r.fold, r.max_depth): r.error for r in modeling.kfold_errors(spark, train.repartition(13), (2, 4), 3).collect()}
    rows = train.withColumn("fold", features.fold_of(n_folds=3))
    for k in range(3):
        others, held = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
        encoding = features.fit_encoding(others)
        for depth in (2, 4):
            model = trees.fit_tree(encoding.labelled(others), encoding, depth)
            wrong = trees.scoring_pipeline(encoding, model).transform(held).where("predicted_income != income").count()
            assert found[k, depth] == pytest.approx(wrong / held.count())


def test_too_many_values_are_an_error_before_they_are_collected(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modeling, "MOST_VALUES", 20)
    with pytest.raises(modeling.TooManyValues, match="occupation"):
        modeling.learn_encoding(ingest_jobs.clean_rows(spark, sf0001))
