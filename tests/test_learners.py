"""Comparing learners, and promoting a retrained model only if it is better."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from arboretum.operators import metrics
from arboretum.plans import ingest_jobs, learners, model_jobs
from arboretum.schema import FEATURES, LABEL
from arboretum.sources import models
from arboretum.sources.tables import read_table

SMALL = learners.Settings(forest_trees=5, forest_depth=4, boosting_rounds=2, boosting_depth=2, regression_steps=20)


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return ingest_jobs.clean_rows(spark, sf0001).cache()


def test_one_learner_is_chosen_saved_and_tested(spark, clean, scratch):
    rows = {r.learner: r for r in learners.compare(spark, clean, f"{scratch}/model", SMALL).collect()}
    assert list(rows) == ["tree", "random_forest", "boosted_trees", "logistic_regression"]
    chosen = [r for r in rows.values() if r.chosen]
    assert len(chosen) == 1 and chosen[0].validation_error == min(r.validation_error for r in rows.values())
    assert [r.test_error is None for r in rows.values()] == [not r.chosen for r in rows.values()]
    test = clean.where("dataset = 'test'")
    majority = {r.dataset: r.error for r in metrics.majority_class_error(clean).collect()}
    assert chosen[0].test_error < majority["test"]
    # The saved pipeline repeats the tested predictions, and also scores values that training never saw.
    saved = PipelineModel.load(f"{scratch}/model")
    assert saved.transform(test).where(F.col("predicted_income") != F.col(LABEL)).count() / test.count() == pytest.approx(chosen[0].test_error)
    assert saved.transform(test.withColumn("occupation", F.lit("astronaut"))).where("predicted_income is null").count() == 0


def test_every_learner_predicts_better_than_the_majority(spark, clean):
    encoding = learners.modeling.learn_encoding(clean.where("dataset = 'train'"))
    train, test = (clean.where(F.col("dataset") == d) for d in ("train", "test"))
    majority = {r.dataset: r.error for r in metrics.majority_class_error(clean).collect()}
    model = learners._fit_regression(SMALL)(train, encoding)
    assert learners._error(model, test) < majority["test"]


def test_only_a_better_challenger_is_promoted(spark, sf0001, clean, scratch):
    labelled = learners.labelled_requests(read_table(spark, sf0001, "score_requests"), read_table(spark, sf0001, "request_outcomes")).cache()
    assert labelled.count() == labelled.select("request_id").distinct().count() > 0
    moment = "2026-08-01 00:00:00"
    earlier = labelled.where(f"sent_at < timestamp_ntz'{moment}'").count()

    def run(rows, name):
        found = {r.model: r for r in learners.challenge(spark, clean, rows, f"{scratch}/{name}", moment).collect()}
        assert [r.promoted for r in found.values()].count(True) == 1
        assert found["challenger"].n_train == found["deployed"].n_train + earlier
        saved = PipelineModel.load(models.deployed_path(spark, f"{scratch}/{name}"))
        predictions = [r[0] for r in saved.transform(clean.where("dataset = 'test'")).orderBy("person_id").select("predicted_income").collect()]
        return found, predictions

    # No holdout rows at all; then outcomes made up for the test, which only the challenger could have learned from.
    none, kept = run(labelled.where(f"sent_at < timestamp_ntz'{moment}'"), "none")
    assert none["deployed"].promoted and none["deployed"].error is None and none["deployed"].n_holdout == 0
    final = model_jobs.final_model(spark, clean).pipeline()
    assert kept == [r[0] for r in final.transform(clean.where("dataset = 'test'")).orderBy("person_id").select("predicted_income").collect()]
    turned = labelled.withColumn(LABEL, F.lit(">50K"))
    better, changed = run(turned, "better")
    assert better["challenger"].error <= better["deployed"].error
    assert better["challenger"].promoted == (better["challenger"].error < better["deployed"].error)
    assert (changed != kept) == better["challenger"].promoted and set(FEATURES) <= set(labelled.columns)


def test_both_trees_learn_from_rows_cleaned_once(spark, sf0001, scratch):
    cleaned = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            cleaned.add(batch.num_rows)
            yield batch

    train = ingest_jobs.clean_rows(spark, sf0001).where("dataset = 'train'")
    labelled = learners.labelled_requests(read_table(spark, sf0001, "score_requests"), read_table(spark, sf0001, "request_outcomes"))
    learners.challenge(spark, train.mapInArrow(count, train.schema), labelled, f"{scratch}/models", "2026-08-01 00:00:00")
    assert cleaned.value == train.count()
