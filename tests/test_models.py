"""Encoders, keyed splits, trees and model selection: the laws each must keep."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from arboretum.operators import features, metrics
from arboretum.operators import tree as trees
from arboretum.plans import ingest_jobs, model_jobs, modeling
from arboretum.schema import NOMINAL


def _rows(spark, values: dict[str, list], n: int):
    """Census-shaped rows made up for the test: given columns, the rest filled with constants."""
    base = {"person_id": list(range(n)), "age": [30] * n, "fnlwgt": [1000] * n, "education_num": [9] * n,
            "capital_gain": [0] * n, "capital_loss": [0] * n, "hours_per_week": [40] * n,
            "income": ["<=50K"] * n, "dataset": ["train"] * n}
    for a in NOMINAL:
        base[a] = ["v"] * n
    base.update(values)
    cols = list(base)
    return spark.createDataFrame(list(zip(*[base[c] for c in cols])), cols)


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return ingest_jobs.clean_rows(spark, sf0001).cache()


def test_test_rows_keep_training_codes(spark):
    train = _rows(spark, {"work_class": ["a", "a", "b"]}, 3)
    test = _rows(spark, {"work_class": ["b", "b", "a"], "dataset": ["test"] * 3}, 3)
    enc = modeling.learn_encoding(train)
    codes = {r.person_id: r.work_class for r in features.encoded_codes(enc, test, ["person_id"]).collect()}
    assert codes == {0: 1.0, 1: 1.0, 2: 0.0}


def test_unseen_and_null_values_take_the_extra_code(spark):
    train = _rows(spark, {"work_class": ["b", "a", "c", "c"]}, 4)
    enc = modeling.learn_encoding(train)
    assert enc.dictionaries[0] == ["c", "a", "b"]
    other = _rows(spark, {"work_class": ["z", None]}, 2)
    assert {r.work_class for r in features.encoded_codes(enc, other, ["person_id"]).collect()} == {3.0}


def test_bins_cover_41_categories_plus_unseen(spark):
    train = _rows(spark, {"native_country": [f"c{i}" for i in range(41)] * 2}, 82)
    enc = modeling.learn_encoding(train)
    assert enc.n_categories[NOMINAL.index("native_country")] == 42 and enc.max_bins == 42


def test_too_few_rows_is_refused_before_training(spark):
    train = _rows(spark, {"native_country": [f"c{i}" for i in range(30)]}, 30)
    with pytest.raises(trees.TooFewRows):
        modeling.fit_tree_on(spark, train, 3)


def test_empty_table_is_refused(spark):
    empty = _rows(spark, {}, 1).where("false")
    with pytest.raises(trees.TooFewRows):
        modeling.fit_tree_on(spark, empty, 3)


def test_depth_ties_go_to_the_shallower_tree():
    assert modeling.choose_depth([(3, 0.2), (5, 0.1), (7, 0.1), (9, 0.15)]) == (5, 0.1)


def test_dictionaries_agree_with_spark_string_indexer(clean):
    train = clean.where("dataset = 'train'")
    ours = modeling.learn_encoding(train)
    spark_ml = features.fit_encoding(train)
    assert ours.dictionaries == spark_ml.dictionaries
    assert ours.classes == spark_ml.classes and ours.classes[0] == "<=50K"


def test_holdout_split_is_disjoint_complete_and_independent_of_partitioning(clean):
    train = clean.where("dataset = 'train'")
    a = train.select("person_id", features.holdout_part().alias("part"))
    b = train.repartition(7).select("person_id", features.holdout_part().alias("part"))
    assert a.count() == train.count() == a.select("person_id").distinct().count()
    assert a.exceptAll(b).count() == 0
    share = a.where("part = 'fit'").count() / a.count()
    assert 0.55 < share < 0.77


def test_truncated_deep_tree_equals_shallow_fits(spark, clean):
    fit, validation = modeling.split_training(clean)
    enc = modeling.learn_encoding(fit)
    deep = modeling.fit_on(spark, fit, enc, 7)
    scored = enc.features(validation)
    for depth in (2, 3, 5):
        shallow = modeling.fit_on(spark, fit, enc, depth)
        cut = trees.truncate(deep.nodes, depth)
        assert len(cut.nodes) == len(shallow.nodes.nodes)
        diff = scored.where(trees.prediction_expression(cut) != trees.prediction_expression(shallow.nodes)).count()
        assert diff == 0


def test_compiled_tree_predicts_like_spark(spark, clean):
    fit, validation = modeling.split_training(clean)
    fitted = modeling.fit_tree_on(spark, fit, 5)
    out = fitted.pipeline().transform(validation)
    assert out.where(F.col(trees.PREDICTED_INCOME) != trees.prediction_expression(fitted.nodes)).count() == 0


def test_node_table_laws(spark, clean):
    fit, _ = modeling.split_training(clean)
    fitted = modeling.fit_tree_on(spark, fit, 3)
    rows = {r.node_id: r for r in trees.node_table(spark, fitted.nodes).collect()}
    leaves = [r for r in rows.values() if r.is_leaf]
    assert sum(r.n_rows for r in leaves) == fitted.n_train
    assert len(rows) == 2 * len(leaves) - 1 and max(r.depth for r in rows.values()) <= 3
    for r in rows.values():
        children = [c for c in rows.values() if c.parent_id == r.node_id]
        if r.is_leaf:
            assert not children and r.gain is None
        else:
            assert len(children) == 2 and sum(c.n_rows for c in children) == r.n_rows
            weighted = sum(c.n_rows * c.impurity for c in children) / r.n_rows
            assert r.gain == pytest.approx(r.impurity - weighted, abs=1e-9)


def test_rules_partition_the_fit_rows(spark, clean):
    fit, _ = modeling.split_training(clean)
    fitted = modeling.fit_tree_on(spark, fit, 3)
    rules = trees.rules_table(spark, fitted.nodes).collect()
    assert sum(r.n_rows for r in rules) == fitted.n_train
    assert all(len(r.rule.split(" AND ")) <= 3 for r in rules)
    leaf = fitted.encoding.features(fit).groupBy(trees.leaf_expression(fitted.nodes).alias("leaf")).count()
    assert {r.leaf: r["count"] for r in leaf.collect()} == {r.leaf_id: r.n_rows for r in rules}


def test_importances_sum_to_one(spark, clean):
    fit, _ = modeling.split_training(clean)
    fitted = modeling.fit_tree_on(spark, fit, 3)
    imp = {r.attribute: r.importance for r in trees.importance_table(spark, fitted.nodes).collect()}
    assert len(imp) == 14 and sum(imp.values()) == pytest.approx(1.0)
    used = {trees.FEATURES[n.feature] for n in fitted.nodes.nodes.values() if not n.is_leaf}
    assert all(v == 0 for k, v in imp.items() if k not in used)


def test_saved_model_scores_raw_rows_the_same(spark, clean, scratch):
    final = model_jobs.final_model(spark, clean)
    path = f"{scratch}/model"
    modeling.save_pipeline(final.pipeline(), path)
    with pytest.raises(Exception):
        modeling.save_pipeline(final.pipeline(), path)
    modeling.save_pipeline(final.pipeline(), path, overwrite=True)
    before = final.pipeline().transform(final.test).select("person_id", F.col("predicted_income").alias("a"))
    after = PipelineModel.load(path).transform(final.test).select("person_id", F.col("predicted_income").alias("b"))
    assert before.join(after, "person_id").where("a <> b").count() == 0


def test_final_model_beats_the_majority_class_and_ignores_test_rows(spark, clean):
    final = model_jobs.final_model(spark, clean)
    errors = {r.dataset: r.error for r in metrics.majority_class_error(clean).collect()}
    scored = final.pipeline().transform(final.test)
    test_error = scored.agg(F.avg((F.col("predicted_income") != F.col("income")).cast("double"))).first()[0]
    assert test_error < errors["test"]
    chosen_error = min(e for _, e in final.sweep)
    assert dict(final.sweep)[final.depth] == chosen_error
    shifted = clean.withColumn("age", F.when(F.col("dataset") == "test", F.lit(99)).otherwise(F.col("age")))
    again = model_jobs.final_model(spark, shifted)
    assert again.depth == final.depth and len(again.fitted.nodes.nodes) == len(final.fitted.nodes.nodes)


def test_spark_leaf_numbers_map_to_node_ids(spark, clean):
    fit, validation = modeling.split_training(clean)
    fitted = modeling.fit_tree_on(spark, fit, 6)
    scored = modeling.with_leaf(fitted.encoding.features(validation), fitted)
    assert scored.where(F.col(modeling.LEAF) != trees.leaf_expression(fitted.nodes)).count() == 0


def test_final_confusion_matrix_agrees_with_final_test_error(spark, sf0001):
    cells = model_jobs.final_confusion_matrix(spark, sf0001).collect()
    final = model_jobs.final_test_error(spark, sf0001).first()
    assert len(cells) == 4 and sum(c.n for c in cells) == final.n_test
    right = sum(c.n for c in cells if c.actual == c.predicted)
    assert right / final.n_test == pytest.approx(final.accuracy)
