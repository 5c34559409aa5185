"""Choosing among kinds of classifiers, and replacing a deployed model by a better one."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboretum.functions.text import contains_unknown, trim_ctl
from arboretum.operators import requests
from arboretum.operators import tree as trees
from arboretum.operators.features import CODE_SUFFIX, FEATURES_COL, LABEL_COL, Encoding, trim_stage
from arboretum.plans import model_jobs, modeling
from arboretum.plans.ingest_jobs import clean_rows
from arboretum.schema import FEATURES, LABEL, NOMINAL, NUMERIC, SEED
from arboretum.session import run_dir
from arboretum.sources import models
from arboretum.sources.tables import read_table


@dataclass(frozen=True)
class Settings:
    """What the learners beside the single tree are fitted with."""

    forest_trees: int = 30
    forest_depth: int = 9
    boosting_rounds: int = 15
    boosting_depth: int = 4
    regression_steps: int = 50
    regression_penalty: float = 0.001


def _error(model: PipelineModel, rows: DataFrame) -> float | None:
    """Share of rows whose class the model mispredicts; None without rows."""
    return model.transform(rows).agg(F.avg((F.col(trees.PREDICTED_INCOME) != F.col(LABEL)).cast("double"))).first()[0]


def _prepared(rows: DataFrame, encoding: Encoding) -> DataFrame:
    """Training rows as all learners take them, arranged and encoded once and kept while they are read."""
    labelled = encoding.labelled(modeling.arranged(rows, encoding.n_rows))
    return labelled.select(*NUMERIC, *[a + CODE_SUFFIX for a in NOMINAL], FEATURES_COL, LABEL_COL).persist(StorageLevel.MEMORY_AND_DISK)


def _fit_trees(estimator) -> Callable[[DataFrame, Encoding], PipelineModel]:
    """A fit of many trees; like the single one, they split nominal attributes by sets of categories."""
    def fit(rows: DataFrame, encoding: Encoding) -> PipelineModel:
        return trees.scoring_pipeline(encoding, estimator.copy({estimator.maxBins: encoding.max_bins}).fit(rows))
    return fit


def _fit_regression(settings: Settings) -> Callable[[DataFrame, Encoding], PipelineModel]:
    """A linear fit, in which each category has a weight of its own and one that training never saw has none."""
    codes, one_hot = [a + CODE_SUFFIX for a in NOMINAL], [f"{a}__one_hot" for a in NOMINAL]

    def fit(rows: DataFrame, encoding: Encoding) -> PipelineModel:
        coded = (rows if LABEL_COL in rows.columns else encoding.labelled(rows)).drop(FEATURES_COL)
        stages: list[Model] = [OneHotEncoder(inputCols=codes, outputCols=one_hot).fit(coded), VectorAssembler(inputCols=NUMERIC + one_hot, outputCol=FEATURES_COL)]
        model = LogisticRegression(labelCol=LABEL_COL, maxIter=settings.regression_steps, regParam=settings.regression_penalty).fit(PipelineModel(stages).transform(coded))
        names = IndexToString(inputCol="prediction", outputCol=trees.PREDICTED_INCOME, labels=encoding.classes)
        return PipelineModel(stages=[trim_stage(), encoding.encoders, *stages, model, names])
    return fit


def compare(spark: SparkSession, clean: DataFrame, model_path: str, settings: Settings = Settings(), key: str = "person_id") -> DataFrame:
    """Fit a tree, a forest, boosted trees and a logistic regression on the fit rows, and choose one by its validation error.

    Ties go to the learner named first. The chosen one is fitted again on all training rows, saved as one pipeline at
    ``model_path``, and tested once.
    """
    train = clean.where(F.col("dataset") == "train")
    fit_rows, validation = modeling.split_training(clean, key)
    encoding = modeling.learn_encoding(fit_rows)
    prepared = _prepared(fit_rows, encoding)
    fits = {
        "random_forest": _fit_trees(RandomForestClassifier(labelCol=LABEL_COL, numTrees=settings.forest_trees, maxDepth=settings.forest_depth, impurity="entropy", seed=SEED)),
        "boosted_trees": _fit_trees(GBTClassifier(labelCol=LABEL_COL, maxIter=settings.boosting_rounds, maxDepth=settings.boosting_depth, seed=SEED)),
        "logistic_regression": _fit_regression(settings),
    }
    try:
        sweep = modeling.sweep_depths(spark, fit_rows, validation, encoding=encoding).collect()
        depth, error = modeling.choose_depth([(r.max_depth, r.error) for r in sweep])
        errors = {"tree": error} | {name: _error(fit(prepared, encoding), validation) for name, fit in fits.items()}
    finally:
        prepared.unpersist()
    chosen = min(errors, key=errors.get)  # the first of equals
    everything = modeling.learn_encoding(train)
    if chosen == "tree":
        model = modeling.fit_on(spark, train, everything, depth).pipeline()
    else:
        prepared = _prepared(train, everything)
        try:
            model = fits[chosen](prepared, everything)
        finally:
            prepared.unpersist()
    modeling.save_pipeline(model, model_path)
    test_error = _error(model, clean.where(F.col("dataset") == "test"))
    rows = [(name, encoding.n_rows, sweep[0].n_validation, e, name == chosen, test_error if name == chosen else None) for name, e in errors.items()]
    return spark.createDataFrame(rows, "learner string, n_fit bigint, n_validation bigint, validation_error double, chosen boolean, test_error double")


def compare_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision tree against a forest, boosted trees and logistic regression; the best one is saved and tested."""
    return compare(spark, clean_rows(spark, data_dir), run_dir(spark, "best-learner"))


def labelled_requests(score_requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """sent_at, the trimmed features and income of every request with an outcome and without unknown values."""
    settled = requests.resolve_outcomes(outcomes, score_requests).select("request_id", LABEL)
    known = F.lit(True)
    for name in FEATURES:
        known = known & F.col(name).isNotNull() & (~contains_unknown(F.col(name)) if name in NOMINAL else F.lit(True))
    features = [trim_ctl(F.col(c)).alias(c) if c in NOMINAL else F.col(c) for c in FEATURES]
    return requests.unique_requests(score_requests).where(known).join(settled, "request_id").select("request_id", "sent_at", *features, LABEL)


def challenge(spark: SparkSession, clean: DataFrame, labelled: DataFrame, registry: str, holdout_from: str) -> DataFrame:
    """Put a tree of all training rows in use, and replace it by one that also learned from requests, if that one errs less.

    Requests sent from ``holdout_from`` on only judge the two. Both models are saved in the registry with their encoders and
    class names; without such requests, or with equal errors, the deployed model stays.
    """
    moment = F.lit(holdout_from).cast("timestamp_ntz")
    # Both trees learn from the same clean rows, which are kept until the second one is fitted.
    train = model_jobs.training_rows(clean).persist(StorageLevel.MEMORY_AND_DISK)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        deployed, _, depth = model_jobs.tune_and_refit(spark, train)
        models.create_registry(spark, registry, deployed.pipeline())
        earlier = labelled.where(F.col("sent_at") < moment).select(*FEATURES, LABEL)
        more = modeling.fit_tree_on(spark, train.select(*FEATURES, LABEL).unionByName(earlier), depth)
        candidate = models.save_candidate(registry, more.pipeline())
        holdout = labelled.where(F.col("sent_at") >= moment)
        n_holdout = holdout.count()
        errors = [_error(m.pipeline(), holdout) for m in (deployed, more)]
    finally:
        train.unpersist()
        labelled.unpersist()
    better = n_holdout > 0 and errors[1] < errors[0]
    if better:
        models.deploy(spark, registry, candidate)
    rows = [("deployed", deployed.n_train, n_holdout, errors[0], not better), ("challenger", more.n_train, n_holdout, errors[1], better)]
    return spark.createDataFrame(rows, "model string, n_train bigint, n_holdout bigint, error double, promoted boolean")


def retrain_with_outcomes(spark: SparkSession, data_dir: str, holdout_from: str = "2026-11-01 00:00:00") -> DataFrame:
    """Retrain the tree with requests whose class is known by now, and keep whichever model errs less on newer ones."""
    labelled = labelled_requests(read_table(spark, data_dir, "score_requests"), read_table(spark, data_dir, "request_outcomes"))
    return challenge(spark, clean_rows(spark, data_dir), labelled, run_dir(spark, "models"), holdout_from)
