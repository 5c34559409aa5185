"""Modeling jobs: encoders, trees, model selection, evaluation and scoring.

Each job takes the session and the folder holding the stored tables. The
training set is always the clean training rows; dictionaries are learned on
the rows a model is fitted on and reused, never refitted, for the rows it
scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboretum.operators import baselines, features, gain, metrics, neighbors
from arboretum.operators import tree as trees
from arboretum.operators.ingest import clean_lines
from arboretum.plans import modeling
from arboretum.plans.ingest_jobs import census_lines, clean_rows
from arboretum.schema import FEATURES, LABEL, NEGATIVE_CLASS, NUMERIC, SWEEP_DEPTHS
from arboretum.session import run_dir, small_splits


def _train(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("dataset") == "train")


def _test(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("dataset") == "test")


# ------------------------------------------------------------- encoding

def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.category_dictionary(_train(clean_rows(spark, data_dir)))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_rows(spark, data_dir)
    encoding = modeling.learn_encoding(_train(clean))
    return features.encoded_codes(encoding, clean, keep=["person_id", "dataset"])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_rows(spark, data_dir)
    encoding = modeling.learn_encoding(_train(clean))
    return features.features_as_array(encoding.features(clean).select("person_id", "dataset", "features"))


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_rows(spark, data_dir)
    encoding = modeling.learn_encoding(_train(clean))
    return encoding.label.transform(clean.select("person_id", "dataset", LABEL))


def feature_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    encoding = modeling.learn_encoding(_train(clean_rows(spark, data_dir)))
    return spark.createDataFrame(features.feature_slot_map(encoding),
                                 "slot int, attribute string, kind string, n_categories int, max_bins int")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(clean_rows(spark, data_dir)).select("person_id", features.holdout_part().alias("part"))


# ---------------------------------------------------------- one tree

def _fit_share_tree(spark: SparkSession, data_dir: str, max_depth: int = 3):
    clean = clean_rows(spark, data_dir)
    fit, validation = modeling.split_training(clean)
    return modeling.fit_tree_on(spark, fit, max_depth), fit, validation


def _training_error(fitted: modeling.FittedTree, rows: DataFrame) -> float:
    pred = trees.prediction_expression(fitted.nodes)
    return fitted.encoding.features(rows).agg(modeling.error_of(pred)).first()[0]


def train_tree(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Shape and training error of an entropy tree fitted on the fit share."""
    fitted, fit, _ = _fit_share_tree(spark, data_dir, max_depth)
    n_leaves = len(fitted.nodes.leaves())
    row = (max_depth, fitted.nodes.depth, len(fitted.nodes.nodes), n_leaves, fitted.n_train,
           _training_error(fitted, fit))
    return spark.createDataFrame([row], "max_depth int, depth int, n_nodes int, n_leaves int, n_fit bigint, "
                                        "training_error double")


def describe_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, _, _ = _fit_share_tree(spark, data_dir, 3)
    return trees.rules_table(spark, fitted.nodes)


def tree_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, _, _ = _fit_share_tree(spark, data_dir, 3)
    return trees.node_table(spark, fitted.nodes)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, _, _ = _fit_share_tree(spark, data_dir, 3)
    return trees.importance_table(spark, fitted.nodes)


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the depth-3 tree: prediction and label codes, probability of code 1."""
    fitted, _, validation = _fit_share_tree(spark, data_dir, 3)
    scored = fitted.encoding.label.transform(fitted.pipeline().transform(validation))
    return scored.select("person_id", "prediction", F.col("label"),
                         vector_to_array(F.col("probability"))[1].alias("probability"))


# ---------------------------------------------------- model selection

def _sweep(spark: SparkSession, clean: DataFrame, key: str = "person_id", impurities=("entropy",)) -> DataFrame:
    fit, validation = modeling.split_training(clean, key)
    return modeling.sweep_depths(spark, fit, validation, SWEEP_DEPTHS, impurities)


def depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    sweep = _sweep(spark, clean_rows(spark, data_dir))
    return sweep.select("max_depth", "n_fit", "n_validation", (1 - F.col("error")).alias("accuracy"), "error")


def _best_depth(sweep: DataFrame) -> tuple[int, float]:
    rows = [(r["max_depth"], r["error"]) for r in sweep.select("max_depth", "error").collect()]
    return modeling.choose_depth(rows)


def select_best_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    depth, error = _best_depth(_sweep(spark, clean_rows(spark, data_dir)))
    return spark.createDataFrame([(depth, error)], "max_depth int, error double")


@dataclass
class FinalModel:
    fitted: modeling.FittedTree
    train: DataFrame
    test: DataFrame
    sweep: list[tuple[int, float]]
    depth: int

    def pipeline(self) -> PipelineModel:
        return self.fitted.pipeline()


def training_rows(clean: DataFrame, key: str = "person_id") -> DataFrame:
    """The features and class of all training rows, and whether each is for fitting or for validation."""
    return _train(clean).select(*FEATURES, LABEL, features.holdout_part(key).alias("_part"))


def tune_and_refit(spark: SparkSession, train: DataFrame) -> tuple[modeling.FittedTree, list[tuple[int, float]], int]:
    """(tree, sweep, depth): sweep depths on the fit share of :func:`training_rows`, choose one, refit on all of them.

    The rows are read several times, so callers persist them. The fit-share and full encodings come from one aggregation.
    """
    encodings = modeling.learn_encodings_by(train, F.col("_part"), {"fit": ["fit"], "all": ["fit", "validation"]})
    fit, validation = train.where(F.col("_part") == "fit"), train.where(F.col("_part") == "validation")
    sweep_df = modeling.sweep_depths(spark, fit, validation, SWEEP_DEPTHS, encoding=encodings["fit"])
    sweep = [(r["max_depth"], r["error"]) for r in sweep_df.select("max_depth", "error").collect()]
    depth, _ = modeling.choose_depth(sweep)
    return modeling.fit_on(spark, train, encodings["all"], depth), sweep, depth


def final_model(spark: SparkSession, clean: DataFrame, key: str = "person_id") -> FinalModel:
    """The tree of the best depth, fitted on all training rows, with the rows to judge it by."""
    train = training_rows(clean, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted, sweep, depth = tune_and_refit(spark, train)
    finally:
        train.unpersist()
    return FinalModel(fitted, _train(clean), _test(clean), sweep, depth)


def refit_best_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    final = final_model(spark, clean_rows(spark, data_dir))
    modeling.save_pipeline(final.pipeline(), run_dir(spark, "refit-model"))
    row = (final.depth, final.fitted.n_train, final.fitted.nodes.depth, len(final.fitted.nodes.leaves()),
           _training_error(final.fitted, final.train))
    return spark.createDataFrame([row], "max_depth int, n_train bigint, depth int, n_leaves int, training_error double")


def _test_predictions(final: FinalModel) -> DataFrame:
    return final.pipeline().transform(final.test)


def final_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    final = final_model(spark, clean_rows(spark, data_dir))
    scored = _test_predictions(final)
    return scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.avg((F.col("predicted_income") == F.col(LABEL)).cast("double")).alias("accuracy")).select(
        F.lit(final.depth).alias("max_depth"), "n_test", "accuracy", (1 - F.col("accuracy")).alias("error"))


def test_error_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    row = final_test_error(spark, data_dir).first()
    se, lower, upper = metrics.error_interval(row["n_test"], row["error"])
    return spark.createDataFrame([(row["n_test"], row["error"], se, lower, upper)],
                                 "n_test bigint, error double, std_error double, lower double, upper double")


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    final = final_model(spark, clean_rows(spark, data_dir))
    scored = _test_predictions(final).select(
        "sex", "race", (F.col("predicted_income") != F.col(LABEL)).cast("double").alias("wrong"))
    long = scored.select("wrong", F.inline(F.array(
        F.struct(F.lit("sex").alias("attribute"), F.col("sex").alias("value")),
        F.struct(F.lit("race").alias("attribute"), F.col("race").alias("value")))))
    return long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("wrong").alias("error"))


def final_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus predicted class of the final tree on clean test rows, zero cells included."""
    final = final_model(spark, clean_rows(spark, data_dir))
    cells = metrics.confusion_matrix(_test_predictions(final), predicted="predicted_income")
    return cells.select("actual", "predicted", "n")


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability of earning over 50K against the observed share, per decile of clean test rows."""
    final = final_model(spark, clean_rows(spark, data_dir))
    scored = _test_predictions(final)
    return metrics.calibration_by_decile(scored.select(
        trees.positive_probability(scored, final.fitted.encoding.classes).alias("probability"), LABEL))


def final_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives of the final model on clean test rows, for every cut-off of its probability."""
    final = final_model(spark, clean_rows(spark, data_dir))
    scored = _test_predictions(final)
    return metrics.roc_curve(scored.select(
        trees.positive_probability(scored, final.fitted.encoding.classes).alias("probability"), LABEL))


def explain_row_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row's leaf, root-to-leaf conditions and prediction under the final tree."""
    final = final_model(spark, clean_rows(spark, data_dir))
    scored = _test_predictions(final)
    nodes = final.fitted.nodes
    return scored.select("person_id", trees.leaf_expression(nodes).cast("int").alias("leaf_id"),
                         trees.path_expression(nodes).alias("path"),
                         F.col("predicted_income").alias("prediction"))


def save_model(spark: SparkSession, data_dir: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Save the final model as one pipeline, reload it and prove no test prediction changes."""
    final = final_model(spark, clean_rows(spark, data_dir))
    path = path or run_dir(spark, "final-model")
    model = final.pipeline()
    modeling.save_pipeline(model, path, overwrite)
    reloaded = PipelineModel.load(path)
    before = model.transform(final.test).select("person_id", F.col("predicted_income").alias("a"))
    after = reloaded.transform(final.test).select("person_id", F.col("predicted_income").alias("b"))
    changed = before.join(after, "person_id").where(~F.col("a").eqNullSafe(F.col("b"))).count()
    if changed:
        raise RuntimeError(f"reloaded model changed {changed} predictions")
    row = (path, len(FEATURES), final.fitted.encoding.classes, final.depth, final.fitted.tree.numNodes)
    return spark.createDataFrame([row], "path string, n_features int, class_names array<string>, max_depth int, "
                                        "n_nodes int")


def score_with_saved(spark: SparkSession, model_path: str, rows: DataFrame, key: str) -> DataFrame:
    """Classify rows with a saved pipeline; rows with a NULL numeric field are skipped.

    Nominal values are trimmed by the pipeline; ``?``, NULL and unseen values
    take the unseen code.
    """
    model = PipelineModel.load(model_path)
    classes = list(model.stages[-1].getLabels())
    complete = F.lit(True)
    for c in NUMERIC:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(rows.where(complete))
    return scored.select(key, F.col("predicted_income").alias("prediction"),
                         trees.positive_probability(scored, classes).alias("probability_over_50k"))


def score_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Load a saved model and classify every respondent; predictions are written as a table.

    Without ``model_path`` the final model is first tuned, refitted and saved on the census text (``tune_refit_test_tree``).
    """
    from arboretum.sources.tables import read_table
    folder = run_dir(spark, "scored-respondents")
    if model_path is None:
        model_path = f"{folder}/model"
        tune_refit_test_tree(spark, data_dir, model_path=model_path)
    respondents = read_table(spark, data_dir, "respondents").drop(LABEL)
    score_with_saved(spark, model_path, respondents, "person_id").write.parquet(f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")


def kfold_depth_error(spark: SparkSession, data_dir: str) -> DataFrame:
    per_fold = modeling.kfold_errors(spark, _train(clean_rows(spark, data_dir)), SWEEP_DEPTHS, 10)
    summary = per_fold.groupBy("max_depth").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"), F.avg("error").alias("mean_error"),
        F.stddev_pop("error").alias("std_error")).collect()
    best = min(summary, key=lambda r: (r["mean_error"], r["max_depth"]))["max_depth"]
    rows = [(r["max_depth"], r["n_folds"], r["mean_error"], r["std_error"], r["max_depth"] == best) for r in summary]
    return spark.createDataFrame(rows, "max_depth int, n_folds int, mean_error double, std_error double, "
                                       "chosen boolean")


def grid_search_depth_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    impurities = ("entropy", "gini")
    rows = [(r["max_depth"], r["impurity"], r["error"])
            for r in _sweep(spark, clean_rows(spark, data_dir), impurities=impurities).collect()]
    best = min(rows, key=lambda r: (r[2], impurities.index(r[1]), r[0]))
    return spark.createDataFrame([(d, i, e, (d, i) == best[:2]) for d, i, e in rows],
                                 "max_depth int, impurity string, error double, chosen boolean")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, validation = modeling.split_training(clean_rows(spark, data_dir))
    return modeling.learning_curve(spark, fit, validation)


# ----------------------------------------------------------- baselines

def one_rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.one_rule_baseline(clean_rows(spark, data_dir))


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.naive_bayes_scores(clean_rows(spark, data_dir))


def nearest_neighbor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every clean test record by its nearest and by its three nearest training records."""
    return neighbors.nearest_neighbor_baseline(clean_rows(spark, data_dir))


def _root_split_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows predicted by the exact best root split on education_num and hours_per_week."""
    clean = clean_rows(spark, data_dir)
    best = gain.best_root_split(_train(clean)).first()
    if best is None:
        pred = F.lit(NEGATIVE_CLASS)
    else:
        pred = F.when(F.col(best["feature"]) <= F.lit(best["threshold"]), F.lit(best["left_prediction"])).otherwise(
            F.lit(best["right_prediction"]))
    return clean.withColumn("prediction", pred)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(_root_split_predictions(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_rate(_root_split_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_root_split_predictions(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.per_class_metrics(_root_split_predictions(spark, data_dir))


def weighted_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted_error_rate(_root_split_predictions(spark, data_dir))


def majority_class_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.majority_class_error(clean_rows(spark, data_dir))


# ------------------------------------------------------ from census text

def _text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(census_lines(spark, data_dir), ["line_id"])


def train_validate_tree(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Depth-3 tree on the fit share of clean text records; validation accuracy; model saved."""
    # The parsed training records feed the dictionaries, the fit and the
    # validation; they are kept once rather than parsed from text three times.
    train = _train(_text_records(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit, validation = modeling.split_training(train, key="line_id")
        fitted = modeling.fit_tree_on(spark, fit, 3)
        model = fitted.pipeline()
        modeling.save_pipeline(model, model_path or run_dir(spark, "validated-model"), overwrite)
        result = model.transform(validation).agg(
            F.count(F.lit(1)).alias("n_validation"),
            F.avg((F.col("predicted_income") == F.col(LABEL)).cast("double")).alias("accuracy")).first()
    finally:
        train.unpersist()
    row = (3, fitted.n_train, result["n_validation"], result["accuracy"], 1 - result["accuracy"])
    return spark.createDataFrame([row], "max_depth int, n_fit bigint, n_validation bigint, accuracy double, "
                                        "error double")


def tune_refit_test_tree(spark: SparkSession, data_dir: str, model_path: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Choose the depth on the fit share of text records, refit on all, save, and test once."""
    records = _text_records(spark, data_dir)
    folder = run_dir(spark, "tuned-model")
    with small_splits(spark):
        final = final_model(spark, records, key="line_id")
        modeling.save_pipeline(final.pipeline(), model_path or f"{folder}/model", overwrite)
        scored = _test_predictions(final)
        test_error = scored.agg(F.avg((F.col("predicted_income") != F.col(LABEL)).cast("double"))).first()[0]
    rows = [(d, e, d == final.depth, test_error if d == final.depth else None) for d, e in sorted(final.sweep)]
    result = spark.createDataFrame(rows, "max_depth int, validation_error double, chosen boolean, test_error double")
    result.write.parquet(f"{folder}/sweep")
    return spark.read.parquet(f"{folder}/sweep")
