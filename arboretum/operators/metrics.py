"""Classification metrics over (actual, predicted) class names.

Every metric is one aggregate over the scored rows: rows are never brought to
the driver, and the per-dataset grouping key has only a handful of values,
so the partial aggregation leaves a few rows per task to shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arboretum.schema import LABEL, NEGATIVE_CLASS, POSITIVE_CLASS

CLASSES = [POSITIVE_CLASS, NEGATIVE_CLASS]


def _right(actual: str, predicted: str):
    return F.coalesce(F.col(actual) == F.col(predicted), F.lit(False))


def accuracy(scored: DataFrame, by: str = "dataset", actual: str = LABEL, predicted: str = "prediction") -> DataFrame:
    """Per group: n, n_correct and their ratio."""
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_right(actual, predicted)).alias("n_correct")
    ).withColumn("accuracy", F.col("n_correct") / F.col("n"))


def error_rate(scored: DataFrame, by: str = "dataset", actual: str = LABEL, predicted: str = "prediction") -> DataFrame:
    """Per group: n, n_wrong and error = n_wrong / n."""
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~_right(actual, predicted)).alias("n_wrong")
    ).withColumn("error", F.col("n_wrong") / F.col("n"))


def confusion_matrix(scored: DataFrame, by: str = "dataset", actual: str = LABEL,
                     predicted: str = "prediction", classes: list[str] | None = None) -> DataFrame:
    """Per group, actual and predicted class: n, zero cells included.

    The grid of groups and classes is made from the per-group aggregate, so
    it has (groups x classes x classes) rows, never a row per input row.
    """
    classes = classes or CLASSES
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in classes for p in classes])
    wide = scored.groupBy(by).agg(*[
        F.count_if((F.col(actual) == F.lit(a)) & (F.col(predicted) == F.lit(p))).alias(f"{a}|{p}")
        for a in classes for p in classes])
    counts = F.create_map(*[x for a in classes for p in classes
                            for x in (F.lit(f"{a}|{p}"), F.col(f"`{a}|{p}`"))])
    return wide.select(by, counts.alias("m"), F.explode(cells).alias("cell")).select(
        by, "cell.actual", "cell.predicted",
        F.col("m")[F.concat_ws("|", "cell.actual", "cell.predicted")].alias("n"))


def per_class_metrics(scored: DataFrame, by: str = "dataset", actual: str = LABEL,
                      predicted: str = "prediction", classes: list[str] | None = None) -> DataFrame:
    """Per group and class: support, predicted, tp, precision, recall, F1 (NULL where undefined)."""
    classes = classes or CLASSES
    aggs = []
    for c in classes:
        aggs += [F.count_if(F.col(actual) == F.lit(c)).alias(f"{c}|s"),
                 F.count_if(F.col(predicted) == F.lit(c)).alias(f"{c}|p"),
                 F.count_if((F.col(actual) == F.lit(c)) & (F.col(predicted) == F.lit(c))).alias(f"{c}|t")]
    wide = scored.groupBy(by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias(LABEL), F.col(f"`{c}|s`").alias("support"),
                              F.col(f"`{c}|p`").alias("predicted"), F.col(f"`{c}|t`").alias("tp"))
                     for c in classes])
    base = wide.select(by, F.inline(rows))
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    out = base.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1)


def weighted_error_rate(scored: DataFrame, by: str = "dataset", actual: str = LABEL,
                        predicted: str = "prediction", weight: str = "fnlwgt") -> DataFrame:
    """Per group: n, plain error, total weight and weight-share of mispredicted rows."""
    w = F.col(weight).cast("bigint")
    wrong = ~_right(actual, predicted)
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(wrong.cast("double")).alias("error"),
        F.sum(w).alias("weight_total"),
        (F.sum(F.when(wrong, w).otherwise(F.lit(0))) / F.sum(w)).alias("weighted_error"))


def majority_class_error(clean: DataFrame) -> DataFrame:
    """Per dataset: the error of always predicting the majority training class.

    Works on the (dataset, class) count table, a handful of rows, so the
    majority class reaches every row of it through a window instead of a
    driver round trip.
    """
    per = clean.groupBy("dataset", LABEL).agg(F.count(F.lit(1)).alias("k"))
    train_key = F.when(F.col("dataset") == "train", F.struct(
        F.col("k"), (F.col(LABEL) == F.lit(NEGATIVE_CLASS)).alias("neg"), F.col(LABEL).alias("c")))
    everything = Window.partitionBy()
    top = F.coalesce(F.max(train_key).over(everything)["c"], F.lit(NEGATIVE_CLASS))
    return per.withColumn("majority_class", top).groupBy("dataset").agg(
        F.first("majority_class").alias("majority_class"), F.sum("k").alias("n"),
        (F.sum(F.when(F.col(LABEL) != F.col("majority_class"), F.col("k")).otherwise(F.lit(0)))
         / F.sum("k")).alias("error"))


def error_interval(n: int, error: float, z: float = 1.96) -> tuple[float, float, float]:
    """(std_error, lower, upper) of a binomial error rate over n rows."""
    se = math.sqrt(error * (1 - error) / n) if n > 0 else float("nan")
    return se, max(0.0, error - z * se), min(1.0, error + z * se)


def calibration_by_decile(scored: DataFrame) -> DataFrame:
    """Per decile of probability: rows, its range and mean, and the observed share of the positive class.

    A row's decile follows from how many rows have a smaller probability, so equal
    probabilities share one. Rows are first summed by probability; a tree has no more
    different ones than leaves, so ranking them takes one small task.
    """
    groups = scored.groupBy("probability").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == F.lit(POSITIVE_CLASS)).alias("positive"))
    smaller = F.coalesce(F.sum("n").over(Window.orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(Window.partitionBy())
    ranked = groups.withColumn("decile", (1 + F.floor(10 * smaller / total)).cast("int"))
    return ranked.groupBy("decile").agg(
        F.sum("n").alias("n"), F.min("probability").alias("min_probability"), F.max("probability").alias("max_probability"),
        (F.sum(F.col("probability") * F.col("n")) / F.sum("n")).alias("mean_probability"),
        (F.sum("positive") / F.sum("n")).alias("observed_share"))


# Ranges of equal width that the probabilities are cut into.
ROC_RANGES = 1024


def roc_curve(scored: DataFrame) -> DataFrame:
    """cutoff, true_positives, false_positives, tpr, fpr and auc for every distinct probability in ``scored`` (probability, income).

    A row passes a cutoff if its probability is at least as high. The running counts are taken within ranges of the
    probability and the ranges' own totals are added, so no task orders all cutoffs. auc, the area under the straight lines
    from (0, 0) through the points, is the same on every row. A rate without rows to divide by is NULL, and then auc is.
    """
    over = F.col("income") == F.lit(POSITIVE_CLASS)
    part = F.floor(F.col("cutoff") * ROC_RANGES).alias("part")
    points = scored.groupBy(F.col("probability").alias("cutoff")).agg(F.count_if(over).alias("p"), F.count_if(~over).alias("n")).select("*", part)
    falling = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = points.groupBy("part").agg(F.sum("p").alias("own_p"), F.sum("n").alias("own_n"))
    before = ranges.select("part", *[F.coalesce(F.sum(f"own_{c}").over(falling), F.lit(0)).alias(f"before_{c}") for c in "pn"])
    within = Window.partitionBy("part").orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = points.join(before, "part").select(
        "cutoff", "p", "n", (F.col("before_p") + F.sum("p").over(within)).alias("true_positives"),
        (F.col("before_n") + F.sum("n").over(within)).alias("false_positives"))
    # Twice the area, in whole numbers: each point adds a trapezoid as wide as its negatives.
    trapezoid = F.col("n").cast("decimal(18,0)") * (2 * F.col("true_positives") - F.col("p"))
    totals = counts.agg(F.sum("p").alias("all_p"), F.sum("n").alias("all_n"), F.sum(trapezoid).cast("double").alias("area"))
    positives, negatives = (F.nullif(F.col(c), F.lit(0)).cast("double") for c in ("all_p", "all_n"))
    return counts.crossJoin(F.broadcast(totals)).select(  # one row of totals
        "cutoff", "true_positives", "false_positives", (F.col("true_positives") / positives).alias("tpr"),
        (F.col("false_positives") / negatives).alias("fpr"), (F.col("area") / 2 / positives / negatives).alias("auc"))
