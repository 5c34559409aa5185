"""Simple classifiers over the nominal attributes, as baselines for the tree.

Both learn count tables on training rows (one row per attribute, value and
class) and apply them to scored rows by an equi-join on (attribute, value).
The count tables are bounded by the attributes' cardinality, not by the
number of rows, so the join's small side stays small as the data grows and
adaptive execution turns it into a broadcast at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arboretum.operators.profile import unpivot
from arboretum.schema import LABEL, NEGATIVE_CLASS, NOMINAL, POSITIVE_CLASS
from arboretum.session import shared_dir


# Distinct values of an attribute up to which its counts are sent to every task.
MAX_BROADCAST_VALUES = 200_000


def _attribute_order():
    return F.create_map(*[x for i, a in enumerate(NOMINAL) for x in (F.lit(a), F.lit(i))])


def _majority(pos, neg):
    return F.when(pos > neg, F.lit(POSITIVE_CLASS)).otherwise(F.lit(NEGATIVE_CLASS))


def one_rule_baseline(clean: DataFrame) -> DataFrame:
    """Per nominal attribute: the value-to-majority-class rule's training and test error.

    chosen marks the attribute with the fewest training errors, ties to the
    earlier attribute.
    """
    long = unpivot(clean, NOMINAL, keep=["dataset", LABEL])
    # Small (datasets x attributes x values); checkpointed so the default
    # class and the errors below read it instead of rescanning the rows.
    shared_dir(clean.sparkSession)
    cells = long.groupBy("dataset", "attribute", "value").agg(
        F.count_if(F.col(LABEL) == F.lit(POSITIVE_CLASS)).alias("pos"),
        F.count_if(F.col(LABEL) != F.lit(POSITIVE_CLASS)).alias("neg")).checkpoint()
    train_cells = cells.where(F.col("dataset") == "train")
    rule = train_cells.select("attribute", "value", _majority(F.col("pos"), F.col("neg")).alias("rule"))
    totals = train_cells.where(F.col("attribute") == F.lit(NOMINAL[0])).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"), F.coalesce(F.sum("neg"), F.lit(0)).alias("tn")).first()
    default = POSITIVE_CLASS if totals["tp"] > totals["tn"] else NEGATIVE_CLASS
    applied = cells.join(rule, ["attribute", "value"], "left").withColumn("default", F.lit(default))
    predicted = F.coalesce(F.col("rule"), F.col("default"))
    wrong = F.when(predicted == F.lit(POSITIVE_CLASS), F.col("neg")).otherwise(F.col("pos"))
    errors = applied.groupBy("attribute").agg(
        (F.sum(F.when(F.col("dataset") == "train", wrong)) /
         F.sum(F.when(F.col("dataset") == "train", F.col("pos") + F.col("neg")))).alias("training_error"),
        (F.sum(F.when(F.col("dataset") == "test", wrong)) /
         F.sum(F.when(F.col("dataset") == "test", F.col("pos") + F.col("neg")))).alias("test_error"))
    best = Window.orderBy(F.asc("training_error"), _attribute_order()[F.col("attribute")])
    return errors.withColumn("chosen", F.row_number().over(best) == 1).select(
        "attribute", "training_error", "test_error", "chosen")


def naive_bayes_scores(clean: DataFrame) -> DataFrame:
    """Per clean test row: the add-one-smoothed naive Bayes prediction, margin and correctness.

    score(c) = ln(count(c)/N) + sum_a ln((count(a=v, c) + 1) / (count(c) + K_a + 1)),
    with K_a the number of distinct training values of attribute a. Each
    attribute's count table is joined to the test rows on its value. Its rows
    are counted first: up to MAX_BROADCAST_VALUES it is broadcast and the test
    rows stay where they are; beyond that Spark chooses the join.
    """
    train = clean.where(F.col("dataset") == "train")
    test = clean.where(F.col("dataset") == "test")
    is_pos = F.col(LABEL) == F.lit(POSITIVE_CLASS)
    # One aggregation over all attributes, written once to the shared
    # checkpoint folder (it is bounded by the attributes' cardinality); the
    # priors, value counts and the eight joins below all read it instead of
    # scanning the training rows again.
    shared_dir(train.sparkSession)
    cells = (unpivot(train, NOMINAL, keep=[LABEL]).groupBy("attribute", "value")
             .agg(F.count_if(is_pos).alias("p"), F.count_if(~is_pos).alias("q"))).checkpoint()
    summary = cells.groupBy("attribute").agg(
        F.count("value").alias("k"), F.sum("p").alias("cp"), F.sum("q").alias("cn")).collect()
    n_values = {r["attribute"]: r["k"] for r in summary}
    cp = next((r["cp"] for r in summary if r["attribute"] == NOMINAL[0]), 0)
    cn = next((r["cn"] for r in summary if r["attribute"] == NOMINAL[0]), 0)
    if cp + cn == 0:
        raise ValueError("naive Bayes needs training rows")
    score_pos = F.lit(float("-inf") if cp == 0 else math.log(cp / (cp + cn)))
    score_neg = F.lit(float("-inf") if cn == 0 else math.log(cn / (cp + cn)))
    scored = test.select("person_id", LABEL, *NOMINAL)
    for a in NOMINAL:
        counts = cells.where(F.col("attribute") == F.lit(a)).select(
            F.col("value").alias(f"{a}__v"), F.col("p").alias(f"{a}__p"), F.col("q").alias(f"{a}__n"))
        if n_values.get(a, 0) <= MAX_BROADCAST_VALUES:
            counts = F.broadcast(counts)
        scored = scored.join(counts, scored[a] == counts[f"{a}__v"], "left")
        k_all = F.lit(n_values.get(a, 0))
        score_pos = score_pos + F.ln((F.coalesce(f"{a}__p", F.lit(0)) + 1) / (F.lit(cp) + k_all + 1))
        score_neg = score_neg + F.ln((F.coalesce(f"{a}__n", F.lit(0)) + 1) / (F.lit(cn) + k_all + 1))
    margin = score_pos - score_neg
    out = scored.select("person_id", LABEL, margin.alias("margin"))
    prediction = F.when(F.col("margin") > 0, F.lit(POSITIVE_CLASS)).otherwise(F.lit(NEGATIVE_CLASS))
    return out.select("person_id", prediction.alias("prediction"), "margin",
                      F.coalesce(prediction == F.col(LABEL), F.lit(False)).alias("correct"))
