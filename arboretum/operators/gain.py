"""Exact information gain of the class for each attribute, and the best depth-1 split.

Nominal attributes split one branch per value. Continuous attributes split at
midpoints between adjacent distinct values; every candidate is scored from
running class counts over the distinct values, so the work is an aggregate
to (attribute, value, class) counts followed by windows over distinct values,
never over rows. Works for any number of classes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arboretum.functions.entropy import xlog2x
from arboretum.schema import LABEL, NEGATIVE_CLASS, NOMINAL, NUMERIC, POSITIVE_CLASS


def _class_counts(rows: DataFrame, columns: list[str], as_double: bool) -> DataFrame:
    """(attribute, value, class, o): row counts per attribute value and class."""
    long = rows.select(LABEL, F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"),
                 (F.col(c).cast("double") if as_double else F.col(c).cast("string")).alias("value"))
        for c in columns])))
    return long.groupBy("attribute", "value", LABEL).agg(F.count(F.lit(1)).alias("o"))


def nominal_gain(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(attribute, gain) for multiway splits, one branch per value."""
    counts = _class_counts(rows, columns or NOMINAL, as_double=False)
    per_value = counts.groupBy("attribute", "value").agg(
        F.sum("o").alias("n"), F.sum(xlog2x(F.col("o"))).alias("sxl"))
    children = per_value.groupBy("attribute").agg(
        F.sum("n").alias("n_all"), F.sum(xlog2x(F.col("n")) - F.col("sxl")).alias("nh_children"))
    parent = (counts.groupBy("attribute", LABEL).agg(F.sum("o").alias("o"))
              .groupBy("attribute").agg(F.sum(xlog2x(F.col("o"))).alias("sxl_all")))
    nh_all = xlog2x(F.col("n_all")) - F.col("sxl_all")
    return children.join(parent, "attribute").select(
        "attribute", ((nh_all - F.col("nh_children")) / F.col("n_all")).alias("gain"))


_CANDIDATE_SCHEMA = ("attribute string, threshold double, gain double, n_left bigint, n_right bigint, "
                     "left_pos bigint, right_pos bigint")


def _tie_safe(gain):
    """Gain rounded to 12 decimals for ordering: splits whose gains differ only by
    floating-point noise count as tied, so the stated tie rule decides."""
    return F.round(gain, 12)


def class_labels(rows: DataFrame) -> list[str]:
    """The distinct non-NULL class labels, sorted; a small dictionary brought to the driver."""
    return sorted(r[0] for r in rows.select(LABEL).where(F.col(LABEL).isNotNull()).distinct().collect())


def threshold_candidates(rows: DataFrame, columns: list[str] | None = None,
                         classes: list[str] | None = None) -> DataFrame:
    """Every midpoint split of every continuous attribute with its gain.

    Columns: attribute, threshold, gain, n_left, n_right, left_pos, right_pos
    (rows labelled with the positive class on each side). Class counts are
    pivoted into one column per class, so each candidate's entropies come
    straight from its running counts.
    """
    columns = columns or NUMERIC
    classes = classes if classes is not None else class_labels(rows)
    if not classes:
        return rows.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA)
    names = [f"c{i}" for i in range(len(classes))]
    long = rows.select(LABEL, F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("double").alias("value")) for c in columns])))
    per_value = (long.groupBy("attribute", "value").pivot(LABEL, classes).agg(F.count(F.lit(1)))
                 .na.fill(0, subset=classes))
    per_value = per_value.select("attribute", "value", *[F.col(f"`{c}`").alias(n) for c, n in zip(classes, names)])
    run = Window.partitionBy("attribute").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("attribute")
    ordered = Window.partitionBy("attribute").orderBy("value")
    scored = per_value.select(
        "attribute", "value", F.lead("value").over(ordered).alias("next_value"),
        *[F.sum(n).over(run).alias(f"l_{n}") for n in names],
        *[F.sum(n).over(whole).alias(f"t_{n}") for n in names])
    left = [F.col(f"l_{n}") for n in names]
    right = [F.col(f"t_{n}") - F.col(f"l_{n}") for n in names]
    total = [F.col(f"t_{n}") for n in names]

    def nh(parts):
        size = parts[0]
        for p in parts[1:]:
            size = size + p
        acc = xlog2x(size)
        for p in parts:
            acc = acc - xlog2x(p)
        return acc, size

    nh_all, n_all = nh(total)
    nh_left, n_left = nh(left)
    nh_right, n_right = nh(right)
    pos = classes.index(POSITIVE_CLASS) if POSITIVE_CLASS in classes else None
    left_pos = left[pos] if pos is not None else F.lit(0)
    right_pos = right[pos] if pos is not None else F.lit(0)
    return scored.where(F.col("next_value").isNotNull()).select(
        "attribute",
        ((F.col("value") + F.col("next_value")) / 2.0).alias("threshold"),
        ((nh_all - nh_left - nh_right) / n_all).alias("gain"),
        n_left.cast("bigint").alias("n_left"), n_right.cast("bigint").alias("n_right"),
        left_pos.cast("bigint").alias("left_pos"), right_pos.cast("bigint").alias("right_pos"))


def information_gain_per_attribute(train: DataFrame) -> DataFrame:
    """Gain of the class for each of the 14 features: multiway for nominal, best midpoint for continuous.

    The result has 14 rows; the training rows are kept for the three
    aggregations that produce it and released before it is returned.
    """
    spark = train.sparkSession
    rows = train.select(LABEL, *NUMERIC, *NOMINAL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nominal = {r["attribute"]: r["gain"] for r in nominal_gain(rows).collect()}
        best = Window.partitionBy("attribute").orderBy(F.desc(_tie_safe(F.col("gain"))), F.asc("threshold"))
        cont = {r["attribute"]: (r["gain"], r["threshold"]) for r in threshold_candidates(rows)
                .withColumn("r", F.row_number().over(best)).where("r = 1").collect()}
    finally:
        rows.unpersist()
    out = [(a, "nominal", nominal.get(a, 0.0), None) for a in NOMINAL]
    out += [(a, "continuous", *cont.get(a, (0.0, None))) for a in NUMERIC]
    return spark.createDataFrame(out, "attribute string, kind string, gain double, threshold double")


def best_root_split(train: DataFrame, features: tuple[str, ...] = ("education_num", "hours_per_week")) -> DataFrame:
    """The exact best depth-1 entropy split over the given continuous features.

    Ties go to the earlier feature, then to the smaller threshold. Each side
    predicts its majority class, ties to the negative class.
    """
    order = {f: i for i, f in enumerate(features)}
    rank = F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))])
    cands = threshold_candidates(train, list(features)).withColumn("feature_rank", rank[F.col("attribute")])
    best = cands.orderBy(F.desc(_tie_safe(F.col("gain"))), F.asc("feature_rank"), F.asc("threshold")).limit(1)

    def majority(pos, n):
        return F.when(pos * 2 > n, F.lit(POSITIVE_CLASS)).otherwise(F.lit(NEGATIVE_CLASS))

    return best.select(
        F.col("attribute").alias("feature"), "threshold", "gain", "n_left", "n_right",
        majority(F.col("left_pos"), F.col("n_left")).alias("left_prediction"),
        majority(F.col("right_pos"), F.col("n_right")).alias("right_prediction"))
