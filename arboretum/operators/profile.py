"""Profiles of census records: statistics, frequencies, shares, drift and association.

Each profile is a single scan. Wide aggregates (one column per attribute and
statistic) are computed in one pass and unpivoted afterwards, so the number of
scans does not grow with the number of attributes. Frequency tables unpivot
first and aggregate once; the map-side partial aggregation collapses hot
values before the shuffle, so a value holding a third of the rows costs no
more than any other.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arboretum.functions.text import canonical_label, contains_unknown, trim_ctl
from arboretum.schema import (
    FIELD_NAMES, LABEL, NOMINAL, NUMERIC, POSITIVE_CLASS, STRING_FIELDS,
)

# Histogram bin widths of the continuous attributes.
HISTOGRAM_WIDTHS: dict[str, int] = {
    "age": 5, "fnlwgt": 50000, "education_num": 1,
    "capital_gain": 1000, "capital_loss": 100, "hours_per_week": 5,
}


def unpivot(df: DataFrame, columns: list[str], keep: list[str] | None = None,
            name: str = "attribute", value: str = "value") -> DataFrame:
    """Long form (keep..., attribute, value) of the given columns, values as strings."""
    keep = keep or []
    return (df.select(*keep, *[F.col(c).cast("string").alias(c) for c in columns])
            .unpivot(keep, columns, name, value))


def _is_positive(label: str = LABEL) -> Column:
    return (F.col(label) == F.lit(POSITIVE_CLASS)).cast("int")


# ----------------------------------------------------------------- numeric

def numeric_stats(clean: DataFrame, by: str = "dataset") -> DataFrame:
    """Per dataset and continuous attribute: n, mean, population stddev, max, min."""
    aggs = []
    for c in NUMERIC:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_pop(c).alias(f"{c}__stddev"), F.max(c).alias(f"{c}__max"),
                 F.min(c).alias(f"{c}__min")]
    wide = clean.groupBy(by).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("attribute"), F.col(f"{c}__n").alias("n"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                     F.col(f"{c}__max").alias("max"), F.col(f"{c}__min").alias("min"))
            for c in NUMERIC]
    return wide.select(by, F.inline(F.array(*rows)))


def numeric_histogram(clean: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Per dataset, attribute and fixed-width bin start: the row count."""
    widths = widths or HISTOGRAM_WIDTHS
    long = clean.select("dataset", F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"),
                 (F.floor(F.col(c) / F.lit(w)) * F.lit(w)).cast("bigint").alias("bin_start"))
        for c, w in widths.items()])))
    return long.groupBy("dataset", "attribute", "bin_start").agg(F.count(F.lit(1)).alias("n"))


def numeric_correlations(rows: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of continuous attributes (15 rows).

    NULL when either attribute is constant.
    """
    pairs = list(combinations(NUMERIC, 2))
    aggs = [F.count(F.lit(1)).alias("n")]
    for a in NUMERIC:
        aggs.append(F.stddev_pop(a).alias(f"{a}__sd"))
    for a, b in pairs:
        aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}"))
    wide = rows.agg(*aggs)
    out = []
    for a, b in pairs:
        defined = (F.col(f"{a}__sd") > 0) & (F.col(f"{b}__sd") > 0)
        out.append(F.struct(F.lit(a).alias("attribute_a"), F.lit(b).alias("attribute_b"),
                            F.col("n").alias("n"),
                            F.when(defined, F.col(f"{a}__{b}")).alias("correlation")))
    return wide.select(F.inline(F.array(*out)))


# ----------------------------------------------------------------- nominal

def value_frequencies(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per dataset, attribute and occurring value: the row count n."""
    columns = columns or STRING_FIELDS
    return (unpivot(clean, columns, keep=["dataset"])
            .groupBy("dataset", "attribute", "value").agg(F.count(F.lit(1)).alias("n")))


def distinct_counts(clean: DataFrame) -> DataFrame:
    """Per dataset and attribute: the exact number of distinct values.

    Derived from the frequency table, which avoids one Expand per attribute
    that several count-distinct aggregates would add.
    """
    return (value_frequencies(clean).groupBy("dataset", "attribute")
            .agg(F.count(F.lit(1)).alias("n_distinct")))


def rank_by_frequency(clean: DataFrame) -> DataFrame:
    """Per dataset and attribute, values ranked by descending count, ties by value."""
    w = Window.partitionBy("dataset", "attribute").orderBy(F.desc("n"), F.asc("value"))
    return value_frequencies(clean).withColumn("rank", F.row_number().over(w).cast("int"))


def class_distribution(clean: DataFrame) -> DataFrame:
    """Per dataset and class: n and the unrounded percentage of the dataset's rows."""
    counts = clean.groupBy("dataset", LABEL).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("dataset"))
    return counts.withColumn("pct", F.col("n") * F.lit(100.0) / total)


def class_share_with_unknowns(respondents: DataFrame, clean: DataFrame) -> DataFrame:
    """Class shares per dataset over all labelled rows (``all``) and clean rows (``known``)."""
    everything = (respondents.where(F.col(LABEL).isNotNull())
                  .select("dataset", canonical_label(F.col(LABEL)).alias(LABEL), F.lit("all").alias("scope")))
    known = clean.select("dataset", LABEL, F.lit("known").alias("scope"))
    counts = (everything.unionByName(known).groupBy("dataset", "scope", LABEL)
              .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("dataset", "scope"))
    return counts.withColumn("pct", F.col("n") * F.lit(100.0) / total)


def missing_value_report(respondents: DataFrame) -> DataFrame:
    """Per dataset and census field (plus ``any``): NULLs, ``?`` values and unknowns."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    any_null = F.lit(False)
    any_question = F.lit(False)
    for name in FIELD_NAMES:
        is_null = F.col(name).isNull()
        is_question = (F.coalesce(contains_unknown(F.col(name)), F.lit(False))
                       if name in STRING_FIELDS else F.lit(False))
        aggs += [F.count_if(is_null).alias(f"{name}__null"), F.count_if(is_question).alias(f"{name}__q")]
        any_null = any_null | is_null
        any_question = any_question | is_question
    aggs += [F.count_if(any_null).alias("any__null"), F.count_if(any_question).alias("any__q"),
             F.count_if(any_null | any_question).alias("any__unknown")]
    wide = respondents.groupBy("dataset").agg(*aggs)
    rows = [F.struct(F.lit(n).alias("attribute"), F.col("n_rows").alias("n_rows"),
                     F.col(f"{n}__null").alias("n_null"), F.col(f"{n}__q").alias("n_question"),
                     (F.col(f"{n}__null") + F.col(f"{n}__q")).alias("n_unknown"))
            for n in FIELD_NAMES]
    rows.append(F.struct(F.lit("any").alias("attribute"), F.col("n_rows").alias("n_rows"),
                         F.col("any__null").alias("n_null"), F.col("any__q").alias("n_question"),
                         F.col("any__unknown").alias("n_unknown")))
    return wide.select("dataset", F.inline(F.array(*rows)))


# ------------------------------------------------------------ class shares

def class_share_cube(train: DataFrame) -> DataFrame:
    """Share over 50K for every combination and roll-up of sex, race and marital status.

    level is a bitmask: 4 when sex is rolled up, 2 for race, 1 for marital status.
    """
    return (train.cube("sex", "race", "marital_status")
            .agg(F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("n"),
                 (F.avg(_is_positive()) * F.lit(100.0)).alias("pct_over_50k"))
            .select("level", "sex", "race", "marital_status", "n", "pct_over_50k"))


def profile_by_state(clean: DataFrame, states: DataFrame) -> DataFrame:
    """Per state and dataset: n, share over 50K, mean age and hours, with state name and region.

    Aggregates first, so the (fixed, 51-row) states table joins a table of
    one row per state and dataset.
    """
    per_state = clean.groupBy("state_code", "dataset").agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(_is_positive()) * F.lit(100.0)).alias("pct_over_50k"),
        F.avg("age").alias("mean_age"), F.avg("hours_per_week").alias("mean_hours"))
    return (per_state.join(states.select("state_code", "state_name", "region"), "state_code", "left")
            .select("state_code", "state_name", "region", "dataset", "n", "pct_over_50k",
                    "mean_age", "mean_hours"))


def weighted_class_share(clean: DataFrame) -> DataFrame:
    """Per dataset: plain and fnlwgt-weighted share over 50K."""
    w = F.col("fnlwgt").cast("bigint")
    return clean.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("weight_total"),
        (F.avg(_is_positive()) * F.lit(100.0)).alias("pct_over_50k"),
        (F.sum(w * _is_positive()) * F.lit(100.0) / F.sum(w)).alias("weighted_pct_over_50k"))


def weighted_totals_by_state(clean: DataFrame, states: DataFrame) -> DataFrame:
    """Per listed state: clean rows, weighted population, weighted count over 50K, coverage."""
    w = F.col("fnlwgt").cast("bigint")
    per_state = clean.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(w).alias("est_population"),
        F.sum(w * _is_positive()).alias("est_over_50k"))
    return (states.select("state_code", "region", "population_16plus")
            .join(per_state, "state_code", "left")
            .select("state_code", "region", "population_16plus",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("est_population", F.lit(0)).cast("bigint").alias("est_population"),
                    F.coalesce("est_over_50k", F.lit(0)).cast("bigint").alias("est_over_50k"),
                    (F.coalesce("est_population", F.lit(0)) / F.col("population_16plus")).alias("coverage")))


# --------------------------------------------------- association and drift

def chi_square_by_attribute(train: DataFrame) -> DataFrame:
    """Chi-square of independence between each nominal attribute and the class.

    Uses chi2 = n * sum(O^2 / (row total * column total)) - n, so only
    occurring cells are needed; zero cells add nothing to the sum.
    """
    cells = (unpivot(train, NOMINAL, keep=[LABEL])
             .groupBy("attribute", "value", LABEL).agg(F.count(F.lit(1)).alias("o")))
    by_value = Window.partitionBy("attribute", "value")
    by_class = Window.partitionBy("attribute", LABEL)
    by_attr = Window.partitionBy("attribute")
    terms = cells.select(
        "attribute", "value", LABEL, "o",
        F.sum("o").over(by_value).alias("r"), F.sum("o").over(by_class).alias("c"),
        F.sum("o").over(by_attr).alias("n"))
    return terms.groupBy("attribute").agg(
        F.count_distinct("value").alias("n_values"),
        F.count_distinct(LABEL).alias("n_classes"),
        F.first("n").alias("n"),
        F.sum(F.col("o").cast("double") * F.col("o") / (F.col("r").cast("double") * F.col("c"))).alias("s"),
    ).select("attribute", "n_values",
             ((F.col("n_values") - 1) * (F.col("n_classes") - 1)).alias("dof"),
             (F.col("n") * F.col("s") - F.col("n")).alias("chi2"))


def population_stability(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Population stability index per attribute between two value-count tables.

    Both inputs have (attribute, value, n). Values seen on one side only get
    count 0 on the other; add-0.5 smoothing keeps every term finite.
    """
    both = (reference.select("attribute", "value", F.col("n").alias("a"), F.lit(0).cast("bigint").alias("b"))
            .unionByName(current.select("attribute", "value", F.lit(0).cast("bigint").alias("a"),
                                        F.col("n").alias("b")))
            .groupBy("attribute", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    by_attr = Window.partitionBy("attribute")
    shares = both.select(
        "attribute", "a", "b",
        F.sum("a").over(by_attr).alias("na"), F.sum("b").over(by_attr).alias("nb"),
        F.count(F.lit(1)).over(by_attr).alias("k"))
    p = (F.col("a") + 0.5) / (F.col("na") + 0.5 * F.col("k"))
    q = (F.col("b") + 0.5) / (F.col("nb") + 0.5 * F.col("k"))
    return shares.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum((q - p) * F.ln(q / p)).alias("psi"))


def nominal_counts(rows: DataFrame, columns: list[str] | None = None, clean_values: bool = False) -> DataFrame:
    """(attribute, value, n) over the given nominal columns, NULLs left out.

    With ``clean_values`` values are trimmed and ``?`` is left out as well.
    """
    long = unpivot(rows, columns or NOMINAL)
    if clean_values:
        long = long.select("attribute", trim_ctl(F.col("value")).alias("value"))
        long = long.where(F.col("value") != F.lit("?"))
    return (long.where(F.col("value").isNotNull())
            .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n")))


def train_test_drift(clean: DataFrame) -> DataFrame:
    """PSI of each nominal attribute between clean training and test rows."""
    train = nominal_counts(clean.where(F.col("dataset") == "train"))
    test = nominal_counts(clean.where(F.col("dataset") == "test"))
    return population_stability(train, test)


def numeric_drift(clean: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """PSI of each continuous attribute between clean training and test rows, over histogram bins."""
    widths = widths or HISTOGRAM_WIDTHS
    bins = numeric_histogram(clean, widths).select("dataset", "attribute", F.col("bin_start").cast("string").alias("value"), "n")
    train = bins.where(F.col("dataset") == "train").drop("dataset")
    test = bins.where(F.col("dataset") == "test").drop("dataset")
    return population_stability(train, test).withColumnRenamed("n_values", "n_bins")


def unseen_test_categories(clean: DataFrame) -> DataFrame:
    """Nominal values occurring in clean test rows but in no clean training row."""
    test = nominal_counts(clean.where(F.col("dataset") == "test")).withColumnRenamed("n", "n_test")
    train = nominal_counts(clean.where(F.col("dataset") == "train")).select("attribute", "value")
    return test.join(train, ["attribute", "value"], "left_anti")


# --------------------------------------------------------- duplicate audit

def duplicate_conflicting_instances(clean: DataFrame) -> DataFrame:
    """Counts of repeated feature combinations and of those carrying both classes.

    min/max of the label per group aggregate partially, so a very large
    group is reduced on the map side instead of in one task.
    """
    features = [c for c in FIELD_NAMES if c != LABEL]
    groups = clean.groupBy(*features).agg(
        F.count(F.lit(1)).alias("n"), F.min(LABEL).alias("lo"), F.max(LABEL).alias("hi"))
    repeated = F.col("n") >= 2
    conflicting = repeated & (F.col("lo") != F.col("hi"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_if(repeated).alias("n_repeated_groups"),
        F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).cast("bigint").alias("n_rows_in_repeated_groups"),
        F.count_if(conflicting).alias("n_conflicting_groups"),
        F.coalesce(F.sum(F.when(conflicting, F.col("n"))), F.lit(0)).cast("bigint").alias("n_rows_in_conflicting_groups"),
    )
