"""Profiling and data-quality jobs over clean census records and the raw survey tables.

Each job takes the session and the folder holding the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arboretum.operators import gain, profile, quality, raking
from arboretum.operators.ingest import clean_lines
from arboretum.plans.ingest_jobs import LINE_KEY, census_lines, clean_rows
from arboretum.schema import LABEL, NUMERIC, STRING_FIELDS
from arboretum.session import run_dir
from arboretum.sources.tables import read_table

# Columns whose distinct-count estimate falls below this are counted exactly.
EXACT_BELOW = 1000


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(spark, data_dir).where(F.col("dataset") == "train")


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_states")


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_stats(clean_rows(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_counts(clean_rows(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_frequencies(clean_rows(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_distribution(clean_rows(spark, data_dir))


def rank_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rank_by_frequency(clean_rows(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_value_report(read_table(spark, data_dir, "respondents"))


def class_share_with_unknowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_share_with_unknowns(read_table(spark, data_dir, "respondents"), clean_rows(spark, data_dir))


def duplicate_conflicting_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_conflicting_instances(clean_rows(spark, data_dir))


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_histogram(clean_rows(spark, data_dir))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_correlations(_train(spark, data_dir))


def profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_by_state(clean_rows(spark, data_dir), _states(spark, data_dir))


def weighted_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weighted_class_share(clean_rows(spark, data_dir))


def weighted_totals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weighted_totals_by_state(clean_rows(spark, data_dir), _states(spark, data_dir))


def class_share_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_share_cube(_train(spark, data_dir))


def chi_square_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.chi_square_by_attribute(_train(spark, data_dir))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.train_test_drift(clean_rows(spark, data_dir))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_drift(clean_rows(spark, data_dir))


def unseen_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.unseen_test_categories(clean_rows(spark, data_dir))


def information_gain_per_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return gain.information_gain_per_attribute(_train(spark, data_dir))


def best_root_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return gain.best_root_split(_train(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL values of every respondents column: sketched, exact where small.

    HyperLogLog++ with a 1% relative standard deviation keeps large counts
    well within 5%. Values are unpivoted (as text, which keeps distinct
    values distinct) so that each column gets its own sketch in a grouped
    aggregate; one row holding a sketch per column would make a very wide
    aggregation buffer.
    """
    respondents = read_table(spark, data_dir, "respondents")
    long = profile.unpivot(respondents, respondents.columns, name="column_name")
    estimates = {r[0]: r[1] for r in long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd)).collect()}
    # Sketches are not exact for small cardinalities; columns estimated below
    # EXACT_BELOW are counted exactly, a pass whose shuffle is bounded by
    # those columns' few distinct values.
    small = [c for c, n in estimates.items() if n < EXACT_BELOW]
    if small:
        exact = (long.where(F.col("column_name").isin(small) & F.col("value").isNotNull())
                 .groupBy("column_name", "value").agg(F.lit(1).alias("one"))
                 .groupBy("column_name").count().collect())
        estimates.update({c: 0 for c in small})
        estimates.update({r[0]: r[1] for r in exact})
    return spark.createDataFrame([(c, float(n)) for c, n in estimates.items()],
                                 "column_name string, approx_distinct double")


QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and upper percentiles of each continuous attribute over clean rows.

    percentile_approx returns a value present in the data; with accuracy
    10,000 its rank error stays below 1 / 10,000 of the rows.
    """
    clean = clean_rows(spark, data_dir)
    wide = clean.agg(*[F.percentile_approx(F.col(c), QUANTILES, accuracy).alias(c) for c in NUMERIC])
    rows = F.array(*[F.struct(F.lit(c).alias("attribute"), F.lit(q).alias("q"),
                              F.col(c)[i].cast("double").alias("value"))
                     for c in NUMERIC for i, q in enumerate(QUANTILES)])
    return wide.select(F.inline(rows))


def domain_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the declared domains; violating respondent rows go to a quarantine table."""
    respondents = read_table(spark, data_dir, "respondents")
    domains = read_table(spark, data_dir, "category_domains")
    violations = quality.domain_violations(respondents, domains)
    folder = run_dir(spark, "domain-quarantine")
    violations.write.parquet(f"{folder}/violations")
    written = spark.read.parquet(f"{folder}/violations")
    respondents.join(written.select("person_id").distinct(), "person_id", "left_semi").write.parquet(
        f"{folder}/rows")
    return written


def extraction_conditions_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.extraction_condition_failures(read_table(spark, data_dir, "respondents"))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_rows_report(read_table(spark, data_dir, "respondents"))


def household_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.household_summary(read_table(spark, data_dir, "respondents"))


def profile_report(clean: DataFrame) -> DataFrame:
    """(dataset, attribute, metric, value, number): statistics, cardinalities, frequencies, shares.

    Two scans of the records: one wide numeric aggregate and one unpivoted
    frequency aggregate, from which cardinalities and shares are derived.
    """
    stats = profile.numeric_stats(clean)
    metrics = [("count", "n"), ("mean", "mean"), ("stddev", "stddev"), ("max", "max"), ("min", "min")]
    numeric = stats.select("dataset", "attribute", F.inline(F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.lit(None).cast("string").alias("value"),
                 F.col(column).cast("double").alias("number"))
        for metric, column in metrics])))
    freq = profile.value_frequencies(clean, STRING_FIELDS)
    frequency = freq.select("dataset", "attribute", F.lit("frequency").alias("metric"), "value",
                            F.col("n").cast("double").alias("number"))
    distinct = freq.groupBy("dataset", "attribute").agg(F.count(F.lit(1)).cast("double").alias("number")).select(
        "dataset", "attribute", F.lit("distinct").alias("metric"), F.lit(None).cast("string").alias("value"), "number")
    label = freq.where(F.col("attribute") == LABEL)
    share = label.select("dataset", "attribute", F.lit("share").alias("metric"), "value",
                         (F.col("n") * F.lit(100.0) / F.sum("n").over(Window.partitionBy("dataset"))).alias("number"))
    return numeric.unionByName(frequency).unionByName(distinct).unionByName(share)


def profile_census_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of clean records ingested from the census text; written as one table."""
    folder = run_dir(spark, "profile-report")
    records = clean_lines(census_lines(spark, data_dir), LINE_KEY)
    # Each of the report's passes then reads only the columns it needs, and no line is parsed twice.
    records.write.parquet(f"{folder}/records")
    profile_report(spark.read.schema(records.schema).parquet(f"{folder}/records")).write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def rake_survey_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey weights raked to the populations of states, origins and races."""
    return raking.rake_weights(*(read_table(spark, data_dir, name) for name in (
        "respondents", "respondent_origins", "survey_states", "population_controls")))
