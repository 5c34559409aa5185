"""Data-quality checks on the typed respondents table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arboretum.functions.text import canonical_label, trim_ctl
from arboretum.operators.profile import unpivot
from arboretum.schema import LABEL, POSITIVE_CLASS, STRING_FIELDS

# The data set's documented extraction conditions: column and the value it must exceed, in report order.
EXTRACTION_CONDITIONS = [("age", 16), ("fnlwgt", 1), ("hours_per_week", 0)]

_LATE_AFTER_HOURS = 14 * 24


def domain_violations(respondents: DataFrame, domains: DataFrame) -> DataFrame:
    """(person_id, attribute, value) for every value outside its declared domain.

    Values are trimmed of U+0000-U+0020 (the label also loses one trailing
    period); NULL and ``?`` are unknowns, not violations.
    """
    long = unpivot(respondents, STRING_FIELDS, keep=["person_id"])
    value = F.when(F.col("attribute") == LABEL, canonical_label(F.col("value"))).otherwise(trim_ctl(F.col("value")))
    candidates = (long.select("person_id", "attribute", value.alias("value"))
                  .where(F.col("value").isNotNull() & (F.col("value") != F.lit("?"))))
    declared = domains.select("attribute", "value").distinct()
    return candidates.join(declared, ["attribute", "value"], "left_anti").select(
        "person_id", "attribute", "value")


def extraction_condition_failures(respondents: DataFrame) -> DataFrame:
    """(person_id, failed) for respondents breaking age > 16, fnlwgt > 1 or hours > 0.

    A NULL value fails its condition.
    """
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.col(name) > F.lit(bound), F.lit(False)), F.lit(name))
        for name, bound in EXTRACTION_CONDITIONS]))
    return (respondents.select("person_id", failed.alias("failed"))
            .where(F.size("failed") > 0))


def late_rows_report(respondents: DataFrame, late_after_hours: int = _LATE_AFTER_HOURS) -> DataFrame:
    """Per dataset and interview month: rows, late rows and the largest delay in whole hours."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("interviewed_at"), F.col("loaded_at"))
    hour_us = 3_600_000_000
    return (respondents.select(
        "dataset", F.date_format("interviewed_at", "yyyy-MM").alias("interview_month"),
        delay_us.alias("delay_us"))
        .groupBy("dataset", "interview_month").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay_us") > F.lit(late_after_hours * hour_us)).alias("n_late"),
            F.floor(F.max("delay_us") / F.lit(hour_us)).cast("bigint").alias("max_delay_hours")))


def household_summary(respondents: DataFrame) -> DataFrame:
    """Per household: members, labelled members, members over 50K, total weight, state, oldest age."""
    over = (canonical_label(F.col(LABEL)) == F.lit(POSITIVE_CLASS))
    return (respondents.where(F.col("household_id").isNotNull())
            .groupBy("household_id").agg(
                F.min("state_code").alias("state_code"),
                F.count(F.lit(1)).alias("n_members"),
                F.count(LABEL).alias("n_labelled"),
                F.count_if(F.coalesce(over, F.lit(False))).alias("n_over_50k"),
                F.sum(F.col("fnlwgt").cast("bigint")).alias("total_weight"),
                F.max("age").alias("max_age")))
