"""Jobs over the change feed, score requests and observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboretum.operators import changes, profile, requests
from arboretum.plans.ingest_jobs import clean_rows
from arboretum.session import run_dir
from arboretum.sources.tables import read_table
from arboretum.streaming import changes as records

DEFAULT_AS_OF = "2026-07-01 00:00:00"


def apply_record_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole change feed into a table of the respondents, in place, and return its newest version."""
    table = run_dir(spark, "respondents")
    records.create_records(read_table(spark, data_dir, "respondents"), table)
    records.merge_updates(read_table(spark, data_dir, "record_updates"), table)
    return records.current_records(spark, table)


def respondents_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return changes.respondents_as_of(read_table(spark, data_dir, "respondents"),
                                     read_table(spark, data_dir, "record_updates"), as_of)


def respondent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every respondent as a table, from which the survey can be read as of any moment."""
    folder = run_dir(spark, "respondent-history")
    changes.respondent_history(read_table(spark, data_dir, "respondents"), read_table(spark, data_dir, "record_updates")).write.parquet(folder)
    return spark.read.parquet(folder)


def dedupe_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request over the whole table (the batch form of the streaming dedupe)."""
    return requests.dedupe_summary(requests.request_partials(read_table(spark, data_dir, "score_requests")))


def resolve_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.resolve_outcomes(read_table(spark, data_dir, "request_outcomes"),
                                     read_table(spark, data_dir, "score_requests"))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per nominal attribute between clean training rows and unique score requests."""
    train = clean_rows(spark, data_dir).where(F.col("dataset") == "train")
    reference = profile.nominal_counts(train)
    current = requests.request_value_counts(read_table(spark, data_dir, "score_requests"))
    return profile.population_stability(reference, current)
