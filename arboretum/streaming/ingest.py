"""Streaming ingest: census lines and respondents rows into clean records as they arrive.

Both cleanings treat each row on its own, so they need no state: the same
expressions as the batch jobs run on each micro-batch, and the file sink's
commit log makes the written output exactly once across restarts. Nothing
is dropped for lateness, because nothing waits on event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboretum.operators import ingest
from arboretum.schema import CENSUS_FIELDS, CLEAN_COLUMNS
from arboretum.streaming.batches import (
    CENSUS_LINES_SCHEMA, RESPONDENTS_SCHEMA, read_stream, run_to_end,
)

RECORD_COLUMNS = ["line_id", "dataset"] + [n for n, _ in CENSUS_FIELDS]


def ingest_lines_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Stream census lines into ``output_path``: records and quarantined lines, partitioned by outcome
    and dataset, from one parse of each line."""
    lines = read_stream(spark, source, CENSUS_LINES_SCHEMA, max_files)
    rows = ingest.ingested_rows(lines, ["line_id"])
    run_to_end(rows.writeStream.format("parquet").partitionBy("outcome", "dataset").option("path", output_path),
               checkpoint)


def read_ingested(spark: SparkSession, output_path: str) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) as committed by :func:`ingest_lines_stream`.

    The whole sink folder is read, so only files recorded in its commit log count.
    """
    rows = spark.read.parquet(output_path)
    records = rows.where(F.col("outcome") == "record").select(*RECORD_COLUMNS)
    quarantine = rows.where(F.col("outcome") == "quarantine").select(
        "line_id", "file_name", "line_no", "reason", "field_name", "value")
    return records, quarantine


def clean_respondents_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                             max_files: int | None = None) -> None:
    """Stream respondents rows into the clean census table at ``output_path`` (by dataset)."""
    rows = read_stream(spark, source, RESPONDENTS_SCHEMA, max_files)
    clean = ingest.clean_respondents(rows)
    run_to_end(clean.writeStream.format("parquet").partitionBy("dataset").option("path", output_path), checkpoint)


def read_clean(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(*CLEAN_COLUMNS)
