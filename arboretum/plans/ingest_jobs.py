"""Ingest jobs: raw census text and the typed respondents table into clean records.

Every job takes the session and the folder holding the stored tables, and
returns a DataFrame. Jobs that must also persist something (clean tables,
quarantines, text exports) write it under a fresh folder in the cluster's
shared folder and return the written result read back, which also cuts the
lineage of what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboretum.operators import ingest
from arboretum.schema import BANNER_MARKER, CENSUS_FIELDS, FIELD_SEPARATOR, LABEL, NUMERIC
from arboretum.session import run_dir
from arboretum.sources import census_text
from arboretum.sources.tables import read_table

LINE_KEY = ["line_id"]
LINE_COLUMNS = ["line_id", "file_name", "line_no", "value"]


def census_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_lines")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean census records of the respondents table (see load_census_table)."""
    return ingest.clean_respondents(read_table(spark, data_dir, "respondents"))


# ------------------------------------------------------------- text lines

def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored lines as one text file per file name, then read the folder back."""
    folder = run_dir(spark, "census-text")
    census_text.write_lines(census_lines(spark, data_dir), folder)
    return census_text.scan_text(spark, folder)


def drop_banner_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.drop_banner_lines(census_lines(spark, data_dir)).select(*LINE_COLUMNS)


def drop_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.drop_empty_lines(census_lines(spark, data_dir)).select(*LINE_COLUMNS)


def drop_unknown_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.drop_unknown_rows(census_lines(spark, data_dir)).select(*LINE_COLUMNS)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.split_lines(census_lines(spark, data_dir), LINE_KEY)


def parse_records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return ingest.parse_records(census_lines(spark, data_dir), LINE_KEY, strict=strict)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.cleaning_counts(census_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed known lines with their reason; the full text goes to a quarantine table."""
    bad = ingest.quarantine_lines(census_lines(spark, data_dir), LINE_KEY, with_text=True)
    folder = run_dir(spark, "quarantine")
    bad.write.parquet(folder)
    return spark.read.parquet(folder).select("line_id", "file_name", "line_no", "reason", "field_name")


def first_line_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.first_line_per_file(census_lines(spark, data_dir))


def ingest_lines(spark: SparkSession, lines: DataFrame, output_path: str, strict: bool = False,
                 keys: list[str] | None = None) -> DataFrame:
    """Clean census lines into a table partitioned by dataset, with a quarantine and stage counts.

    One parsing pass writes ``output_path/lines``, partitioned by outcome
    (``record`` or ``quarantine``) and dataset: the clean records are the
    folder ``lines/outcome=record`` and the malformed lines, with their text,
    ``lines/outcome=quarantine``. Lines dropped before parsing leave a row without
    their text, so the per-file stage counts (``output_path/stage_counts``) come from
    the written table and the text is read once. Returns the written records.
    """
    keys = keys or LINE_KEY
    written = ingest.write_ingested(lines, f"{output_path}/lines", keys, strict=strict)
    ingest.counts_from_written(written).write.parquet(f"{output_path}/stage_counts")
    return written.where(F.col("outcome") == "record").select(*keys, "dataset", *[n for n, _ in CENSUS_FIELDS])


def ingest_text_folder(spark: SparkSession, text_path: str, output_path: str, strict: bool = False) -> DataFrame:
    """Ingest census text files under ``text_path``; lines are keyed by (file_name, line_no)."""
    lines = census_text.scan_text(spark, text_path)
    return ingest_lines(spark, lines, output_path, strict=strict, keys=["file_name", "line_no"])


def ingest_census_text(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return ingest_lines(spark, census_lines(spark, data_dir), run_dir(spark, "census-ingest"), strict=strict)


def clean_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records from the stored lines, without writing them (for downstream jobs)."""
    return ingest.clean_lines(census_lines(spark, data_dir), LINE_KEY)


# ------------------------------------------------------ typed respondents

def load_census_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Clean respondents into complete labelled records; written partitioned by dataset."""
    output_path = output_path or run_dir(spark, "census-table")
    clean = clean_rows(spark, data_dir)
    clean.write.partitionBy("dataset").parquet(output_path)
    return spark.read.schema(clean.schema).parquet(output_path).select(*ingest.CLEAN_COLUMNS)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.normalize_labels(read_table(spark, data_dir, "respondents"))


def trim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.trim_categories(read_table(spark, data_dir, "respondents"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n clean records with the smallest person_id, ranked 1..n (a top-k, not a sort)."""
    top = clean_rows(spark, data_dir).orderBy("person_id").limit(n)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy("person_id")).cast("int").alias("rank"),
                      "person_id", "dataset", "age", "education", "occupation", LABEL)


# ---------------------------------------------------------------- export

class NotRoundTrippable(ValueError):
    """A string field holds the field separator or a line break, so its text line could not be read back."""


def census_text_lines(clean: DataFrame) -> DataFrame:
    """(person_id, dataset, line): the 15 fields joined by comma plus space; test labels end with '.'."""
    parts = []
    for name, _ in CENSUS_FIELDS:
        value = F.col(name).cast("string")
        if name == LABEL:
            value = F.when(F.col("dataset") == "test", F.concat(value, F.lit("."))).otherwise(value)
        parts.append(value)
    return clean.select("person_id", "dataset", F.concat_ws(FIELD_SEPARATOR, *parts).alias("line"))


def export_text(spark: SparkSession, clean: DataFrame, output_path: str, overwrite: bool = False) -> DataFrame:
    """Write clean records as census text, one folder per dataset; the test folder starts with a banner.

    Within it the text lies under a file name by which the ingest tells test from training data. Fails,
    writing nothing, if any string field contains the separator or a line break.
    """
    strings = [n for n, t in CENSUS_FIELDS if n not in NUMERIC]
    clash = F.lit(False)
    for s in strings:
        clash = clash | F.coalesce(F.col(s).contains(FIELD_SEPARATOR) | F.col(s).rlike("[\\r\\n]"), F.lit(False))
    if clean.where(clash).limit(1).count() > 0:
        raise NotRoundTrippable("a string field contains the field separator or a line break")
    lines = census_text_lines(clean)
    mode = "overwrite" if overwrite else "errorifexists"
    banner = spark.createDataFrame([("test", f"{BANNER_MARKER} validator")], "dataset string, line string")
    # The banner is the first partition, so it makes the first part file of the test folder.
    (banner.coalesce(1).union(lines.select("dataset", "line"))
     .select("dataset", F.when(F.col("dataset") == "test", "census.test").otherwise("census.data").alias("file_name"),
             F.col("line").alias("value"))
     .write.mode(mode).partitionBy("dataset", "file_name").text(output_path))
    return lines


def export_census_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_text(spark, clean_rows(spark, data_dir), run_dir(spark, "census-export"))
