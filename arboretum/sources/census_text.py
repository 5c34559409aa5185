"""Census text files: writing lines out and scanning folders of them back.

A census file is plain text, one record per line, with no header. Reading keeps
each line's file name and its 1-based position, computed without reading a
file in one task: lines are counted per input split, the counts are summed
in split order per file, and each line adds its index within its split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arboretum.session import run_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def write_lines(lines: DataFrame, base_path: str, mode: str = "errorifexists") -> None:
    """Write (file_name, line_no, value) rows as text, one file per file_name.

    Each file lands in ``base_path/file_name=<name>/`` with its lines in
    line_no order. Files are independent, so they are written in parallel,
    one task per file.
    """
    (lines.select("file_name", "line_no", "value")
     .repartition("file_name")
     .sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value")
     .write.mode(mode).partitionBy("file_name").text(base_path))


def scan_text(spark: SparkSession, base_path: str) -> DataFrame:
    """Every text file under ``base_path``, one row per line: file_name, line_no, value.

    file_name is the folder value written by :func:`write_lines`, or the base
    name of the file for plain folders. A carriage return before the newline
    is part of the line end. Files of one name are numbered on, in the order of
    their paths. Empty and whitespace-only lines are kept.
    """
    raw = spark.read.text(base_path)
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    rows = raw.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    ).withColumn("_row", F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    # One row per input split: its first row index and its line count.
    splits = rows.groupBy("file_name", "_path", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy("file_name").orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first_row",
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_before"))
    # One row per split, written as a table so that Spark knows its size: while it is
    # small, Spark broadcasts it and the text is numbered where it is read.
    folder = run_dir(spark, "line-offsets")
    offsets.write.parquet(folder)
    offsets = spark.read.schema(offsets.schema).parquet(folder)
    return (rows.join(offsets, ["_path", "_block"])
            .select("file_name",
                    (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).cast("int").alias("line_no"),
                    "value"))
