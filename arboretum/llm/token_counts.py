"""Tokens per document in flat token files, which have no index.

A file is a row of little-endian token ids in which an end-of-document id closes every document.
It is read in blocks by many tasks. Each finds the separators of its block at once. A prefix scan over
one small row for each block, with its number of separators and the last of them, then tells every block how many
documents ended before it and where the one that it begins with began.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arboretum.llm.workers import prepare

BLOCK_BYTES = 16 << 20
# Blocks for one task to read, one after the other.
BLOCKS_PER_TASK = 4


def _separators(end_id: int, width: int, block_bytes: int):
    """Per block the positions of its end-of-document ids, counted in tokens from the file's start."""
    kind = {2: "<u2", 4: "<u4"}[width]

    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                files, path = FileSystem.from_uri(row["path"])
                with files.open_input_file(path) as f:
                    ids = np.frombuffer(f.read_at(min(block_bytes, row["tokens"] * width - row["start"]), row["start"]), kind)
                found = np.flatnonzero(ids == end_id) + row["start"] // width
                if row["start"] + block_bytes >= row["tokens"] * width:  # the file's end closes what is left
                    found = np.append(found, row["tokens"])
                yield pa.RecordBatch.from_pylist([row | {"found": found}], pa.schema(
                    [("path", pa.string()), ("tokens", pa.int64()), ("start", pa.int64()), ("found", pa.list_(pa.int64()))]))
    return scan


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document of the files in ``folder``: path, document (its place, from 0), n_tokens and closed.

    The separator is not counted, and two in a row enclose a document of 0 tokens. Tokens after the last
    separator are a document with closed false. Empty files have no documents; bytes
    after the last whole id are passed over. width: bytes of an id, 2 or 4.
    """
    prepare(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("tokens"))
    blocks = files.where("tokens > 0").withColumn("start", F.explode(F.sequence(F.lit(0), F.col("tokens") * width - 1, F.lit(block_bytes))))
    tasks = max(1, -(-blocks.count() // BLOCKS_PER_TASK))
    scanned = blocks.repartition(tasks, "path", "start").mapInArrow(
        _separators(end_id, width, block_bytes), "path string, tokens bigint, start bigint, found array<bigint>").checkpoint()
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    summed = scanned.select("path", "start", F.size("found").alias("n"), F.array_max("found").alias("end")).select(
        "path", "start", F.coalesce(F.max("end").over(before), F.lit(-1)).alias("last"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"))
    placed = scanned.join(summed, ["path", "start"])
    bounds = F.concat(F.array("last"), "found")
    rows = placed.withColumn("bounds", bounds).select("path", "tokens", "documents", "bounds", F.posexplode("found").alias("i", "at"))
    counted = rows.select("path", (F.col("documents") + F.col("i")).alias("document"),
                          (F.col("at") - F.col("bounds")[F.col("i")] - 1).alias("n_tokens"), (F.col("at") < F.col("tokens")).alias("closed"))
    return counted.where("closed or n_tokens > 0")
