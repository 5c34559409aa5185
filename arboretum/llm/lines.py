"""Removal of lines that many sites share: menus, notices and other boilerplate.

For every line a HyperLogLog sketch estimates on how many sites it stands; sketches
merge as partial aggregates. Lines near the threshold are counted exactly. A page
without any line of its own is a copy rather than a page with boilerplate, and is left as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboretum.session import shared_dir

MIN_SITES = 10
SKETCH_BITS = 10
# Three standard errors of an estimate by a sketch of 2^SKETCH_BITS registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)

_BLANK = r"^[\x20\x09-\x0D]*$"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that stand on ``min_sites`` sites or more. Blank lines and NULL sources don't count."""
    lines = docs.select("source", F.explode(F.array_distinct(_lines(F.col("text")))).alias("line"))
    lines = lines.where(~F.col("line").rlike(_BLANK) & F.col("source").isNotNull()).select("source", F.xxhash64("line").alias("line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS)).alias("sites"))
    spread = spread.where(F.col("sites") >= min_sites * (1 - MARGIN) - 1).checkpoint()
    unsure = spread.where(F.col("sites") <= min_sites * (1 + MARGIN) + 1).select("line")
    exact = (lines.join(unsure, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") > min_sites * (1 + MARGIN) + 1).select("line").union(exact.select("line"))


def drop_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Take shared lines out of every text that has other lines too, and add lines_removed.

    Needs doc_id, text and source; all other columns stay as they are. The order of the
    other lines stays, and a text without shared lines stays byte for byte. NULL and empty texts stay, with
    0 lines removed. Repeated rows lose the same lines.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("lines_removed")
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    held = docs.select(key.alias("_key"), F.explode(F.transform(_lines(F.col("text")), lambda x: F.xxhash64(x))).alias("line"))
    shared = held.join(boilerplate_lines(docs, min_sites), "line", "left_semi").groupBy("_key").agg(F.collect_set("line").alias("_shared"))
    rest = F.filter(_lines(F.col("text")), lambda x: ~F.array_contains("_shared", F.xxhash64(x)))
    joined = docs.withColumn("_key", key).join(shared, "_key", "left").withColumn("_rest", F.when(F.col("_shared").isNotNull(), rest))
    cut = F.coalesce(F.exists("_rest", lambda x: ~x.rlike(_BLANK)), F.lit(False))
    return joined.select(
        *[F.when(cut, F.array_join("_rest", "\n")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.when(cut, F.size(_lines(F.col("text"))) - F.size("_rest")).otherwise(0).alias("lines_removed"))
