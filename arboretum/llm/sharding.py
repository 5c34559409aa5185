"""Shards of nearly equal size, cut along a key that keeps equal texts side by side.

Keys are sampled with a chance in proportion to their row's size, and quantiles of the
sample become the boundaries of ranges. Ranges that still hold too many rows are cut
further. Running sums within the ranges then place every row on one line of bytes,
which is cut into equal shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arboretum.session import shared_dir

SHARDS = 24
RANGES = 128
# Keys sampled for each boundary.
SAMPLES_PER_RANGE = 100
# Rows of a range from which on it is cut further, so that each piece is sorted by one task.
ROWS_PER_PIECE = 500_000
# Pieces that an overfull range is cut into.
PIECES = 64


def _range_of(key: Column, bounds: list[int], first: int = 0) -> Column:
    """Number of the range a key is in, by halving the sorted boundaries."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key < bounds[middle], _range_of(key, bounds[:middle], first)).otherwise(
        _range_of(key, bounds[middle + 1:], first + middle + 1))


def cut(rows: DataFrame, bounds: list[int], rows_per_piece: int) -> DataFrame:
    """Add range and piece to every row: ordered by both, rows are in the order of their keys.

    Ranges end at the given boundaries. One with too many rows is cut at quantiles of its own keys, so that short
    texts with many copies, which fill few bytes and little room among the keys, are parted like all others.
    """
    ranged = rows.withColumn("range", _range_of(F.col("key"), bounds))
    cuts = F.percentile_approx("key", [i / PIECES for i in range(1, PIECES)], 20 * PIECES)
    # At most RANGES rows, one for each overfull range.
    overfull = ranged.groupBy("range").agg(F.count("*").alias("n"), cuts.alias("cuts")).where(F.col("n") > rows_per_piece).drop("n")
    piece = F.coalesce(F.size(F.filter("cuts", lambda c: c <= F.col("key"))), F.lit(0))
    return ranged.join(F.broadcast(overfull), "range", "left").withColumn("piece", F.when(F.col("cuts").isNull(), 0).otherwise(piece)).drop("cuts")


def assign_shards(docs: DataFrame, shards: int = SHARDS, rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (place within the shard) of every row.

    size is the text's UTF-8 bytes plus 8 for the id; a NULL text has none. Shards differ by
    about one row's size. Equal texts follow one another, so a group is parted only
    where a shard ends. Every row is placed, also repeated ones and those without an id; an empty table
    gives an empty result.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(text.cast("binary"))
    spread = F.xxhash64("doc_id").bitwiseAND((1 << 31) - 1)
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), crc.alias("text_crc32"),
                       F.shiftleft(crc, 31).bitwiseOR(spread).alias("key")).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1
    chance = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(chance < F.col("size") * (RANGES * SAMPLES_PER_RANGE / total))
    quantiles = [i / RANGES for i in range(1, RANGES)]
    bounds = sorted(set(sample.agg(F.percentile_approx("key", quantiles, 10 * RANGES)).first()[0] or []))
    pieces = cut(rows, bounds, rows_per_piece)
    in_order = Window.partitionBy("range", "piece").orderBy("key", "doc_id", "size")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        "range", "piece", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"))
    middle = F.col("bytes_before") + F.sum("size").over(so_far) - F.col("size") / 2
    placed = (pieces.join(starts, ["range", "piece"])
              .select("doc_id", "size", "text_crc32", F.floor(middle * shards / total).cast("int").alias("shard"),
                      (F.col("rows_before") + F.row_number().over(in_order) - 1).alias("row")).checkpoint())
    # One row for each shard.
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
