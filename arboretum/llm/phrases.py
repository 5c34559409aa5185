"""Fixed phrases of a corpus, counted as a weighted de Bruijn graph of words.

Nodes are pairs of neighbouring words, and every three words in a row are an edge from the first pair to the
second. Only edges are counted in the texts, one for each word: a word too close to the end of its piece
has an edge that ends there. What flows out of a node, ends included, is the count of its pair, and what
flows out of all pairs of a word is the count of that word. A node that one edge enters and leaves whole is
inside an unbranched path; it is no phrase of its own, and its count is that of its edges, so such nodes are dropped.

Words too rare for any phrase end a piece. A bit map of bounded size tells the tasks which words may be frequent;
a rare word that it lets through only makes more edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arboretum.llm.words import Words, mix, word_blocks
from arboretum.llm.workers import prepare
from arboretum.session import run_dir

LEAST_COUNT = 10
# A phrase goes if a longer one has at least this share of its places.
ABSORBED_PERCENT = 50
SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"

_PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_SEPARATORS = _PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])
# Bits of the map of frequent words: 16 MB for each task.
MAP_BITS = 1 << 27
_PART_BITS = 1 << 15  # bits in a row of Spark's bitmap functions
# Edges that a task adds up before it hands them on.
EDGES_AT_ONCE = 1_000_000
# A piece's end, in place of a word.
_END = np.int64(0)
_PARTS_OF_TOP = 64


def _language_seeds(languages: pa.Array) -> np.ndarray:
    """A number for each text's language, so that equal words of two languages differ.

    It is scrambled once more than words are: else "de" in "es" would be the same as "es" in "de".
    """
    return mix(np.concatenate([np.zeros(0, np.uint64), *(_whole_hashes(words) for words in word_blocks(languages.fill_null(UNKNOWN_LANGUAGE), lower=False))]))


def _whole_hashes(words: Words) -> np.ndarray:
    return words.span_hashes(words.data_offsets[:-1], words.data_offsets[1:])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Blocks of texts: words, the text of each word, and each word's number within its language, which is never that of an end."""
    seeds = _language_seeds(batch.column("lang"))
    for words in word_blocks(batch.column("text"), separators=_SEPARATORS):
        text = np.repeat(np.arange(len(words)), np.diff(words.offsets))
        numbers = mix(words.hashes + seeds[words.first_row + text]).view(np.int64)
        yield words, text, np.where(numbers == _END, 1, numbers)


def _spelled(words: Words, which: np.ndarray) -> pa.Array:
    """The given words as lower-case strings."""
    starts, lengths = words.starts[which], words.ends[which] - words.starts[which]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = words.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each batch: lang, word, number and count."""
    for batch in batches:
        languages, found = batch.column("lang").fill_null(UNKNOWN_LANGUAGE), []
        for words, text, numbers in _blocks(batch):
            distinct, first, n = np.unique(numbers, return_index=True, return_counts=True)
            found.append((distinct, n, words.first_row + text[first], _spelled(words, first)))
        if found:
            numbers, n, rows = (np.concatenate([f[i] for f in found]) for i in range(3))
            distinct, first, where = np.unique(numbers, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays([languages.take(pa.array(rows[first])), pa.concat_arrays([f[3] for f in found]).take(pa.array(first)), pa.array(distinct),
                                              pa.array(np.bincount(where, n, len(distinct)).astype(np.int64))], ["lang", "word", "number", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, number, n): how often each word stands in the texts of each language."""
    words = docs.select("lang", "text").mapInArrow(_count_words, "lang string, word string, number long, n long")
    return words.groupBy("lang", "word", "number").agg(F.sum("n").alias("n"))


def _bit(number: Column) -> Column:
    return F.pmod(number, F.lit(MAP_BITS)) + 1  # Spark's bitmap functions count from one


def map_of(words: DataFrame) -> np.ndarray:
    """The bit map that holds the numbers of the given words, as bytes."""
    parts = (words.groupBy(F.bitmap_bucket_number(_bit(F.col("number"))).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(_bit(F.col("number")))).alias("bits")).toArrow())
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for part, row in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        bits[(part - 1) * _PART_BITS // 8:part * _PART_BITS // 8] = np.frombuffer(row, np.uint8)
    return bits


def _summed(edges: list[np.ndarray]) -> np.ndarray:
    """Equal edges added up; an edge is a column of three words and a count."""
    a, b, c, n = np.concatenate(edges, 1)
    order = np.lexsort((c, b, a))
    a, b, c, n = a[order], b[order], c[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (c[1:] != c[:-1])]))
    return np.stack([a[first], b[first], c[first], np.add.reduceat(n, first)])


def _text_edges(words: Words, text: np.ndarray, numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The edge of every word that may be frequent: itself and the next two, or ends."""
    bit = numbers.view(np.uint64) % np.uint64(MAP_BITS)
    numbers = np.where(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1, numbers, _END)
    ends = np.concatenate([[0], np.cumsum(_PIECE_ENDS[words.data])])
    follows = (text[1:] == text[:-1]) & (ends[words.starts[1:]] == ends[words.ends[:-1]])
    second = np.concatenate([np.where(follows, numbers[1:], _END), [_END]])
    third = np.where(second == _END, _END, np.concatenate([second[1:], [_END]]))
    some = numbers != _END
    return np.stack([numbers[some], second[some], third[some], np.ones(int(some.sum()), np.int64)])


def count_edges(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """(a, b, c, n): how often words a, b and c stand in a row; 0 is the end of a piece. All edges of a pair lie in one partition."""
    def count(batches):
        waiting, size = [], 0
        for batch in batches:
            for words, text, numbers in _blocks(batch):
                if len(numbers):
                    waiting.append(_text_edges(words, text, numbers, bits))
                    size += waiting[-1].shape[1]
                if size >= EDGES_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(waiting)], ["a", "b", "c", "n"])
                    waiting, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(waiting)], ["a", "b", "c", "n"])

    edges = docs.select("lang", "text").mapInArrow(count, "a long, b long, c long, n long")
    return edges.repartition("a", "b").groupBy("a", "b", "c").agg(F.sum("n").alias("n"))


def graph_counts(docs: DataFrame, folder: str, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words (lang, word, number, n), pairs (a, b, n) and edges (a, b, c, n) that occur at least ``least`` times.

    Words of every frequency are written to the folder as well, since their sum is the size of a language.
    """
    spark = docs.sparkSession
    count_words(docs).write.parquet(f"{folder}/words")
    words = spark.read.schema("lang string, word string, number long, n long").parquet(f"{folder}/words").where(F.col("n") >= least)
    edges = count_edges(docs, map_of(words))
    pairs = edges.groupBy("a", "b").agg(F.sum("n").alias("n"))
    singles = pairs.groupBy("a").agg(F.sum("n").alias("n"))
    none = F.lit(_END.item())

    def frequent(counted: DataFrame, last: str) -> DataFrame:
        # One condition on both columns: one on the words alone would move below the shuffle, and the three would each have their own.
        return counted.where(F.when(F.col(last) != none, F.col("n")) >= least)

    (frequent(edges, "c").withColumn("size", F.lit(3))
     .union(frequent(pairs, "b").select("a", "b", none, "n", F.lit(2)))
     .union(frequent(singles, "a").select("a", none, none, "n", F.lit(1))).write.partitionBy("size").parquet(f"{folder}/counts"))
    counts = spark.read.schema("a long, b long, c long, n long, size int").parquet(f"{folder}/counts")
    flows = counts.where("size = 1").select(F.col("a").alias("number"), "n")
    return (words.drop("n").join(flows, "number"), counts.where("size = 2").select("a", "b", "n"), counts.where("size = 3").select("a", "b", "c", "n"))


def branching(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """(a, b, n, absorbed): the pairs without those inside unbranched paths; absorbed if one edge has most of a pair's places."""
    ways = edges.select("a", "b", F.col("n").alias("out"), F.lit(0).alias("into")).union(edges.select("b", "c", F.lit(0), "n"))
    widest = ways.groupBy("a", "b").agg(F.max("out").alias("out"), F.max("into").alias("into"))
    most = F.coalesce(F.greatest("out", "into"), F.lit(0))
    inside = F.coalesce((F.col("out") == F.col("n")) & (F.col("into") == F.col("n")), F.lit(False))
    return pairs.join(widest, ["a", "b"], "left").where(~inside).select("a", "b", "n", (100 * most >= ABSORBED_PERCENT * F.col("n")).alias("absorbed"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """SCALE * a * a / (left * right), rounded down; exact for counts below 10^15."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", a * a * F.lit(SCALE).cast("decimal(7,0)"), left * right).cast("long")


def phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """lang, phrase, a, l, r and score of every phrase of two or three words that stands at least ``least`` times.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line breaks. a is the number of places of the phrase; l and r are
    those of its two parts, cut where they are bound least. score is 1,000,000 * a * a / (l * r), rounded down. A pair of words is left
    out if one phrase of three has at least half of its places. A NULL lang is ``und``; NULL and empty texts have no words; repeated
    rows count each time. Other columns are ignored, and an empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    return _phrases(docs, run_dir(docs.sparkSession, "phrases"), least)


def _phrases(docs: DataFrame, folder: str, least: int) -> DataFrame:
    words, pairs, edges = graph_counts(docs, folder, least)
    nodes = branching(pairs, edges)

    def word(column: str, prefix: str) -> DataFrame:
        return words.select(F.col("number").alias(column), F.col("word").alias(f"{prefix}_word"), F.col("n").alias(f"{prefix}_n"), F.col("lang").alias(f"{prefix}_lang"))

    two = (nodes.where("not absorbed").select("a", "b", "n").join(word("a", "first"), "a").join(word("b", "last"), "b")
           .select(F.col("first_lang").alias("lang"), F.concat_ws(" ", "first_word", "last_word").alias("phrase"), F.col("n").alias("a"),
                   F.col("first_n").alias("l"), F.col("last_n").alias("r"), _score(F.col("n"), F.col("first_n"), F.col("last_n")).alias("score")))
    # A pair that is no node any more stands only where its phrase does.
    flows = nodes.select("a", "b", F.col("n").alias("flow"))
    three = (edges.join(flows.withColumnRenamed("flow", "head"), ["a", "b"], "left")
             .join(flows.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("flow").alias("tail")), ["b", "c"], "left")
             .join(word("a", "first"), "a").join(word("b", "middle"), "b").join(word("c", "last"), "c")
             .withColumns({"head": F.coalesce("head", "n"), "tail": F.coalesce("tail", "n")}))
    cuts = [F.struct(_score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, left, right in ((1, "first_n", "tail"), (2, "head", "last_n"))]
    three = three.withColumn("cut", F.least(*cuts)).select(
        F.col("first_lang").alias("lang"), F.concat_ws(" ", "first_word", "middle_word", "last_word").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    return two.union(three)


def top_phrases(docs: DataFrame, most: int, least: int = LEAST_COUNT) -> DataFrame:
    """The ``most`` best phrases of each language, with rank (by score, then a, then phrase) and n, the words of the language."""
    spark = docs.sparkSession
    prepare(spark)
    folder = run_dir(spark, "phrases")
    found = _phrases(docs, folder, least)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each part of a language keeps its best ones, so that no task has to sort a whole language.
    parts = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS_OF_TOP)))
    best = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    sizes = spark.read.schema("lang string, n long").parquet(f"{folder}/words").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
