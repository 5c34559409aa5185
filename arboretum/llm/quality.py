"""Quality rules: plain text measures, and how much a text reads like a trusted corpus.

The second is the log-likelihood ratio between two multinomials over hashed byte
n-grams, one of trusted texts and one of all texts, divided by the number of n-grams. Counts
cover every text. A text passes if its ratio reaches one threshold, found from the scores of all labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboretum.llm.words import Words, mix, shingles, word_blocks
from arboretum.llm.workers import prepare

NGRAM_BYTES = 4
# Size of the count tables, and so of what is sent to every task.
BUCKETS = 1 << 18
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Ids of trusted texts that are sent to every task; beyond that the texts are shuffled once to meet their labels.
MOST_IDS_SENT = 2_000_000
# Width of the score steps among which the threshold is sought.
STEP = 0.005
# So many good texts may not be lost to reject one more bad one.
COST_OF_LOSS = 3

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each n-gram in a block of texts, and each text's n-gram offsets."""
    padded = np.concatenate([words.data, np.zeros(NGRAM_BYTES, np.uint8)]).astype(np.uint32)
    value = np.zeros(len(words.data), np.uint32)
    for j in range(NGRAM_BYTES):
        value = (value << np.uint32(8)) | padded[j:j + len(words.data)]
    buckets = (value * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    lengths = np.diff(words.data_offsets)
    whole = np.arange(len(value)) + NGRAM_BYTES <= np.repeat(words.data_offsets[1:], lengths)
    return buckets[whole].astype(np.int64), np.concatenate([[0], np.cumsum(np.maximum(lengths - NGRAM_BYTES + 1, 0))])


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def measures(words: Words) -> list[np.ndarray]:
    """The columns of MEASURES for a block of texts."""
    counts = np.diff(words.offsets)
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    characters = (np.cumsum(inside[:-1]) > 0) & ((words.data & 0xC0) != 0x80)
    # Lines that hold a word, by the hash of their text.
    breaks = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate([words.data_offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([words.data_offsets[1:], breaks]))
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(words.data_offsets, starts, "right") - 1
    _, first = np.unique(words.span_hashes(starts, ends) ^ mix(text.astype(np.uint64)), return_index=True)
    repeated_lines = np.bincount(text, minlength=len(counts)) - np.bincount(text[first], minlength=len(counts))
    # Words within a window that stands twice or more in its text.
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    runs, bounds = shingles(words, WINDOW_WORDS)
    text = np.repeat(np.arange(len(counts)), np.diff(bounds))
    _, where, times = np.unique(runs ^ mix(text.astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[where] > 1)
    at = twice - bounds[text[twice]] + words.offsets[text[twice]]
    np.add.at(covered, at, 1)
    np.subtract.at(covered, at + WINDOW_WORDS, 1)
    return [counts, _per_text(characters, words.data_offsets), _per_text(_SYMBOLS[words.data], words.data_offsets),
            repeated_lines, _per_text(np.cumsum(covered[:-1]) > 0, words.offsets)]


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the text column, added up on the cluster."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in word_blocks(batch.column(0), lower=False):
                total += np.bincount(_ngrams(words)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "n": total[used]})

    rows = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def trusted_counts(docs: DataFrame, labels: DataFrame, most_ids_sent: int = MOST_IDS_SENT) -> np.ndarray:
    """ngram_counts of all texts that labels trusts, in one pass over the texts.

    Few ids are sent to the texts, which then stay where they are; more are joined to them by a shuffle.
    """
    ids = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    if ids.count() <= most_ids_sent:
        return ngram_counts(docs.join(F.broadcast(ids), "doc_id", "left_semi"))
    return ngram_counts(docs.where("doc_id is not null").join(ids.hint("shuffle_hash"), "doc_id", "left_semi"))


def log_ratios(trusted: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Log of each bucket's probability among trusted texts over that among all; 0 if there are no trusted ones.

    The trusted counts are smoothed towards the whole corpus, so a bucket that neither has seen says nothing.
    """
    if not trusted.sum():
        return np.zeros(BUCKETS, np.float32)
    whole = (everything + 0.5) / (everything + 0.5).sum()
    weight = BUCKETS / 8
    return np.log((trusted + weight * whole) / (trusted.sum() + weight) / whole).astype(np.float32)


def measure_texts(text: Column, ratios: np.ndarray) -> Column:
    kinds = [(name, pa.int64()) for name in MEASURES] + [("score", pa.float64())]

    @F.arrow_udf("struct<" + ",".join(f"{n}:bigint" for n in MEASURES) + ",score:double>")
    def measure(texts: pa.Array) -> pa.Array:
        parts = [[] for _ in kinds]
        for words in word_blocks(texts, lower=False):
            buckets, offsets = _ngrams(words)
            score = _per_text(ratios[buckets].astype(float), offsets) / np.maximum(np.diff(offsets), 1)
            for part, values in zip(parts, [*measures(words), score], strict=True):
                part.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(p) if p else [], k) for p, (_, k) in zip(parts, kinds, strict=True)], [n for n, _ in kinds])

    return measure.asNondeterministic()(text)


def choose_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The score from which texts pass: where the fewest labelled texts are misjudged, a lost good one costing more.

    All labelled texts count, summed by steps of the score. Without texts of both kinds every text passes.
    """
    step = F.floor(F.col("score") / STEP)
    rows = (scored.join(labels.select("doc_id", "quality").where("quality in (0, 1)"), "doc_id").groupBy(step.alias("step"))
            .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).orderBy("step").toPandas())
    if not len(rows) or not rows["good"].sum() or not rows["bad"].sum():
        return float("-inf")
    lost = np.concatenate([[0], np.cumsum(rows["good"])]) * COST_OF_LOSS
    missed = rows["bad"].sum() - np.concatenate([[0], np.cumsum(rows["bad"])])
    best = int((lost + missed).argmin())
    if best == 0:
        return float("-inf")
    above = rows["step"][best] if best < len(rows) else rows["step"][best - 1] + 1
    return float(rows["step"][best - 1] + 1 + above) / 2 * STEP  # midway between the texts on either side


def judge_quality(docs: DataFrame, labels: DataFrame, most_ids_sent: int = MOST_IDS_SENT) -> DataFrame:
    """doc_id, the measures, score, base_failed and kept of every document.

    labels (doc_id, quality) names trusted texts by quality 1. A NULL or empty text has
    no words and fails. Repeated rows are judged alike; repeated labels of one id count once
    each. An empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    ratios = log_ratios(trusted_counts(docs, labels, most_ids_sent), ngram_counts(docs))
    scored = docs.select("doc_id", measure_texts(F.col("text"), ratios).alias("m")).select("doc_id", "m.*").checkpoint()
    threshold = choose_threshold(scored, labels)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))
