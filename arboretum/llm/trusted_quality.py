"""Text quality learned from trusted texts and unlabelled ones alone.

A small network is fitted to the non-negative unbiased risk of positive-unlabelled learning: trusted
texts count as good, all others as a mixture in which good texts have a share that is estimated
first. Known bad texts are never looked at. A text is described by its byte pairs, its repeated
words and its repeated neighbours; the network sees only a bounded sample of such descriptions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboretum.llm.toxicity import in_training
from arboretum.llm.words import mix, word_blocks
from arboretum.llm.workers import prepare

# Texts in the sample that the network is fitted to.
TRUSTED_SAMPLE, UNLABELLED_SAMPLE = 3000, 6000
PAIRS = 1024  # hashed byte pairs
HIDDEN = 16
STEPS, BATCH, RATE, DECAY = 800, 256, 0.003, 0.01
# Bytes of text from which on a description counts more than the average text's.
TYPICAL_BYTES = 100
# Share of trusted texts that score below 0.5.
TRUSTED_BELOW = 0.002
SHARPNESS = 2.0


def describe(texts: pa.Array) -> np.ndarray:
    """One row for each text: square roots of its byte-pair shares, two shares of repeated words, and its bytes."""
    rows = []
    for words in word_blocks(texts, lower=False):
        n, data = len(words), words.data.astype(np.uint64)
        text = np.repeat(np.arange(n), np.diff(words.data_offsets))
        inside = text[1:] == text[:-1]
        pair = (mix(data[:-1] << np.uint64(8) | data[1:]) % np.uint64(PAIRS)).astype(np.int64)
        pairs = np.bincount(text[:-1][inside] * PAIRS + pair[inside], minlength=n * PAIRS).reshape(n, PAIRS)
        size, n_words = np.diff(words.data_offsets), np.diff(words.offsets)
        text = np.repeat(np.arange(n), n_words)
        follows = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
        _, first = np.unique(words.hashes ^ mix(text.astype(np.uint64)), return_index=True)
        repeats = np.stack([np.bincount(text[1:][follows], minlength=n), n_words - np.bincount(text[first], minlength=n)], 1)
        rows.append(np.concatenate([np.sqrt(pairs / np.maximum(size - 1, 1)[:, None]), repeats / np.maximum(n_words, 1)[:, None], size[:, None]], 1, dtype=np.float32))
    return np.concatenate(rows) if rows else np.empty((0, PAIRS + 3), np.float32)


@dataclass
class Judge:
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    cut: float = 0.0
    prior: float = 1.0  # estimated share of good texts among unlabelled ones

    def inputs(self, described: np.ndarray) -> np.ndarray:
        """Deviations from the average text, smaller for short texts, which say little; none for an empty one."""
        size = described[:, -1:]
        return np.clip((described[:, :-1] - self.mean) / self.spread * np.sqrt(size / (size + TYPICAL_BYTES)), -3, 3)

    def logits(self, described: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.maximum(self.inputs(described) @ w + b, 0) @ v + c[0]

    def scores(self, described: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(SHARPNESS * (self.logits(described).astype(float) - self.cut), -50, 50)))


def _minimise_risk(judge: Judge, trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int, seed: int) -> None:
    """Fit the layers by Adam to the sigmoid loss.

    The risk on bad texts is that of calling unlabelled texts good, less the share that good texts have in it. That estimate must not
    fall below zero: where it does on a batch, the step goes the other way.
    """
    rng = np.random.default_rng(seed)
    d = trusted.shape[1]
    layers = judge.layers = [x.astype(np.float32) for x in (
        rng.normal(0, (2 / d) ** 0.5, (d, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1))]
    means, squares = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    good = np.arange(3 * BATCH) < BATCH
    for t in range(1, steps + 1):
        x = np.concatenate([trusted[rng.integers(0, len(trusted), BATCH)], unlabelled[rng.integers(0, len(unlabelled), 2 * BATCH)]])
        active = np.maximum(x @ layers[0] + layers[1], 0)
        called_good = 1 / (1 + np.exp(-np.clip(active @ layers[2] + layers[3], -40, 40)))
        risk_on_bad = called_good[~good].mean() - prior * called_good[good].mean()
        slope = called_good * (1 - called_good)
        if risk_on_bad >= 0:
            back = np.where(good, -2 * prior * slope / BATCH, slope / (2 * BATCH)).astype(np.float32)
        else:
            back = np.where(good, prior * slope / BATCH, -slope / (2 * BATCH)).astype(np.float32)
        hidden = np.outer(back, layers[2]) * (active > 0)
        gradients = [x.T @ hidden + DECAY * layers[0], hidden.sum(0), active.T @ back + DECAY * layers[2], back.sum(keepdims=True)]
        for layer, mean, square, gradient in zip(layers, means, squares, gradients, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient ** 2 - square)
            layer -= RATE * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among unlabelled ones, from logits of texts that the network hasn't seen.

    Above any cut lie at least the good ones' share of unlabelled texts; the cut where the fewest others do gives the estimate.
    Cuts that few texts pass are discounted by how much chance can do there.
    """
    cuts = np.quantile(trusted, np.linspace(0.02, 0.98, 97))
    above = [1 - np.searchsorted(np.sort(x), cuts) / len(x) for x in (trusted, unlabelled)]
    chance = sum((np.log(40) / 2 / len(x)) ** 0.5 for x in (trusted, unlabelled))
    best = int(((above[1] + chance) / above[0]).argmin())
    return float(min(1.0, above[1][best] / above[0][best]))


def train(trusted: np.ndarray, unlabelled: np.ndarray, steps: int = STEPS, seed: int = 5) -> Judge:
    """Fit a judge to described texts. With fewer than eight of either kind it scores every text 1."""
    judge = Judge(np.zeros(PAIRS + 2, np.float32), np.ones(PAIRS + 2, np.float32), [np.zeros((PAIRS + 2, 1), np.float32), np.zeros(1), np.zeros(1), np.zeros(1)], -50.0)
    if min(len(trusted), len(unlabelled)) < 8:
        return judge
    judge.mean, judge.spread, judge.cut = unlabelled[:, :-1].mean(0), unlabelled[:, :-1].std(0) + 0.01, 0.0
    good, mixed = judge.inputs(trusted), judge.inputs(unlabelled)
    aside = [np.arange(len(x)) % 4 == 3 for x in (good, mixed)]
    judge.prior = 0.5
    for _ in range(2):  # a first guess at the prior gives a network good enough for a close one
        _minimise_risk(judge, good[~aside[0]], mixed[~aside[1]], judge.prior, steps // 2, seed)
        judge.prior = estimate_prior(judge.logits(trusted[aside[0]]), judge.logits(unlabelled[aside[1]]))
    _minimise_risk(judge, good, mixed, judge.prior, steps, seed)
    judge.cut = float(np.quantile(judge.logits(trusted), TRUSTED_BELOW))
    return judge


def fit(docs: DataFrame, labels: DataFrame, n_trusted: int = TRUSTED_SAMPLE, n_unlabelled: int = UNLABELLED_SAMPLE) -> Judge:
    """Train on bounded samples, drawn by a hash of doc_id: texts that labels trusts (quality 1, id not held out) and any texts."""
    prepare(docs.sparkSession)

    def drawn(ids: DataFrame, n: int, trusted: bool) -> DataFrame:
        return ids.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).withColumn("trusted", F.lit(trusted))

    ids = drawn(labels.where((F.col("quality") == 1) & in_training(F.col("doc_id"))), n_trusted, True).union(drawn(docs, n_unlabelled, False))

    def described(batches):
        for batch in batches:
            rows = pa.FixedSizeListArray.from_arrays(pa.array(describe(batch.column("text")).ravel()), PAIRS + 3)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("trusted"), rows.cast(pa.list_(pa.float32()))], ["doc_id", "trusted", "described"])

    # The ids are bounded, so they can be sent to the texts; of rows that repeat an id one is taken.
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").groupBy("doc_id", "trusted").agg(F.min("text").alias("text"))
    rows = sample.mapInArrow(described, f"doc_id {dict(docs.dtypes)['doc_id']}, trusted boolean, described array<float>").orderBy("trusted", F.xxhash64("doc_id"), "doc_id").toArrow()
    trusted = rows["trusted"].to_numpy()
    values = rows["described"].combine_chunks().flatten().to_numpy().reshape(-1, PAIRS + 3)
    judge = train(values[trusted], values[~trusted])
    del rows, values
    pa.default_memory_pool().release_unused()
    return judge


def quality(text: Column, judge: Judge) -> Column:
    """Score from 0 to 1 of each text, higher for good ones. NULL counts as empty; empty texts get the average text's score."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(judge.scores(describe(texts)), pa.float64())

    return score.asNondeterministic()(text)
