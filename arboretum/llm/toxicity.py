"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's vector is the sum of the hashed embeddings of the word and of its first
four and five bytes, so inflected forms of a known stem are recognised. Filters over
one, two and three words are max-pooled over the whole text and feed a
logistic output. The network is fitted to a bounded sample of labelled texts; part of
that sample sets the threshold of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboretum.llm.words import NOT_ALPHANUMERIC, word_blocks
from arboretum.llm.workers import prepare

# Labelled texts of each class that training takes at most, by a hash of their id.
SAMPLE_PER_CLASS = 3000
BUCKETS = 1 << 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6  # of each width
PREFIXES = (4, 5)
EPOCHS = 6
BATCH = 64
# A language gets a threshold of its own from so many labelled texts of either class on.
LEAST_TO_CALIBRATE = 20
_GAP = max(WIDTHS) - 1


@dataclass
class Network:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: width x DIMENSIONS x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)  # by language; others take 0.5


def hashed_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: the embedding rows of each word, and each text's word offsets."""
    for words in word_blocks(texts, separators=NOT_ALPHANUMERIC):
        spans = [words.hashes] + [words.span_hashes(words.starts, np.minimum(words.starts + n, words.ends)) + np.uint64(n) for n in PREFIXES]
        yield np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in spans], 1), words.offsets


def _responses(net: Network, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every filter's response at each word; texts are set apart by empty words. Also each text's first position."""
    counts = np.diff(offsets)
    starts = offsets[:-1] + _GAP * np.arange(len(counts))
    vectors = np.zeros((len(rows) + _GAP * (len(counts) + 1), DIMENSIONS), np.float32)
    at = np.arange(len(rows)) + np.repeat(_GAP * np.arange(len(counts)), counts)
    vectors[at] = sum(net.embeddings[rows[:, k]] for k in range(rows.shape[1]))
    n = len(vectors) - _GAP
    return np.concatenate([sum(vectors[o:o + n] @ f[o] for o in range(len(f))) for f in net.filters], 1), starts


def _pooled(responses: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Largest response of each filter in each text; minus infinity without words."""
    full = counts > 0
    top = np.full((len(counts), responses.shape[1]), -np.inf, np.float32)
    if full.any():
        edges = np.stack([starts[full], starts[full] + counts[full]], 1).ravel()
        top[full] = np.maximum.reduceat(np.concatenate([responses, responses[:1]]), edges, axis=0)[::2]
    return top


def logits(net: Network, texts: pa.Array) -> np.ndarray:
    found = []
    for rows, offsets in hashed_texts(texts):
        responses, starts = _responses(net, rows, offsets)
        active = np.maximum(_pooled(responses, starts, np.diff(offsets)) + net.bias, 0)
        found.append(active @ net.weights + net.offset)
    return np.concatenate(found) if found else np.empty(0)


def _log_odds(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much likelier each embedding row is in toxic texts: shrunken log odds of text frequencies."""
    seen = np.zeros((2, BUCKETS))
    for rows, y in zip(texts, toxic, strict=True):
        seen[int(y), np.unique(rows)] += 1
    n = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)
    rates = (seen + 2 * (seen.sum(0) / n.sum())) / (n + 2)[:, None]
    odds = np.log(np.maximum(rates[1], 1e-9) / np.maximum(rates[0], 1e-9))
    return np.where(seen.sum(0) >= 2, odds * np.minimum(1, seen.sum(0) / 8), 0).astype(np.float32)


def train(texts: pa.Array, toxic: np.ndarray, languages: np.ndarray, seed: int = 7) -> Network:
    """Fit the network; every fourth text is kept aside to set the thresholds.

    Languages serve only to choose thresholds, never as an input of the score. With no
    labelled texts, or only one class, the network gives every text the score 0.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32),
                  [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(len(WIDTHS) * FILTERS, np.float32), np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), -1.0)
    toxic = np.asarray(toxic, float)
    if len(np.unique(toxic)) < 2:
        net.weights[:], net.offset = 0, -20.0
        return net
    rows = [rows[a:b] for rows, offsets in hashed_texts(texts) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    aside = np.arange(len(rows)) % 4 == 3
    learn = np.flatnonzero(~aside)
    net.embeddings[:, 0] = _log_odds([rows[i] for i in learn], toxic[learn]) / 3
    for f in net.filters:
        f[:, 0, :] = np.abs(f[:, 0, :]) + 0.5 / len(f)
    squares = [np.full_like(x, 1e-3) for x in (net.embeddings, *net.filters, net.bias, net.weights)]
    offset_square = 1e-3

    def step(x: np.ndarray, square: np.ndarray, gradient: np.ndarray, rate: float = 0.05) -> None:
        square += gradient ** 2
        x -= rate * gradient / np.sqrt(square)

    for _ in range(EPOCHS):
        for part in np.array_split(rng.permutation(learn), max(1, len(learn) // BATCH)):
            counts = np.array([len(rows[i]) for i in part])
            joined, offsets = np.concatenate([rows[i] for i in part]), np.concatenate([[0], np.cumsum(counts)])
            responses, starts = _responses(net, joined, offsets)
            top = _pooled(responses, starts, counts)
            active = np.maximum(top + net.bias, 0)
            error = 1 / (1 + np.exp(-(active @ net.weights + net.offset))) - toxic[part]
            back = (error[:, None] * net.weights * (active > 0)).astype(np.float32) / len(part)
            step(net.weights, squares[-1], active.T @ error.astype(np.float32) / len(part))
            step(net.bias, squares[-2], back.sum(0))
            offset_square += error.mean() ** 2
            net.offset -= 0.05 * error.mean() / np.sqrt(offset_square)
            touched, pushes = [], []
            filter_steps = [np.zeros_like(f) for f in net.filters]
            for d, k in zip(*np.nonzero(back), strict=True):  # only the places that won the pooling learn
                w, f = divmod(k, FILTERS)
                at = int(responses[starts[d]:starts[d] + counts[d], k].argmax())
                for o, words in enumerate(joined[offsets[d] + at:min(offsets[d] + at + WIDTHS[w], offsets[d + 1])]):
                    filter_steps[w][o, :, f] += back[d, k] * net.embeddings[words].sum(0)
                    touched.append(words)
                    pushes.append(back[d, k] * net.filters[w][o, :, f])
            for x, square, gradient in zip(net.filters, squares[1:], filter_steps, strict=False):
                step(x, square, gradient)
            if touched:
                at, where = np.unique(np.concatenate(touched), return_inverse=True)
                gradient = np.zeros((len(at), DIMENSIONS), np.float32)
                np.add.at(gradient, where, np.repeat(np.array(pushes), joined.shape[1], 0))
                squares[0][at] += gradient ** 2
                net.embeddings[at] -= 0.02 * gradient / np.sqrt(squares[0][at])
    _calibrate(net, logits(net, texts.filter(pa.array(aside))), toxic[aside], np.asarray(languages, object)[aside])
    return net


def _best_cut(values: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap between neighbouring values that errs least."""
    order = np.argsort(values)
    v, y = values[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    edges = np.concatenate([[v[0] - 1], v, [v[-1] + 1]])
    gaps = np.where(errors == errors.min(), np.diff(edges), -1)
    best = int(gaps.argmax())
    return float((edges[best] + edges[best + 1]) / 2)


def _calibrate(net: Network, values: np.ndarray, toxic: np.ndarray, languages: np.ndarray) -> None:
    """Move the overall best cut to a score of 0.5; a language in which another cut errs less gets that one."""
    if len(np.unique(toxic)) < 2:
        return
    cut = _best_cut(values, toxic)
    net.offset -= cut
    for language in {x for x in languages if isinstance(x, str)}:
        v, y = values[languages == language], toxic[languages == language]
        if min(y.sum(), (1 - y).sum()) >= LEAST_TO_CALIBRATE:
            own = _best_cut(v, y)
            if ((v >= own) != y).sum() < ((v >= cut) != y).sum():
                net.thresholds[language] = float(1 / (1 + np.exp(cut - own)))


def in_training(doc_id: Column) -> Column:
    """Whether a labelled row may be learned from; every fifth id, by its CRC-32, is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network:
    """Train on at most ``per_class`` labelled texts of each class, chosen by a hash of doc_id."""
    prepare(docs.sparkSession)
    known = labels.where(in_training(F.col("doc_id"))).select("doc_id", "toxic")
    sample = None
    for y in (0, 1):
        own = known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = own if sample is None else sample.union(own)
    # The sample is bounded, so it can be sent to the texts.
    found = docs.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    table = found.select("text", "lang", "toxic").toArrow()
    net = train(table["text"].combine_chunks(), table["toxic"].to_numpy().astype(float), np.array(table["lang"].to_pylist(), object))
    del table
    pa.default_memory_pool().release_unused()
    return net


def toxicity(text: Column, net: Network) -> Column:
    """Score from 0 to 1 of each text; NULL counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(logits(net, texts).astype(float), -50, 50))), pa.float64())

    return score.asNondeterministic()(text)


def is_toxic(score: Column, lang: Column, net: Network) -> Column:
    """The verdict on a score by the threshold of its language; an unknown or NULL language takes 0.5."""
    threshold = F.lit(0.5)
    for language, value in sorted(net.thresholds.items()):
        threshold = F.when(lang == language, value).otherwise(threshold)
    return score >= threshold


def score_toxicity(docs: DataFrame, net: Network) -> DataFrame:
    """Add score and toxic, the verdict by the threshold of the row's language.

    Empty and NULL texts get the score of a text without any sign; an unknown or NULL
    language takes the threshold 0.5. Rows are judged one by one, repeated ones alike.
    Columns of docs with the names score and toxic are replaced.
    """
    prepare(docs.sparkSession)
    return docs.withColumn("score", toxicity(F.col("text"), net)).withColumn("toxic", is_toxic(F.col("score"), F.col("lang"), net))
