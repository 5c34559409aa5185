"""Benchmark items that leaked into a corpus, found by the word shingles they share with it.

An item and a window of a text as long as the item are compared by the weighted similarity of
their five-word shingles, each weighing as often as it occurs. A window that is similar
enough lacks only a small part of the item's shingles, so it holds at least one of any choice
that weighs more than this part. Items are filed under such a choice, their rarest shingles, and
looked for in the texts that have one of them. There every window is compared, so no item is missed.
An item of fewer than five words is found where exactly its words stand in a row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboretum.llm.words import SHINGLE_WORDS, Words, shingles, word_blocks
from arboretum.llm.workers import prepare

SIMILARITY = 0.75
# Items that one pass over the texts looks for; more items take more passes.
ITEMS_PER_PASS = 20_000

_FILTER_BITS = 20
LEAKS = "array<struct<item_id:bigint,first_word:bigint,n_words:int,similarity:double>>"


@dataclass
class ItemIndex:
    ids: np.ndarray
    lengths: np.ndarray
    shingles: list[tuple[np.ndarray, np.ndarray]]  # distinct shingles of each item and their counts
    keys: np.ndarray  # sorted shingles that items are filed under, and the item of each
    items: np.ndarray
    maybe: np.ndarray  # by the low bits of a shingle: whether an item may be filed under it
    least: float  # similarity from which items are found
    short: dict[int, dict[int, list[int]]] = field(default_factory=dict)  # by number of words: ids of items by the hash of their words


def build_index(ids: list[int], texts: list[str | None], least: float = SIMILARITY) -> ItemIndex:
    """Index items by their rarest shingles, and those of fewer than five words by all their words."""
    kept, lengths, counted = [], [], []
    short: dict[int, dict[int, list[int]]] = {}
    for words in word_blocks(pa.array(texts, pa.string())):
        runs, bounds = shingles(words)
        for i in range(len(words)):
            a, b = words.offsets[i:i + 2]
            if b - a >= SHINGLE_WORDS:
                kept.append(ids[words.first_row + i])
                lengths.append(b - a)
                counted.append(np.unique(runs[bounds[i]:bounds[i + 1]], return_counts=True))
            elif b > a:
                short.setdefault(int(b - a), {}).setdefault(int(runs[bounds[i]]), []).append(ids[words.first_row + i])
    known, holders = np.unique(np.concatenate([s for s, _ in counted] or [np.empty(0, np.uint64)]), return_counts=True)
    filed = []
    for own, counts in counted:
        rarest = np.argsort(holders[np.searchsorted(known, own)], kind="stable")
        # The shingles before the last one taken weigh no more than what a similar window may lack.
        enough = np.searchsorted(np.cumsum(counts[rarest]), (1 - least) * counts.sum() + 1e-9, "right") + 1
        filed.append(own[rarest[:enough]])
    keys = np.concatenate(filed or [np.empty(0, np.uint64)])
    items = np.repeat(np.arange(len(filed)), [len(f) for f in filed])
    order = np.argsort(keys, kind="stable")
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[keys & np.uint64((1 << _FILTER_BITS) - 1)] = True
    return ItemIndex(np.array(kept), np.array(lengths, int), counted, keys[order], items[order], maybe, least, short)


def _spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each first up to its last, and which span each is from."""
    sizes = last - first
    span = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(span)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes), span


def _best_window(item: tuple[np.ndarray, np.ndarray], runs: np.ndarray, order: np.ndarray, size: int) -> tuple[float, int]:
    """Highest similarity of an item to any ``size`` successive shingles of a text, and where these first begin.

    runs: the text's shingles in sorted order; order: where each of them stands.
    """
    own, counts = item
    first = np.searchsorted(runs, own)
    at, which = _spans(first, np.searchsorted(runs, own, "right"))
    if not len(at):
        return 0.0, 0
    spots = order[at]
    # A shingle adds to the overlap of the windows that hold it, but not the item's number of the same before it.
    before = at - counts[which]
    before = np.where(before >= first[which], order[np.maximum(before, 0)], -1)
    after = np.sort(np.maximum(before, spots - size))
    starts = np.unique(np.maximum(after + 1, 0))
    starts = starts[starts <= len(runs) - size]
    both = np.searchsorted(after, starts) - np.searchsorted(np.sort(spots), starts)
    best = int(both.argmax())
    return float(both[best] / (counts.sum() + size - both[best])), int(starts[best])


def _leaks_in(index: ItemIndex, runs: np.ndarray, items: np.ndarray) -> list[dict]:
    """Those of the items that one text holds, each at its most similar window."""
    order = np.argsort(runs, kind="stable")
    runs = runs[order]
    found = []
    for i in items:
        size = min(int(index.lengths[i]), len(runs) + SHINGLE_WORDS - 1)
        alike, start = _best_window(index.shingles[i], runs, order, size - SHINGLE_WORDS + 1)
        if alike >= index.least:
            found.append({"item_id": int(index.ids[i]), "first_word": start, "n_words": size, "similarity": alike})
    return found


def _short_leaks(index: ItemIndex, words: Words, block: list[list[dict]]) -> None:
    """Add the items of fewer than five words, each where it stands first."""
    for size, items in index.short.items():
        runs, bounds = shingles(words, size)
        hits = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
        if not len(hits):
            continue
        of = np.searchsorted(bounds, hits, "right") - 1
        _, first = np.unique(np.stack([of.astype(np.uint64), runs[hits]]), axis=1, return_index=True)
        for text, at in zip(of[first], hits[first], strict=True):
            block[text] += [{"item_id": int(i), "first_word": int(at - bounds[text]), "n_words": size, "similarity": 1.0} for i in items[int(runs[at])]]


def find_leaks(index: ItemIndex, texts: pa.Array) -> list[list[dict]]:
    """For each text the items it holds, each at its most similar window."""
    found: list[list[dict]] = []
    for words in word_blocks(texts):
        runs, bounds = shingles(words)
        hits = np.flatnonzero(index.maybe[runs & np.uint64((1 << _FILTER_BITS) - 1)])
        first, last = np.searchsorted(index.keys, runs[hits]), np.searchsorted(index.keys, runs[hits], "right")
        hits, first, last = (x[last > first] for x in (hits, first, last))
        of = np.searchsorted(bounds, hits, "right") - 1
        # Each shingle once for each text, however often the text repeats it.
        _, once = np.unique(of * len(index.keys) + first, return_index=True)
        at, hit = _spans(first[once], last[once])
        of, items = of[once][hit], index.items[at]
        block: list[list[dict]] = [[] for _ in range(len(words))]
        for i in np.unique(of):
            if words.offsets[i + 1] - words.offsets[i] >= SHINGLE_WORDS:
                block[i] = _leaks_in(index, runs[bounds[i]:bounds[i + 1]], np.unique(items[of == i]))
        _short_leaks(index, words, block)
        found += block
    return found


def leaked_items(text: Column, indexes: list[ItemIndex]) -> Column:
    def search(index: ItemIndex) -> Column:
        @F.arrow_udf(LEAKS)
        def leaks(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct({"item_id": pa.int64(), "first_word": pa.int64(), "n_words": pa.int32(), "similarity": pa.float64()}))
            return pa.array(find_leaks(index, texts), kind)

        return leaks.asNondeterministic()(text)

    return F.concat(*map(search, indexes)) if indexes else F.array().cast(LEAKS)


def item_indexes(items: DataFrame, least: float = SIMILARITY) -> list[ItemIndex]:
    """Indexes of all items (item_id, text) that have an id and a word, read in bounded parts."""
    prepare(items.sparkSession)
    items = items.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null and text is not null")
    parts = max(1, math.ceil(items.count() / ITEMS_PER_PASS * 1.1))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    indexes = []
    for i in range(parts):
        rows = items.where(part == i).orderBy("item_id", "text").collect()
        index = build_index([r.item_id for r in rows], [r.text for r in rows], least)
        if len(index.ids) or index.short:
            indexes.append(index)
    return indexes


def mark_leaks(docs: DataFrame, items: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Add leaks to every row: the items (item_id, text) found in its text, with span and similarity.

    Each text is judged as a whole and by itself, so repeated rows get the same leaks, and NULL or
    empty texts none. Items without an id or without words are not looked for; without items
    no text has leaks. A column of docs with the name leaks is replaced.
    """
    return docs.withColumn("leaks", leaked_items(F.col("text"), item_indexes(items, least)))
