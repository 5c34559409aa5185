"""Fuzzy search for short license notices in whole texts.

A notice may appear with up to ``errors`` inserted, deleted or changed
characters. Cut into errors + 1 pieces, it then leaves at least one piece intact,
so a plain substring search for the pieces finds every place worth a look. There,
the regex library's bounded-error matching confirms the notice and gives its span.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboretum.llm.workers import prepare

# Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class Notice:
    """A license notice: its label, its words and how many character errors still count."""

    label: str
    phrase: str
    errors: int = 0


# Exact phrases that name a license.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
# Longer notices, found with small edits as well.
NOTICES = (
    Notice("mit", "released under the mit license", 3),
    Notice("apache-2", "licensed under the apache license version 2", 4),
    Notice("cc-by-nc", "licensed under cc by nc", 2),
    Notice("gpl-3", "licensed under the gnu general public license version 3", 5),
    Notice("mpl-2", "subject to the terms of the mozilla public license", 5),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
)

FOUND = "struct<n_words:bigint,matches:array<struct<label:string,errors:int,agreement:double,first_word:bigint,last_word:bigint,exact:boolean>>>"


@lru_cache(maxsize=64)
def _compiled(notice: Notice) -> tuple[list[tuple[bytes, int]], regex.Pattern]:
    """The notice's pieces with their offsets, and its bounded-error pattern."""
    phrase = notice.phrase.encode()
    cuts = [len(phrase) * i // (notice.errors + 1) for i in range(notice.errors + 2)]
    pieces = [(phrase[a:b], a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pieces, regex.compile(b"(?:" + regex.escape(phrase, literal_spaces=True) + b"){e<=%d}" % notice.errors, regex.BESTMATCH)


def find_notice(text: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, errors) of every place of ``notice`` in a text of words with single spaces around them.

    An exact phrase is reported at every place, overlapping ones too, where its
    words stand whole. Of overlapping inexact places the one with fewest errors counts.
    """
    if not notice.errors:
        found, phrase, at = [], b" " + notice.phrase.encode() + b" ", -1
        while (at := text.find(phrase, at + 1)) >= 0:
            found.append((at + 1, at + len(phrase) - 1, 0))
        return found
    pieces, pattern = _compiled(notice)
    spans: list[list[int]] = []
    reach = len(notice.phrase) + notice.errors
    for piece, offset in pieces:
        at = -1
        while (at := text.find(piece, at + 1)) >= 0:
            spans.append([max(0, at - offset - notice.errors), at - offset + reach])
    merged: list[list[int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    return [(m.start(), m.end(), sum(m.fuzzy_counts)) for a, b in merged for m in pattern.finditer(text, a, b)]


def scan_text(text: str | None, notices: tuple[Notice, ...]) -> dict:
    """Word count of a text and the matches of all notices, with spans as word positions."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    found = [(notice, *place) for notice in notices for place in find_notice(line, notice)]
    matches = []
    if found:
        # Spaces before the place's second character and before its last one.
        before = np.searchsorted(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), [(start + 1, max(start + 1, end - 1)) for _, start, end, _ in found])
        for (notice, _, _, errors), (first, last) in zip(found, before.tolist(), strict=True):
            at = max(0, first - 1)
            matches.append({"label": notice.label, "errors": errors, "agreement": 1 - errors / len(notice.phrase), "first_word": at,
                            "last_word": at + last - first, "exact": not notice.errors})
    return {"n_words": len(words), "matches": matches}


def license_matches(text: Column, notices: tuple[Notice, ...] = PHRASES + NOTICES) -> Column:
    """A struct of n_words and all matches of ``notices`` in ``text``; NULL counts as empty."""
    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan_text(t, notices) for t in texts], columns=["n_words", "matches"])

    return scan.asNondeterministic()(text)


def scan_licenses(docs: DataFrame, text_col: str = "text", notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """Add n_words, matches, labels and score to every row.

    labels: distinct, sorted and comma-joined; empty without a match. score: the
    share of characters that agree in the best match, 0 without one. Rows,
    repeated ones too, are judged one by one; an empty table stays empty.
    Columns named like the added ones are replaced.
    """
    prepare(docs.sparkSession)
    found = docs.withColumn("_found", license_matches(F.col(text_col), notices))
    best = F.array_max(F.transform("_found.matches", lambda m: m["agreement"]))
    return (found.withColumns({
        "n_words": F.col("_found.n_words"), "matches": F.col("_found.matches"),
        "labels": F.array_join(F.array_sort(F.array_distinct(F.transform("_found.matches", lambda m: m["label"]))), ","),
        "score": F.coalesce(best, F.lit(0.0))}).drop("_found"))
