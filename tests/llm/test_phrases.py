"""Fixed phrases against counting every run of words, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from arboretum.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, a string, n int, score double"


def brute_phrases(texts: list[tuple[str | None, str | None]], least: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in texts:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        kept = {p: v for p, v in f.items() if len(p) > 1 and v >= least}
        for p, a in kept.items():
            if any(len(q) > len(p) and p in (q[:-1], q[1:]) and 100 * kept[q] >= 50 * a for q in kept):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            out.append((lang, " ".join(p), a, f[p[:k]], f[p[k:]], n, score))
    return out


def top(found: list[tuple], most: int) -> list[tuple]:
    ranked = []
    for lang in {r[0] for r in found}:
        own = sorted((r for r in found if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, i, *r[1:]) for i, r in enumerate(own[:most], 1)]
    return sorted(ranked)


@pytest.fixture(scope="module")
def texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(2)
    words = ["ba", "Ko", "ri", "tü", "leko", "x", "Éa", "#", "ba-ko", "rare"]
    made = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for _ in range(rng.randint(1, 60))), rng.choice(["en", "en", "de", None]))
            for _ in range(300)]
    passage = "a long passage that many texts share word for word"
    made += [(f"{passage} {i}", "en") for i in range(15)] + [(passage.upper(), "und")] * 12
    return [*made, (None, "en"), ("", None), (" .,\n", "fr"), ("same " * 60_000, "en"), *[(f"w{i} w{i + 1} only", "en") for i in range(2000)]]


@pytest.mark.parametrize(("least", "most", "edges"), [(10, 2000, 1_000_000), (3, 25, 500)])
def test_top_phrases_match_brute_force(spark, texts, monkeypatch, least, most, edges):
    monkeypatch.setattr(phrases, "EDGES_AT_ONCE", edges)
    docs = spark.createDataFrame([(i, t, lang, "x", 1, 0.5) for i, (t, lang) in enumerate(texts)], SCHEMA).repartition(5)
    found = phrases.top_phrases(docs, most, least)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == top(brute_phrases(texts, least), most)


def test_words_that_are_names_of_languages_are_counted_in_their_own(spark):
    texts = [("casa de campo", "es")] * 12 + [("wo es regnet", "de")] * 15 + [("und en", "und"), ("en und", "en")] * 11
    docs = spark.createDataFrame([(i, t, lang, "x", 1, 0.5) for i, (t, lang) in enumerate(texts)], SCHEMA)
    assert sorted(tuple(r) for r in phrases.top_phrases(docs, 100).collect()) == top(brute_phrases(texts, 10), 100)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 987_654_321_012, 987_654_321_013, 99_999_999_999_999
    row = spark.createDataFrame([(a, left, right)], "a bigint, l bigint, r bigint")
    assert row.select(phrases._score(row.a, row.l, row.r)).first()[0] == 1_000_000 * a * a // (left * right)


def test_no_texts_have_no_phrases(spark):
    assert phrases.top_phrases(spark.createDataFrame([], SCHEMA), 10).count() == 0
