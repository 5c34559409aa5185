"""The positive-unlabelled quality classifier, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arboretum.llm import trusted_quality
from arboretum.llm.toxicity import in_training


def text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choice(["ba", "ko", "ri", "tu", "le", "né"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 200))]
    if good:
        return " ".join(words) + "."
    return " | ".join(words) if rng.random() < 0.5 else " ".join(w for w in words for _ in range(9))


@pytest.fixture(scope="module")
def texts() -> list[tuple[str, int]]:
    rng = random.Random(5)
    return [(text(rng, good), int(good)) for good in (rng.random() < 0.8 for _ in range(3000))]


def test_descriptions_match_counting_by_hand():
    rows = trusted_quality.describe(pa.array(["aa bb aa aa", None, "", "x", "é " * 40_000]))
    assert rows.shape == (5, trusted_quality.PAIRS + 3)
    assert np.allclose((rows[:, :-3] ** 2).sum(1), [1, 0, 0, 0, 1], atol=1e-4)  # shares of the pairs add up to one
    assert np.allclose(rows[0, -3:], [1 / 4, 2 / 4, 11])
    assert (rows[1:3] == 0).all() and rows[3, -1] == 1 and rows[4, -2] > 0.99


def test_prior_is_found_without_bad_labels():
    rng = np.random.default_rng(1)
    good = rng.normal(3, 1, 2000)
    mixed = np.concatenate([rng.normal(3, 1, 1400), rng.normal(-3, 1, 600)])
    assert abs(trusted_quality.estimate_prior(good, mixed) - 0.7) < 0.04


def test_held_out_texts_are_told_apart(spark, texts):
    docs = spark.createDataFrame([(i, t, 0.5, 7) for i, (t, _) in enumerate(texts)], "doc_id bigint, text string, score double, quality int")
    docs = docs.union(spark.createDataFrame([(None, None, None, None), (0, texts[0][0], None, None)], docs.schema))
    # Only some of the good texts are known; no bad text is.
    labels = spark.createDataFrame([(i, 1) for i, (_, y) in enumerate(texts) if y and i % 2] + [(None, 1)], "doc_id bigint, quality int")
    judge = trusted_quality.fit(docs, labels)
    assert abs(judge.prior - 0.8) < 0.06
    rows = docs.where(~in_training(F.col("doc_id"))).select("doc_id", trusted_quality.quality(F.col("text"), judge).alias("s")).collect()
    assert len(rows) > 500 and sum((r.s >= 0.3) == bool(texts[r.doc_id][1]) for r in rows) / len(rows) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("word " * 200_000,)], "text string").select(trusted_quality.quality(F.col("text"), judge).alias("s")).collect()
    assert odd[0].s == odd[1].s and all(0 <= r.s <= 1 for r in odd)


def test_without_trusted_texts_everything_passes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    judge = trusted_quality.fit(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert [r.s for r in docs.select(trusted_quality.quality(F.col("text"), judge).alias("s")).collect()] == [1.0, 1.0]
    assert trusted_quality.fit(docs.limit(0), docs.limit(0).withColumn("quality", F.lit(1))).prior == 1.0
