"""The pipeline as a whole on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_takes_odd_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, "", None, None, 0), (10**9, "", None, None, 0)], docs.schema)
    docs = docs.unionByName(odd)
    own = ("score", "toxic", "leaks", "set_id", "n_shingles", "lines_removed", "component_id")  # names that the operators use too
    docs = docs.select("*", *[F.concat(F.lit(name), F.coalesce("doc_id", F.lit(0))).alias(name) for name in own])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert all(kept.where(F.col(name) != F.concat(F.lit(name), F.coalesce("doc_id", F.lit(0)))).isEmpty() for name in own)
        docs = kept
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert encoded.count() == docs.count() and encoded.where("n_tokens <> size(tokens)").count() == 0


def test_one_document_of_each_similar_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (2, a), (4, a + " more"), (3, b), (3, b), (None, c), (None, c), (5, ""), (6, None), (7, "")]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (3, b), (None, c), (5, ""), (6, None), (7, "")], key=str)


def test_rows_of_one_id_are_judged_by_their_own_texts(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (2, b)], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_similar(spark, docs, "").collect())) == [(1, a), (2, b)]
