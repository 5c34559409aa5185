"""The corpus operators applied to the stored tables, each over all their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboretum.llm import bpe, decontaminate, licenses, lines, phrases, quality, sharding, similar, toxicity, trusted_quality, url_rules
from arboretum.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document: places of exact phrases, and notices with small edits."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    exact = F.filter("matches", lambda m: m["exact"])
    starts = F.transform(exact, lambda m: m["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["label"]))), ",").alias("base_labels"),
        "labels", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets are at least 75% alike."""
    return similar.similar_groups(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network that never saw the held-out labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    net = toxicity.fit(docs, _table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, net).select(
        "doc_id", (~toxicity.in_training(F.col("doc_id"))).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), F.col("toxic").alias("rejected"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row for each document and item, with span and similarity."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_leaks(docs, _table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, its likeness to trusted documents, and whether it is kept."""
    judged = quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: by the site rules, or else by the rules for kinds of pages."""
    judged = url_rules.filter_urls(_table(spark, data_dir, "pages").select("page_id", "url"))
    by_site = F.col("rule_rank") == 1
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict",
                         F.when(~by_site, F.col("rule")).alias("page_rule"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size in bytes."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return lines.drop_boilerplate(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.token_digests(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer).drop("text")


def trusted_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from trusted texts and unlabelled ones; held-out labels are never seen."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    judge = trusted_quality.fit(docs, _table(spark, data_dir, "labels"))
    score = docs.select("doc_id", trusted_quality.quality(F.col("text"), judge).alias("score"))
    return score.select("doc_id", (~toxicity.in_training(F.col("doc_id"))).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most fixed phrases of each language."""
    return phrases.top_phrases(_table(spark, data_dir, "documents"), 2000)
