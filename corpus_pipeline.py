"""Prepare a text corpus for training: filter, clean, deduplicate, decontaminate and encode it.

Every stage takes the documents that the one before has kept, and writes its own
result before the next one starts, so a failure costs one stage at most.
Documents may have further columns of any name but those that begin with an underscore; all stages up to the last keep them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arboretum.llm import bpe, decontaminate, lines, similar, toxicity
from arboretum.session import run_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold of their language.

    Those with a NULL or empty text stay. Repeated rows are judged alike.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    net = toxicity.fit(docs, labels)
    return docs.where(~toxicity.is_toxic(toxicity.toxicity(F.col("text"), net), F.col("lang"), net))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more sources share; n_chars follows the text."""
    cleaned = lines.drop_boilerplate(docs.withColumnRenamed("lines_removed", "_lines_removed"))
    length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).drop("lines_removed").withColumnRenamed("_lines_removed", "lines_removed").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id; of repeated rows one.

    Rows that repeat an id are judged each by its own text. The ids to look at are written first, so that
    Spark knows how many they are and need not shuffle the texts of all documents to leave out a few.
    """
    path = run_dir(spark, "similar_documents")
    copy = F.coalesce(F.col("component_id") != F.col("doc_id"), F.lit(False))
    similar.text_groups(docs).select(F.col("doc_id").alias("_id"), F.col("set_id").alias("_set"), copy.alias("copy")).write.parquet(f"{path}/texts")
    texts = spark.read.schema("_id long, _set long, copy boolean").parquet(f"{path}/texts")
    (texts.groupBy("_id").agg((F.count("*") > 1).alias("repeated"), F.max("copy").alias("copy"))
     .where("repeated or copy").write.partitionBy("repeated").parquet(f"{path}/ids"))
    found = spark.read.schema("_id long, copy boolean, repeated boolean").parquet(f"{path}/ids")
    same = docs["doc_id"].eqNullSafe(found["_id"])
    rows = Window.partitionBy("doc_id", "text").orderBy("doc_id")
    repeated = docs.join(found.where("repeated"), same, "left_semi").withColumn("_own", similar.text_set(F.col("text")))
    copies = texts.where("copy").join(found.where("repeated").select("_id"), "_id", "left_semi")
    repeated = (repeated.join(copies, (F.col("doc_id") == F.col("_id")) & (F.col("_own.set_id") == F.col("_set")), "left_anti")
                .withColumn("_row", F.row_number().over(rows)).where("_row = 1").select(*docs.columns))
    return docs.join(found, same, "left_anti").unionByName(repeated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; those with a NULL or empty text hold none. Repeated rows are judged alike."""
    items = decontaminate.item_indexes(spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.where(F.size(decontaminate.leaked_items(F.col("text"), items)) == 0)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its token ids, ready to be packed for training; a NULL or empty text has none."""
    encoded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "lang", "source", "tokens", F.size("tokens").alias("n_tokens"), "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is a Parquet table in the shared folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
