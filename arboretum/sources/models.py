"""Deployed models: a folder of saved pipelines and a log that says which one is in use.

A model is saved whole before the log names it, so scoring jobs always find a complete model, and a run that
breaks off leaves the old one in use. Earlier models stay, to compare with or to go back to.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "version bigint, folder string"


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LOG).parquet(f"{path}/versions")


def create_registry(spark: SparkSession, path: str, model: PipelineModel) -> str:
    """Start a registry with its first model; returns that model's path."""
    spark.createDataFrame([], _LOG).write.parquet(f"{path}/versions")
    return deploy(spark, path, save_candidate(path, model))


def save_candidate(path: str, model: PipelineModel) -> str:
    """Save a model in the registry without using it; returns its path."""
    saved = f"{path}/models/{uuid.uuid4().hex}"
    model.write().save(saved)
    return saved


def deploy(spark: SparkSession, path: str, saved: str) -> str:
    """Use a saved model from now on."""
    last = _log(spark, path).agg(F.max("version")).first()[0]
    row = spark.createDataFrame([(0 if last is None else last + 1, saved)], _LOG)
    row.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return saved


def deployed_path(spark: SparkSession, path: str) -> str:
    """Path of the model in use."""
    return _log(spark, path).agg(F.max(F.struct("version", "folder"))["folder"]).first()[0]
