"""What Spark's Python workers need before an operator with Python code runs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

import arboretum
from arboretum.session import shared_dir


def prepare(spark: SparkSession) -> None:
    """Set the shared checkpoint folder and let workers on this machine import this package.

    On a cluster the package is installed on every node or sent with --py-files.
    """
    shared_dir(spark)
    root = os.path.dirname(os.path.dirname(os.path.abspath(arboretum.__file__)))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", os.environ.get("PYTHONPATH", "")).split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *paths])
