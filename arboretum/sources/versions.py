"""Tables that change in place: every change writes a new version, and readers switch to it at once.

A table is a folder with rows in ``data`` and a log of versions in ``versions``. Rows are dealt into
buckets by the hash of their key, and a version names the folder of each bucket, so a change rewrites only the buckets
that it touches and shares the others with the version before. The log gets a version's rows as one file, after its
data is complete: a run that breaks off before that leaves the table as it was. Earlier versions stay readable.
A table takes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BUCKETS = 64
_BUCKET = "_bucket"
_LOG = "version bigint, bucket int, folder string, n_buckets int, columns string"


def _bucket_of(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LOG).parquet(f"{path}/versions")


def _write(rows: DataFrame, path: str, key: str, n_buckets: int) -> str:
    folder = f"data/{uuid.uuid4().hex}"
    # One task for each bucket, or for several small ones; the buckets it holds come one after another.
    rows.withColumn(_BUCKET, _bucket_of(key, n_buckets)).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{path}/{folder}")
    return folder


def _publish(spark: SparkSession, path: str, version: int, folders: dict[int, str], n_buckets: int, columns: str) -> None:
    rows = [(version, bucket, folder, n_buckets, columns) for bucket, folder in sorted(folders.items())]
    spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def create_table(rows: DataFrame, path: str, key: str, n_buckets: int = BUCKETS) -> None:
    """Make a table of ``rows`` as version 0; a table that is there already is an error.

    n_buckets: for large tables so many that a bucket fits a task.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], _LOG).write.parquet(f"{path}/versions")
    folder = _write(rows, path, key, n_buckets)
    _publish(spark, path, 0, dict.fromkeys(range(n_buckets), folder), n_buckets, rows.schema.json())


def current_version(spark: SparkSession, path: str) -> int:
    return _log(spark, path).agg(F.max("version")).first()[0]


def _buckets(spark: SparkSession, path: str, version: int | None) -> tuple[int, dict[int, str], int, str]:
    """A version, the folder of each of its buckets, their number, and the schema."""
    version = current_version(spark, path) if version is None else version
    rows = _log(spark, path).where(F.col("version") == version).collect()
    if not rows:
        raise ValueError(f"{path} has no version {version}")
    return version, {r.bucket: r.folder for r in rows}, rows[0].n_buckets, rows[0].columns


def _read(spark: SparkSession, path: str, folders: dict[int, str], columns: str) -> DataFrame:
    """The rows of the given buckets; one scan for each folder that holds some."""
    schema = StructType.fromJson(json.loads(columns))
    stored = StructType([*schema.fields, StructField(_BUCKET, IntegerType())])
    found = spark.createDataFrame([], stored)
    for folder in sorted(set(folders.values())):
        own = [b for b, f in folders.items() if f == folder]
        found = found.union(spark.read.schema(stored).parquet(f"{path}/{folder}").where(F.col(_BUCKET).isin(own)))
    return found.drop(_BUCKET)


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table's rows as of a version, by default the newest."""
    _, folders, _, columns = _buckets(spark, path, version)
    return _read(spark, path, folders, columns)


def update_table(changes: DataFrame, path: str, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
    """Replace the rows of every bucket that ``changes`` touches by ``merge(rows, changes)`` and return the new version.

    merge gets the touched buckets' rows and all changes, and must return rows of the same columns that don't depend on how
    often the same changes were merged before; then an update can be repeated after a failure.
    """
    spark = changes.sparkSession
    version, folders, n_buckets, columns = _buckets(spark, path, None)
    touched = [r[0] for r in changes.select(_bucket_of(key, n_buckets)).distinct().collect()]
    if not touched:
        return version
    rows = _read(spark, path, {b: folders[b] for b in touched}, columns)
    folder = _write(merge(rows, changes).select(*rows.columns), path, key, n_buckets)
    _publish(spark, path, version + 1, folders | dict.fromkeys(touched, folder), n_buckets, columns)
    return version + 1
