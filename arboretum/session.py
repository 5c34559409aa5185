"""Session and shared-folder helpers.

Jobs that write tables, models or streaming checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``. Where it is unset,
:func:`shared_dir` creates a folder for a session on one machine only; on a
cluster it raises an error, since no machine could read what another one wrote.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Whole-stage code generation gives up on a fused method above this many bytes
# of bytecode. HotSpot does not JIT-compile methods above 8000 bytes, so wide
# expressions (the strict line parser, compiled trees) would otherwise run
# in the bytecode interpreter; Spark's documentation suggests 8000 on HotSpot.
_HUGE_METHOD_KEY = "spark.sql.codegen.hugeMethodLimit"
_HUGE_METHOD_LIMIT = "8000"
_SPLIT_KEY, _SPARKS_SPLIT = "spark.sql.files.maxPartitionBytes", "134217728b"


def build_session(master: str = "local[*]", app_name: str = "arboretum",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off.

    shuffle_partitions: leave unset to keep Spark's or the cluster's setting.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(_HUGE_METHOD_KEY, _HUGE_METHOD_LIMIT)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def tune(spark: SparkSession) -> None:
    """Apply the code-generation limit above to a session created elsewhere."""
    if spark.conf.get(_HUGE_METHOD_KEY, "65535") == "65535":
        spark.conf.set(_HUGE_METHOD_KEY, _HUGE_METHOD_LIMIT)


@contextmanager
def small_splits(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Read files in splits of ``size`` for all jobs that run within, unless the session has a split size of its own.

    Spark cuts small files into about one split per core. Often there are a few more splits than cores, and those run
    alone after all others, which takes long where rows need much work for their size on disk, as text to parse does.
    """
    if spark.conf.get(_SPLIT_KEY, _SPARKS_SPLIT) != _SPARKS_SPLIT:
        yield
        return
    spark.conf.set(_SPLIT_KEY, size)
    try:
        yield
    finally:
        spark.conf.unset(_SPLIT_KEY)


class NoSharedFolder(RuntimeError):
    """A session on several machines has no folder that all of them can reach."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and Spark
    runs on this machine alone, a fresh folder is created and set as the
    context's checkpoint folder, so that ``DataFrame.checkpoint`` works as well.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        raise NoSharedFolder(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
    folder = tempfile.mkdtemp(prefix="arboretum-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/arboretum/{purpose}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
