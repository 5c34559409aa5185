"""Streaming merge of the respondents change feed into a table that changes in place.

Each micro-batch is reduced to the latest change per person and merged into the table as its next
version. A record remembers the change it has seen last, deletions included, so a change that
arrives after a newer one never wins, whatever the arrival order, and a batch that is repeated after a
restart changes nothing. Readers see whole batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arboretum.operators import changes
from arboretum.sources import versions
from arboretum.streaming.batches import RECORD_UPDATES_SCHEMA, read_stream, run_to_end

KEY = "person_id"


def create_records(respondents: DataFrame, table_path: str, n_buckets: int = versions.BUCKETS) -> None:
    """Make a table of current records from the respondents, before any change."""
    versions.create_table(changes.as_current_records(respondents), table_path, KEY, n_buckets)


def merge_updates(updates: DataFrame, table_path: str) -> int:
    """Merge a change feed, or a part of one, into the table; returns the table's version."""
    return versions.update_table(changes.latest_changes(updates), table_path, KEY, changes.merge_changes)


def updates_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Merge the changes under ``source`` as they arrive, ``max_files`` files at a time."""
    stream = read_stream(spark, source, RECORD_UPDATES_SCHEMA, max_files)
    run_to_end(stream.writeStream.foreachBatch(lambda batch, _: merge_updates(batch, table_path) and None), checkpoint)


def current_records(spark: SparkSession, table_path: str, version: int | None = None) -> DataFrame:
    """The respondents as of a version of the table, by default the newest."""
    return changes.present_records(versions.read_version(spark, table_path, version))
