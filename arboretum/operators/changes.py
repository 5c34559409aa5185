"""Applying the respondents change feed: latest change per person wins.

The winning change per person is the maximum of a (changed_at, update_id,
...) struct. That aggregate is associative and idempotent, so it can be
computed partially per batch, per partition or per file and combined later,
in any order, with the same result; a feed applied twice gives the same
table. It also collapses a busy person's many updates on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arboretum.schema import FIELD_NAMES

KEPT_FROM_RESPONDENTS = ["household_id", "state_code", "dataset"]
OUTPUT_COLUMNS = (["person_id"] + KEPT_FROM_RESPONDENTS + FIELD_NAMES + ["interviewed_at", "last_update_id"])


def change_record() -> F.Column:
    """The struct whose maximum is a person's winning change."""
    return F.struct(F.col("changed_at"), F.col("update_id"), F.col("op"),
                    *[F.col(c) for c in FIELD_NAMES]).alias("change")


def latest_changes(updates: DataFrame) -> DataFrame:
    """(person_id, change): the latest change per person, ties to the larger update_id."""
    return updates.groupBy("person_id").agg(F.max(change_record()).alias("change"))


def apply_changes(respondents: DataFrame, latest: DataFrame) -> DataFrame:
    """The respondents table after applying each person's winning change.

    A delete removes the person; an upsert replaces the 15 census fields and
    keeps household, state, dataset and interview time (NULL for a new
    person). Persons without changes are unchanged.
    """
    base = respondents.select("person_id", *KEPT_FROM_RESPONDENTS, *FIELD_NAMES, "interviewed_at")
    joined = base.alias("r").join(latest.alias("u"), "person_id", "full_outer")
    changed = F.col("u.change").isNotNull()
    fields = [F.when(changed, F.col(f"u.change.{c}")).otherwise(F.col(f"r.{c}")).alias(c) for c in FIELD_NAMES]
    return (joined.where(~changed | (F.col("u.change.op") != F.lit("delete")))
            .select("person_id", *[F.col(f"r.{c}").alias(c) for c in KEPT_FROM_RESPONDENTS], *fields,
                    F.col("r.interviewed_at").alias("interviewed_at"),
                    F.col("u.change.update_id").alias("last_update_id")))


# What a table that takes changes in place keeps beside the record: when it was last changed, and whether it was deleted.
STATE_COLUMNS = ["changed_at", "deleted"]


def as_current_records(respondents: DataFrame) -> DataFrame:
    """Respondents without any change yet, with the columns of a table that takes changes in place."""
    return respondents.select("person_id", *KEPT_FROM_RESPONDENTS, *FIELD_NAMES, "interviewed_at", F.lit(None).cast("bigint").alias("last_update_id"),
                              F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(False).alias("deleted"))


def merge_changes(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Current records after the changes of :func:`latest_changes` that are newer than what each record has seen.

    A deleted record stays as a marked row, so a change older than its deletion can't bring it back. Merging the same
    changes again, in any order or in parts, gives the same records.
    """
    joined = records.alias("r").join(latest.alias("u"), "person_id", "full_outer")
    seen = F.struct(F.col("r.changed_at"), F.col("r.last_update_id"))
    change = F.struct(F.col("u.change.changed_at"), F.col("u.change.update_id"))
    newer = F.col("u.change").isNotNull() & (F.col("r.changed_at").isNull() | (change > seen))

    def after(name: str, changed: F.Column) -> F.Column:
        return F.when(newer, changed).otherwise(F.col(f"r.{name}")).alias(name)

    return joined.select(
        "person_id", *[F.col(f"r.{c}").alias(c) for c in KEPT_FROM_RESPONDENTS], *[after(c, F.col(f"u.change.{c}")) for c in FIELD_NAMES],
        F.col("r.interviewed_at").alias("interviewed_at"), after("last_update_id", F.col("u.change.update_id")),
        after("changed_at", F.col("u.change.changed_at")), after("deleted", F.col("u.change.op") == F.lit("delete")))


def present_records(records: DataFrame) -> DataFrame:
    """The records that aren't deleted, with the columns of :func:`apply_changes`."""
    return records.where(~F.col("deleted")).select(*OUTPUT_COLUMNS)


def apply_record_updates(respondents: DataFrame, updates: DataFrame) -> DataFrame:
    return apply_changes(respondents, latest_changes(updates))


def respondents_as_of(respondents: DataFrame, updates: DataFrame, as_of: str) -> DataFrame:
    """The table as it stood at ``as_of``: rows loaded and changes made by then."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    return apply_record_updates(respondents.where(F.col("loaded_at") <= moment),
                                updates.where(F.col("changed_at") <= moment))


def respondent_history(respondents: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every person: the rows of :func:`respondents_as_of` from valid_from until before valid_to.

    A version starts at each moment at which a person is loaded or changed, if the person is there from then on; the
    person's next moment ends it, and valid_to is NULL for the last. Both feeds are read once. Of changes at one moment the
    largest update_id counts, and of several rows of one person the latest loaded.
    """
    kept = [*KEPT_FROM_RESPONDENTS, *FIELD_NAMES, "interviewed_at"]
    changes = updates.select("person_id", F.col("changed_at").alias("moment"), change_record())
    loads = respondents.select("person_id", F.col("loaded_at").alias("moment"), F.struct(*kept).alias("load"))
    moments = (changes.unionByName(loads, allowMissingColumns=True).groupBy("person_id", "moment")
               .agg(F.max("change").alias("change"), F.max("load").alias("load")))
    person = Window.partitionBy("person_id").orderBy("moment")
    so_far = person.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = moments.select("person_id", F.col("moment").alias("valid_from"), F.lead("moment").over(person).alias("valid_to"),
                            *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("change", "load")])
    changed = F.col("change").isNotNull()
    fields = [F.when(changed, F.col(f"change.{c}")).otherwise(F.col(f"load.{c}")).alias(c) for c in FIELD_NAMES]
    return states.where(~changed | (F.col("change.op") != F.lit("delete"))).select(
        "person_id", "valid_from", "valid_to", *[F.col(f"load.{c}").alias(c) for c in KEPT_FROM_RESPONDENTS], *fields,
        F.col("load.interviewed_at").alias("interviewed_at"), F.col("change.update_id").alias("last_update_id"))
