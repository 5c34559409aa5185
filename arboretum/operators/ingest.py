"""Cleaning census text lines and typed respondents into clean census records.

Text lines go through four cumulative stages: drop banner lines, drop empty
lines, drop lines with an unknown value (``?`` anywhere), and parse the rest
by position. Lines that survive the filters but cannot be parsed are
quarantined with a reason instead of being silently lost. Every stage is a
narrow, codegen-friendly expression, so the whole ingest is one scan with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboretum.functions.text import (
    canonical_label, contains_unknown, is_strict_int, split_fields, trim_ctl,
)
from arboretum.schema import (
    BANNER_MARKER, CENSUS_FIELDS, CLEAN_COLUMNS, FIELD_NAMES, LABEL, NUMERIC, STRING_FIELDS,
)

N_FIELDS = len(CENSUS_FIELDS)
# Integer fields with their 0-based positions in a line.
INT_POSITIONS: list[tuple[str, int]] = [
    (name, pos) for pos, (name, _) in enumerate(CENSUS_FIELDS) if name in NUMERIC
]


# ---------------------------------------------------------------- predicates

def is_banner(value: Column) -> Column:
    return value.contains(BANNER_MARKER)


def is_empty(value: Column) -> Column:
    return F.length(value) == 0


def stage_flags(value: Column) -> dict[str, Column]:
    """Cumulative stage predicates of a line: kept after each filter."""
    no_banner = ~is_banner(value)
    non_empty = no_banner & ~is_empty(value)
    known = non_empty & ~contains_unknown(value)
    return {"no_banner": no_banner, "non_empty": non_empty, "known": known}


def parse_problem(fields: Column) -> tuple[Column, Column]:
    """(reason, field_name) of a split line; both NULL when the line parses.

    reason is ``too_few_fields`` below 15 fields, else ``bad_integer`` naming
    the first integer field that is not a strict 32-bit integer.
    """
    bad_field = F.coalesce(*[
        F.when(~is_strict_int(F.get(fields, pos)), F.lit(name)) for name, pos in INT_POSITIONS
    ])
    too_few = F.size(fields) < N_FIELDS
    reason = (F.when(too_few, F.lit("too_few_fields"))
              .when(bad_field.isNotNull(), F.lit("bad_integer")))
    field_name = F.when(~too_few, bad_field)
    return reason, field_name


def record_columns(fields: Column, clean: bool) -> list[Column]:
    """The 15 typed census fields taken by position from a parsed line.

    With ``clean`` the strings are trimmed of U+0000-U+0020 and the label loses
    one trailing period; otherwise strings are taken verbatim.
    """
    out = []
    for pos, (name, dtype) in enumerate(CENSUS_FIELDS):
        raw = F.get(fields, pos)
        if name in NUMERIC:
            out.append(raw.try_cast(dtype).alias(name))
        elif clean and name == LABEL:
            out.append(canonical_label(raw).alias(name))
        elif clean:
            out.append(trim_ctl(raw).alias(name))
        else:
            out.append(raw.alias(name))
    return out


# ------------------------------------------------------------ line operators

def drop_banner_lines(lines: DataFrame) -> DataFrame:
    """Lines whose text does not contain the banner marker (case-sensitive, anywhere)."""
    return lines.where(~is_banner(F.col("value")))


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Lines of at least one character; whitespace-only lines are kept."""
    return lines.where(~is_empty(F.col("value")))


def drop_unknown_rows(lines: DataFrame) -> DataFrame:
    """Lines without a question mark anywhere; no imputation."""
    return lines.where(~contains_unknown(F.col("value")))


def split_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Non-banner, non-empty lines split on comma plus space: keys, fields, n_fields."""
    kept = drop_empty_lines(drop_banner_lines(lines))
    fields = split_fields(F.col("value"))
    return kept.select(*keys, fields.alias("fields"), F.size(fields).alias("n_fields"))


def _fail_on_malformed(df: DataFrame, reason: Column, where: Column) -> DataFrame:
    """Keep every row, but make the job fail on the first malformed row it meets.

    The check sits in a filter so column pruning cannot drop it.
    """
    message = F.concat(F.lit("malformed census line "), where, F.lit(": "), reason)
    return df.where(F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def parse_records(lines: DataFrame, keys: list[str], strict: bool = False) -> DataFrame:
    """Typed 15-field records from known lines (no banner, not empty, no ``?``).

    Strings are taken verbatim. Unparseable lines give no row; in strict mode
    the run fails on the first one instead.
    """
    known = drop_unknown_rows(drop_empty_lines(drop_banner_lines(lines)))
    staged = known.select(*keys, split_fields(F.col("value")).alias("fields"))
    reason, _ = parse_problem(F.col("fields"))
    if strict:
        staged = _fail_on_malformed(staged, reason, F.concat_ws(":", *[F.col(k).cast("string") for k in keys]))
    return staged.where(reason.isNull()).select(*keys, *record_columns(F.col("fields"), clean=False))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its stage flags, split fields and parse problem.

    Adds: no_banner, non_empty, known, fields, reason, field_name, parsed.
    """
    flags = stage_flags(F.col("value"))
    # As a generated column, a line is split once; filters on a projected one would split it again at each mention.
    fields = F.explode(F.array(split_fields(F.col("value"))))
    staged = lines.select("*", *[v.alias(k) for k, v in flags.items()], fields.alias("fields"))
    reason, field_name = parse_problem(F.col("fields"))
    return staged.select(
        "*", reason.alias("reason"), field_name.alias("field_name"),
        (F.col("known") & reason.isNull()).alias("parsed"),
    )


def dataset_of_file(file_name: Column) -> Column:
    """``test`` for files ending in ``.test``, else ``train``."""
    return F.when(file_name.endswith(".test"), F.lit("test")).otherwise(F.lit("train"))


def records_from_classified(classified: DataFrame, keys: list[str], strict: bool = False) -> DataFrame:
    """Clean typed records from the output of :func:`classify_lines`."""
    known = classified.where(F.col("known"))
    if strict:
        where = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
        known = _fail_on_malformed(known, F.col("reason"), where)
    return known.where(F.col("parsed")).select(
        *keys, dataset_of_file(F.col("file_name")).alias("dataset"),
        *record_columns(F.col("fields"), clean=True),
    )


def clean_lines(lines: DataFrame, keys: list[str], strict: bool = False) -> DataFrame:
    """Clean typed census records from raw lines: keys, dataset, 15 fields.

    Drops banner, empty and unknown lines; malformed lines are left out (see
    :func:`quarantine_lines`), or fail the run in strict mode. Strings are
    trimmed of U+0000-U+0020 and the label loses one trailing period.
    """
    return records_from_classified(classify_lines(lines), keys, strict)


def quarantine_from_classified(classified: DataFrame, keys: list[str], with_text: bool = False) -> DataFrame:
    extra = ["value"] if with_text else []
    columns = [c for c in ["file_name", "line_no", "reason", "field_name", *extra] if c not in keys]
    return classified.where(F.col("known") & ~F.col("parsed")).select(*keys, *columns)


def quarantine_lines(lines: DataFrame, keys: list[str], with_text: bool = False) -> DataFrame:
    """Known lines that fail parsing, with reason and the first bad integer field."""
    return quarantine_from_classified(classify_lines(lines), keys, with_text)


INGESTED_EXTRA = ["reason", "field_name", "value"]


# Outcome of lines that a cleaning stage drops, and the reason that names the stage.
DROPPED = "dropped"


def ingested_rows(lines: DataFrame, keys: list[str], strict: bool = False, with_dropped: bool = False) -> DataFrame:
    """Known lines as one table: records with their 15 typed fields, quarantined lines with reason,
    first bad field and text; ``outcome`` tells them apart. Works on batch and streaming input.

    with_dropped: also the lines that the stages before parsing drop, without their text, so that all stages can be counted.
    """
    classified = classify_lines(lines)
    known = classified if with_dropped else classified.where(F.col("known"))
    if strict:
        where = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
        known = _fail_on_malformed(known, F.when(F.col("known"), F.col("reason")), where)
    if with_dropped:
        stage = F.when(~F.col("no_banner"), "banner").when(~F.col("non_empty"), "empty").when(~F.col("known"), "unknown")
        known = known.withColumns({"reason": F.coalesce(stage, "reason"), "value": F.when(F.col("known"), F.col("value")),
                                   "field_name": F.when(F.col("known"), F.col("field_name"))})
    parsed = F.col("parsed")
    position = [c for c in ["file_name", "line_no"] if c not in keys]
    out = known.select(
        *keys, *position,
        F.when(parsed, F.lit("record")).when(F.col("known"), F.lit("quarantine")).otherwise(F.lit(DROPPED)).alias("outcome"),
        dataset_of_file(F.col("file_name")).alias("dataset"),
        *[F.when(parsed, c) for c in record_columns(F.col("fields"), clean=True)],
        "reason", "field_name", F.when(~parsed, F.col("value")).alias("value"))
    return out.toDF(*[*keys, *position, "outcome", "dataset", *FIELD_NAMES, *INGESTED_EXTRA])


def write_ingested(lines: DataFrame, path: str, keys: list[str], strict: bool = False) -> DataFrame:
    """Write all lines in one pass, partitioned by outcome and dataset; return the written rows."""
    rows = ingested_rows(lines, keys, strict, with_dropped=True)
    rows.write.partitionBy("outcome", "dataset").parquet(path)
    return lines.sparkSession.read.schema(rows.schema).parquet(path)  # declared, as there may be no rows


def counts_from_written(written: DataFrame) -> DataFrame:
    """Per file stage counts, from the rows of :func:`write_ingested`: each dropped line names its stage."""
    def after(*stages: str) -> Column:
        return F.count_if((F.col("outcome") != DROPPED) | ~F.col("reason").isin(*stages))

    return written.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_raw"), after("banner").alias("n_no_banner"), after("banner", "empty").alias("n_non_empty"),
        F.count_if(F.col("outcome") != DROPPED).alias("n_known"), F.count_if(F.col("outcome") == "record").alias("n_parsed"))


def counts_from_classified(classified: DataFrame) -> DataFrame:
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if("no_banner").alias("n_no_banner"),
        F.count_if("non_empty").alias("n_non_empty"),
        F.count_if("known").alias("n_known"),
        F.count_if("parsed").alias("n_parsed"),
    )


def cleaning_counts(lines: DataFrame) -> DataFrame:
    """Per file: n_raw, n_no_banner, n_non_empty, n_known, n_parsed (cumulative).

    One partial-then-final aggregate over a single scan.
    """
    return counts_from_classified(classify_lines(lines))


def first_line_per_file(lines: DataFrame) -> DataFrame:
    """Per file, its first stored line (stage ``raw``) and first clean line (``clean``).

    Uses min over a (line_no, value) struct, which aggregates partially on
    the map side instead of sorting each file.
    """
    classified = classify_lines(lines)
    first = F.min(F.struct("line_no", "value"))
    raw = classified.groupBy("file_name").agg(first.alias("s")).select(
        "file_name", F.lit("raw").alias("stage"), "s.line_no", "s.value")
    clean = classified.where("parsed").groupBy("file_name").agg(first.alias("s")).select(
        "file_name", F.lit("clean").alias("stage"), "s.line_no", "s.value")
    return raw.unionByName(clean)


# ------------------------------------------------------- typed table cleaning

def clean_respondents(respondents: DataFrame) -> DataFrame:
    """Complete, labelled census records from the typed respondents table.

    Drops a row when any of the 15 census fields is NULL or any string field
    holds ``?``; trims strings of U+0000-U+0020 and strips one trailing period
    from the label. Nothing else changes.
    """
    complete = F.lit(True)
    for name in FIELD_NAMES:
        complete = complete & F.col(name).isNotNull()
    for name in STRING_FIELDS:
        complete = complete & ~contains_unknown(F.col(name))
    cleaned = []
    for name in CLEAN_COLUMNS:
        if name == LABEL:
            cleaned.append(canonical_label(F.col(name)).alias(name))
        elif name in STRING_FIELDS:
            cleaned.append(trim_ctl(F.col(name)).alias(name))
        else:
            cleaned.append(F.col(name))
    return respondents.where(complete).select(*cleaned)


def normalize_labels(respondents: DataFrame) -> DataFrame:
    """Per distinct raw income (NULL included): the canonical class and the row count."""
    return (respondents.groupBy(F.col(LABEL).alias("raw_income")).count()
            .select("raw_income", canonical_label(F.col("raw_income")).alias("income"),
                    F.col("count").alias("n")))


def trim_categories(respondents: DataFrame) -> DataFrame:
    """Distinct non-NULL values per string field, as stored and after trimming."""
    pairs = _unpivot(respondents, STRING_FIELDS).where(F.col("value").isNotNull())
    per_value = pairs.groupBy("attribute", "value").agg(F.lit(1).alias("one"))
    return per_value.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("distinct_raw"),
        F.count_distinct(trim_ctl(F.col("value"))).alias("distinct_trimmed"),
    )


def _unpivot(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return df.select(*keep, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        keep, columns, "attribute", "value")
