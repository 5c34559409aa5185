"""Reading the stored tables, with schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arboretum.schema import RESPONDENT_COLUMNS
from arboretum.session import table_path, tune

# Columns each stored table must offer, with their types.
EXPECTED: dict[str, list[tuple[str, T.DataType]]] = {
    "respondents": RESPONDENT_COLUMNS,
    "census_lines": [("line_id", T.LongType()), ("file_name", T.StringType()),
                     ("line_no", T.IntegerType()), ("value", T.StringType())],
    "survey_states": [("state_code", T.StringType()), ("state_name", T.StringType()),
                      ("region", T.StringType()), ("population_16plus", T.LongType())],
    "category_domains": [("attribute", T.StringType()), ("value", T.StringType()),
                         ("position", T.IntegerType())],
}


class SchemaMismatch(ValueError):
    """The input's columns or types differ from what a job needs."""


def check_columns(df: DataFrame, expected: list[tuple[str, T.DataType]], what: str) -> None:
    """Raise SchemaMismatch unless every expected column exists with its type.

    Looks only at the schema, so no row is read.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in expected:
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != dtype:
            problems.append(f"column {name} is {actual[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


# Growing tables with the key they can be spread on.
SPREAD_KEYS = {"census_lines": "line_id", "respondents": "person_id", "record_updates": "person_id",
               "score_requests": "request_id", "request_outcomes": "request_id"}
# Session setting: partitions to spread growing tables over. For tables stored in
# fewer splits than there are cores; unset, tables keep the splits they are stored in.
PARTITIONS_KEY = "spark.arboretum.inputPartitions"


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True,
               partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; check its schema when it is a known table.

    partitions: spread a growing table over so many partitions by its key; by
    default as the session setting above says. Results don't depend on it.
    """
    tune(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if check and name in EXPECTED:
        check_columns(df, EXPECTED[name], name)
    partitions = partitions or int(spark.conf.get(PARTITIONS_KEY, "0"))
    key = SPREAD_KEYS.get(name)
    return df.repartition(partitions, key) if key and partitions else df
