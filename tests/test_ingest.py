"""Census line cleaning: predicates, splitting, strict parsing, stage counts and the text round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arboretum.functions.text import canonical_label, is_strict_int, split_fields, trim_ctl
from arboretum.operators import ingest, profile
from arboretum.operators.features import trim_stage
from arboretum.plans import ingest_jobs
from arboretum.sources import census_text

# Ten census lines made up for the test; the fourth is empty. They cover a
# banner, a test label with a period, unknowns (whole and inside a value),
# a padded value, an extra field, a truncated line and a non-integer age.
EDGE_LINES = [
    "|1x3 Cross validator",
    "30, Private, 1000, Bachelors, 13, Divorced, Sales, Unmarried, White, Female, 0, 0, 40, Canada, <=50K",
    "50, State-gov, 2000, Masters, 14, Widowed, Sales, Unmarried, Black, Male, 5000, 0, 60, Peru, >50K.",
    "",
    "41, ?, 3000, HS-grad, 9, Divorced, ?, Unmarried, Other, Male, 0, 0, 20, Cuba, <=50K",
    "42, Private, 4000, HS-grad, 9, Divorced, Sal?es, Unmarried, Other, Male, 0, 0, 20, Cuba, <=50K",
    "30, Private, 5000,  Bachelors, 13, Divorced, Sales, Unmarried, White, Male, 0, 0, 40, Canada, <=50K",
    "50, Local-gov, 6000, Masters, 14, Widowed, Sales, Unmarried, Black, Female, 0, 900, 45, Peru, >50K, extra",
    "33, Private, 7000",
    "3.5, Private, 8000, HS-grad, 9, Divorced, Sales, Unmarried, Other, Male, 0, 0, 20, Cuba, <=50K",
]


@pytest.fixture()
def edge_lines(spark):
    rows = [(i + 1, "edge.test", i + 1, v) for i, v in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string")


def test_trim_and_label_forms(spark):
    df = spark.createDataFrame([(" a\t",), ("\x00b.\r",), (">50K. ",), (None,)], "v string")
    got = df.select(trim_ctl("v").alias("t"), canonical_label("v").alias("c")).collect()
    assert [tuple(r) for r in got] == [("a", "a"), ("b.", "b"), (">50K.", ">50K"), (None, None)]


def test_trim_takes_the_same_characters_from_either_end(spark):
    values = ["", " ", "\x00", "é\t", "\x1fé", " a b ", "a\u00a0", "\u3000a", "\x7fa\x7f", "!a!", "a\n", "\na", "a b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(trim_ctl("v")).collect()] == [v.strip("".join(map(chr, range(33)))) for v in values]
    coded = trim_stage(["v"]).transform(df)
    assert coded.where(~F.col("v__value").eqNullSafe(trim_ctl("v"))).count() == 0


def test_split_discards_only_trailing_empty_fields(spark):
    values = ["a, , b", "a, , ", "a,, b", "   ", ", , ", "a, b, "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_fields(F.col("v"))).collect()]
    assert got == [["a", "", "b"], ["a"], ["a,", "b"], ["   "], [], ["a", "b"]]


def test_strict_integers(spark):
    values = ["5", "+5", "-12", "3.5", "4O", "", "1e3", "12,5", " 5", "2147483647", "2147483648", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_strict_int("v")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, True, False, False]


def test_stage_counts_on_edge_lines(edge_lines):
    row = ingest.cleaning_counts(edge_lines).first()
    assert (row.n_raw, row.n_no_banner, row.n_non_empty, row.n_known, row.n_parsed) == (10, 9, 8, 6, 4)


def test_quarantine_reasons(edge_lines):
    bad = {r.line_no: (r.reason, r.field_name) for r in ingest.quarantine_lines(edge_lines, ["line_id"]).collect()}
    assert bad == {9: ("too_few_fields", None), 10: ("bad_integer", "age")}


def test_strict_mode_fails_on_malformed_line(edge_lines):
    with pytest.raises(Exception, match="malformed census line"):
        ingest.clean_lines(edge_lines, ["line_id"], strict=True).collect()
    with pytest.raises(Exception, match="malformed census line"):
        ingest.parse_records(edge_lines, ["line_id"], strict=True).collect()


def test_clean_records_on_edge_lines(edge_lines):
    clean = ingest.clean_lines(edge_lines, ["line_id"])
    rows = clean.orderBy("line_id").collect()
    assert [r.line_id for r in rows] == [2, 3, 7, 8]
    assert {r.dataset for r in rows} == {"test"}
    assert [r.income for r in rows] == ["<=50K", ">50K", "<=50K", ">50K"]
    stats = {r.attribute: r for r in profile.numeric_stats(clean).collect()}
    assert stats["age"].mean == pytest.approx(40.0) and stats["age"].stddev == pytest.approx(10.0)
    verbatim = ingest.parse_records(edge_lines, ["line_id"])
    assert verbatim.select("education").distinct().count() == 3
    assert clean.select("education").distinct().count() == 2
    assert verbatim.select("income").distinct().count() == 3
    assert clean.select("income").distinct().count() == 2


def test_whitespace_only_line_survives_empty_filter_then_fails_parse(spark):
    lines = spark.createDataFrame([(1, "x.data", 1, "   ")], "line_id bigint, file_name string, line_no int, value string")
    assert ingest.drop_empty_lines(lines).count() == 1
    assert ingest.quarantine_lines(lines, ["line_id"]).first().reason == "too_few_fields"


def test_text_round_trip(spark, sf0001, scratch):
    lines = ingest_jobs.census_lines(spark, sf0001)
    census_text.write_lines(lines, f"{scratch}/text")
    back = census_text.scan_text(spark, f"{scratch}/text")
    expected = lines.select("file_name", "line_no", F.regexp_replace("value", "\r$", "").alias("value"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_line_numbers_across_many_splits(spark, scratch):
    """Line positions stay right when one file is read in several input splits."""
    rows = [("big.data", i + 1, f"{i:06d}, padding {'x' * 50}") for i in range(20000)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, value string")
    census_text.write_lines(lines, f"{scratch}/text")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = census_text.scan_text(spark, f"{scratch}/text")
        assert back.rdd.getNumPartitions() > 1
        assert back.exceptAll(lines).count() == 0 and back.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_export_then_ingest_gives_the_same_records(spark, sf0001, scratch):
    clean = ingest_jobs.clean_rows(spark, sf0001)
    ingest_jobs.export_text(spark, clean, f"{scratch}/export")
    records = ingest_jobs.ingest_text_folder(spark, f"{scratch}/export", f"{scratch}/ingested")
    assert records.select("file_name", "line_no").distinct().count() == records.count()
    fields = [c for c in records.columns if c not in ("file_name", "line_no")]
    expected = clean.select(*fields)
    assert records.select(*fields).exceptAll(expected).count() == 0
    assert expected.exceptAll(records.select(*fields)).count() == 0
    first_file = sorted(spark.read.text(f"{scratch}/export/dataset=test").inputFiles())[0]
    assert "|1x3 Cross" in spark.read.text(first_file).first().value


@pytest.mark.parametrize("value", ["a, b", "a\nb", "a\rb"])
def test_export_refuses_text_that_would_not_read_back(spark, sf0001, scratch, value):
    clean = ingest_jobs.clean_rows(spark, sf0001).limit(5).withColumn("occupation", F.lit(value))
    with pytest.raises(ingest_jobs.NotRoundTrippable):
        ingest_jobs.export_text(spark, clean, f"{scratch}/export")


def test_export_refuses_an_existing_folder(spark, sf0001, scratch):
    clean = ingest_jobs.clean_rows(spark, sf0001).limit(5)
    ingest_jobs.export_text(spark, clean, f"{scratch}/export")
    with pytest.raises(Exception):
        ingest_jobs.export_text(spark, clean, f"{scratch}/export")
    ingest_jobs.export_text(spark, clean, f"{scratch}/export", overwrite=True)


def test_ingest_job_writes_records_quarantine_and_counts(spark, sf0001, scratch):
    lines = ingest_jobs.census_lines(spark, sf0001)
    records = ingest_jobs.ingest_lines(spark, lines, f"{scratch}/out")
    assert records.exceptAll(ingest.clean_lines(lines, ["line_id"])).count() == 0
    assert records.count() == ingest.clean_lines(lines, ["line_id"]).count()
    counts = spark.read.parquet(f"{scratch}/out/stage_counts")
    expected = ingest.cleaning_counts(lines)
    assert counts.exceptAll(expected).count() == 0 and expected.exceptAll(counts).count() == 0
    quarantine = spark.read.parquet(f"{scratch}/out/lines/outcome=quarantine").select(
        "line_id", "file_name", "line_no", "reason", "field_name", "value")
    expected_q = ingest.quarantine_lines(lines, ["line_id"], with_text=True)
    assert quarantine.exceptAll(expected_q).count() == 0 and expected_q.exceptAll(quarantine).count() == 0


def test_ingest_job_strict_mode_fails(spark, edge_lines, scratch):
    with pytest.raises(Exception, match="malformed census line"):
        ingest_jobs.ingest_lines(spark, edge_lines, f"{scratch}/out", strict=True)


def test_ingest_of_lines_without_a_record_gives_an_empty_table(spark, sf0001, scratch):
    lines = ingest_jobs.census_lines(spark, sf0001).where("value = ''")
    assert ingest_jobs.ingest_lines(spark, lines, f"{scratch}/out").collect() == []
    spark.read.parquet(f"{sf0001}/respondents.parquet").where("income is null").write.parquet(f"{scratch}/respondents.parquet")
    loaded = ingest_jobs.load_census_table(spark, scratch)
    assert loaded.collect() == [] and "income" in loaded.columns
