"""Raw table scans: by-name binding, declared types, CSV round trip, stored order."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinspark.plans.imports import column_profile, import_exports
from clinspark.sources import fs
from clinspark.sources.tables import SCHEMAS, SEQ, SchemaError, conform, read_csv_table, read_table, with_stored_order


def test_csv_round_trip_keeps_text(spark):
    # Made-up note text with a comma, a doubled quote, a backslash, a newline and a trailing space.
    text = 'He said "stop", then left\\home\nnext line '
    values = {"row_id": "7", "subject_id": "1", "hadm_id": "10", "chartdate": "2150-01-01 00:00:00",
              "charttime": "2150-01-01 08:00:00", "storetime": None, "category": "Physician ",
              "description": "Note", "cgid": None, "iserror": None, "text": text}
    names = [c for c, _ in SCHEMAS["noteevents"]]
    # The export lists the columns in another order and adds one the tables do not declare.
    order = list(reversed(names)) + ["extra"]
    row = tuple(values.get(c, "x") for c in order)
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in order))
    path = fs.shared_scratch(spark, "t-csv")
    (df.coalesce(1).write.option("header", True).option("escape", '"').option("quoteAll", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    got = read_csv_table(spark, path, "noteevents", multi_line=True).first()
    assert got.text == text
    assert got.category == "Physician "
    assert got.subject_id == 1 and got.hadm_id == 10 and got.iserror is None
    assert got.charttime.hour == 8
    assert list(got.asDict()) == names


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "subject_id long, gender string")
    with pytest.raises(SchemaError):
        conform(df, "patients")


def test_unreadable_type_fails(spark):
    df = spark.createDataFrame([(1, [1], "a")], "itemid long, variable array<int>, item_label string")
    with pytest.raises(SchemaError):
        conform(df, "item_dictionary")


def test_stored_order_across_files_and_splits(spark, sf001):
    src = read_table(spark, sf001, "chartevents", ordered=True).withColumn("orig", F.col(SEQ)).drop(SEQ)
    path = fs.shared_scratch(spark, "t-order")
    src.repartitionByRange(3, "orig").sortWithinPartitions("orig").write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = with_stored_order(spark.read.parquet(path))
        assert len(spark.read.parquet(path).inputFiles()) == 3
        got = [r.orig for r in again.orderBy(SEQ).select("orig").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted(got) and len(got) == src.count()


def test_bad_time_text(spark):
    # Made-up rows with an unreadable admission time and an unreadable note time.
    adm = spark.createDataFrame([("1", "10", "not a time")], "subject_id string, hadm_id string, admittime string")
    typed = [("subject_id", T.LongType()), ("hadm_id", T.LongType()), ("admittime", T.TimestampNTZType())]
    assert conform(adm, "admissions", typed).first().admittime is None
    notes = spark.createDataFrame([("1", "soon")], "subject_id string, charttime string")
    strict = [("subject_id", T.LongType()), ("charttime", T.TimestampNTZType())]
    with pytest.raises(Exception):
        conform(notes, "noteevents", strict).collect()


def test_spread_only_narrow_scans(spark):
    from clinspark.operators.stage import spread
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(0, 100, 1, target * 2)
    assert spread(narrow).rdd.getNumPartitions() == target
    assert spread(wide) is wide


def test_newest_complete_run_wins(spark):
    table = fs.shared_scratch(spark, "t-runs")
    older = fs.new_run_dir(table)
    spark.range(3).write.parquet(older)
    newer = fs.new_run_dir(table)
    spark.range(5).write.parquet(newer)
    assert fs.latest_complete_run(spark, table) == newer
    # A run whose completion marker is missing (a stopped write) is skipped.
    import os
    os.remove(os.path.join(newer.replace("file:", ""), "_SUCCESS"))
    assert fs.latest_complete_run(spark, table) == older


def _csv(spark, lines: list[str]) -> str:
    """A made-up export as one CSV file."""
    path = fs.shared_scratch(spark, "t-export")
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    return path


def test_export_with_other_headers(spark):
    path = _csv(spark, ["ward,HADM_ID,Patient,icd_code,ICD_VERSION", "W1,10,1,0038,9", "NA,11,2,None,10", "W1,10,1,0038,9"])
    got = read_csv_table(spark, path, "diagnoses_icd", mapping={"subject_id": "patient"})
    assert got.columns == ["subject_id", "hadm_id", "seq_num", "icd_code", "icd_version", "ward"]
    assert sorted(tuple(r) for r in got.where("hadm_id = 10").collect()) == [(1, 10, None, "0038", 9, "W1")] * 2
    assert tuple(got.where("hadm_id = 11").first()) == (2, 11, None, None, 10, None)


def test_none_is_a_label_only_in_chart_values(spark):
    head = "subject_id,hadm_id,stay_id,charttime,itemid,value,valuenum,valueuom"
    path = _csv(spark, [head, "1,1,1,2150-01-01 00:00:00,5,None,,None", "1,1,1,2150-01-01 00:00:00,5,nan,,nan"])
    got = read_csv_table(spark, path, "chartevents").select("value", "valueuom").collect()
    assert sorted(map(tuple, got), key=str) == [("None", None), (None, None)]


def test_export_lacking_a_required_column(spark):
    path = _csv(spark, ["SUBJECT_ID,GENDER", "1,F"])
    with pytest.raises(SchemaError, match="anchor_age.*dod.*GENDER"):
        read_csv_table(spark, path, "patients")


def test_import_keeps_order_and_columns(spark):
    rows = [f"{i % 7},{i},{i * 3},n{i}" for i in range(20_000)]
    path = _csv(spark, ["subject_id,hadm_id,seq_num,note", *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        tables = import_exports(spark, {"procedures_icd": path}, fs.shared_scratch(spark, "t-import"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    back = with_stored_order(tables["procedures_icd"]).orderBy(SEQ).select("hadm_id", "note").collect()
    assert [tuple(r) for r in back] == [(i, f"n{i}") for i in range(20_000)]
    profile = {r.column: tuple(r[2:]) for r in column_profile(tables).collect()}
    assert profile["subject_id"] == (20_000, 20_000, 7, None) and profile["icd_code"] == (20_000, 0, 0, 0)
    assert profile["note"] == (20_000, 20_000, 20_000, sum(len(f"n{i}") for i in range(20_000)))
