"""Edge cases worked out by hand from the table definitions, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.functions import labels as L
from clinspark.functions import text as T
from clinspark.functions import values as V
from clinspark.plans import chart, merge, older, panel

CHART = ("subject_id long, hadm_id long, stay_id long, caregiver_id long, charttime timestamp_ntz, "
         "storetime timestamp_ntz, itemid long, value string, valuenum double, valueuom string, "
         "warning int, _seq long")
DICT = "itemid long, variable string, item_label string"


def ts(s):
    return dt.datetime.fromisoformat(s)


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("raw,want", [
    ("BP 120/80, T-max 37.5°C", "bp 12080, tmax 37.5c"),
    ("a__b a___b", "a__b ab"),
    ("_-__", "___"),
    ("Été m²", "été m²"),
    (None, ""),
    ("Name: ___ Unit No: ___ Admission Date: ___ Discharge Date: ___ Date of Birth: ___ Sex: F", "sex f"),
    ("line one\r\nline two\t end ", "line one line two end"),
])
def test_clean_text(spark, raw, want):
    assert one(spark, T.clean_text, raw) == want


@pytest.mark.parametrize("raw,want", [("7.4", 7.4), ("1e2", 100.0), (" 7.40 ", 7.4), ("98.6F", None),
                                      ("1d", None), ("nan", None), ("Inf", None), ("1,200", None),
                                      ("", None), (None, None), ("-.5", -0.5), ("+3", 3.0)])
def test_to_number(spark, raw, want):
    assert one(spark, V.to_number, raw) == want


def test_unit_conversions(spark):
    rows = [("98.6", "Temperature Fahrenheit"), ("100", "Temperature Fahrenheit"), ("37.04", "Temperature Celsius")]
    got = [spark.createDataFrame([r], "v string, l string").select(V.to_celsius(F.col("v"), F.col("l"))).first()[0]
           for r in rows]
    assert got == [37.0, 37.78, 37.04]
    kg = spark.createDataFrame([("150", "Admit Weight (lbs.)"), ("1.015", "Admit Weight (Kg)")], "v string, l string")
    assert [r[0] for r in kg.select(V.to_kg(F.col("v"), F.col("l"))).collect()] == [68.04, 1.01]
    cm = spark.createDataFrame([("70", "Height Inches"), ("170", "Height (cm)")], "v string, l string")
    assert [r[0] for r in cm.select(V.to_cm(F.col("v"), F.col("l"))).collect()] == [177.8, 170.0]


def test_refill_and_sex_and_age(spark):
    r = spark.createDataFrame([("Normal <3 secs",), ("ABNORMAL >3 SECS",), ("unknown",), (None,)], "v string")
    assert [x[0] for x in r.select(V.refill_flag(F.col("v"))).collect()] == [0.0, 1.0, None, None]
    g = spark.createDataFrame([("M",), ("F",), ("m",), (None,)], "g string")
    assert [x[0] for x in g.select(L.binary_sex(F.col("g"))).collect()] == [1, 0, 0, 0]
    years = [2150, 2149, 2061, 2060, 1850, None]
    a = spark.createDataFrame([(ts("2150-05-01 00:00:00"), None if y is None else dt.datetime(y, 1, 1)) for y in years],
                              "a timestamp_ntz, d timestamp_ntz")
    assert [x[0] for x in a.select(L.capped_age(F.col("a"), F.col("d"))).collect()] == [90, 1, 89, 90, 90, None]


def test_mortality_window(spark):
    admit, disch = ts("2150-01-01 08:00:00"), ts("2150-01-05 12:00:00")
    rows = [(admit, disch, None, disch), (admit, disch, ts("2150-01-01 00:00:00"), None), (admit, disch, None, None),
            (admit, None, admit, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, dod timestamp_ntz, dt timestamp_ntz")
    got = [x[0] for x in df.select(L.died_within(F.col("a"), F.col("b"), F.col("dod"), F.col("dt"))).collect()]
    assert got == [1, 0, 0, 0]


def _chart(spark, rows):
    # Made-up chart rows: (stay, time, item, value, valuenum), stored in list order.
    out = []
    for i, (stay, t, item, value, num) in enumerate(rows):
        out.append((1, 10, stay, None, ts(t), ts(t), item, value, num, None, None, i))
    return spark.createDataFrame(out, CHART)


def _dictionary(spark):
    return spark.createDataFrame([
        (220050, "Systolic blood pressure", "Arterial BP Systolic"),
        (220179, "Systolic blood pressure", "Noninvasive BP Systolic"),
        (220045, "Heart Rate", "Heart Rate"),
        (220739, "Glascow coma scale eye opening", "Coma Score - Eye"),
        (223901, "Glascow coma scale motor response", "Coma Score - Motor"),
        (223900, "Glascow coma scale verbal response", "Coma Score - Verbal"),
        (220621, "Glucose", "Glucose Serum"),
    ], DICT)


def test_wide_last_reading_wins_across_items(spark):
    ce = _chart(spark, [(100, "2150-01-01 08:00:00", 220050, "120", 120.0),
                        (100, "2150-01-01 08:00:00", 220179, "110", 110.0)])
    rows = chart.wide_chart_events(ce, _dictionary(spark)).collect()
    assert len(rows) == 1 and rows[0].systolic_blood_pressure == 110.0


def test_wide_junk_last_reading_removes_row(spark):
    ce = _chart(spark, [(100, "2150-01-01 08:00:00", 220045, "80", 80.0),
                        (100, "2150-01-01 08:00:00", 220045, "err", None)])
    assert chart.wide_chart_events(ce, _dictionary(spark)).count() == 0


def _labels(spark, stays):
    rows = [(1, 10, s, ts(intime), 0, 24.0, 0, 60, 1) for s, intime in stays]
    return spark.createDataFrame(rows, "PatientID long, AdmissionID long, StayID long, ICUAdmissionTime timestamp_ntz, "
                                       "Outcome int, LOS double, Readmission int, Age int, Sex int")


def test_gcs_totals_wide_and_daily(spark):
    ce = _chart(spark, [(100, "2150-01-01 08:00:00", 220739, "4 Spontaneously", 4.0),
                        (100, "2150-01-01 09:00:00", 223901, "6 Obeys Commands", 6.0)])
    wide = chart.wide_chart_events(ce, _dictionary(spark))
    assert sorted(r.glascow_coma_scale_total for r in wide.collect()) == [4.0, 6.0]
    day = panel.daily_panel(_labels(spark, [(100, "2150-01-01 00:00:00")]), wide).collect()
    assert len(day) == 1 and day[0].glascow_coma_scale_total == 10


def test_fold_keeps_last_seven_dates_plus_summary(spark):
    rows = [(100, "2150-01-01 10:00:00", 220621, "140", 140.0)]
    rows += [(100, f"2150-01-{d:02d} 10:00:00", 220045, "80", 80.0) for d in range(1, 11)]
    wide = chart.wide_chart_events(_chart(spark, rows), _dictionary(spark))
    day = panel.daily_panel(_labels(spark, [(100, "2150-01-01 00:00:00")]), wide).orderBy("RecordTime").collect()
    assert [r.RecordTime.day for r in day] == [3, 4, 5, 6, 7, 8, 9, 10]
    assert day[0].glucose == 140.0 and all(r.glucose is None for r in day[1:])


def test_gaps_are_not_filled(spark):
    days = [1, 3, 6, 9, 12, 20, 25, 30]
    rows = [(100, f"2150-01-{d:02d} 10:00:00", 220045, "80", 80.0) for d in days]
    wide = chart.wide_chart_events(_chart(spark, rows), _dictionary(spark))
    day = panel.daily_panel(_labels(spark, [(100, "2150-01-01 00:00:00")]), wide).collect()
    assert sorted(r.RecordTime.day for r in day) == days


def test_later_stay_beats_later_time(spark):
    rows = [(100, "2150-01-01 23:00:00", 220045, "70", 70.0), (200, "2150-01-01 10:00:00", 220045, "90", 90.0)]
    wide = chart.wide_chart_events(_chart(spark, rows), _dictionary(spark))
    labels = _labels(spark, [(100, "2150-01-01 00:00:00"), (200, "2150-01-01 09:00:00")])
    day = panel.daily_panel(labels, wide).collect()
    assert len(day) == 1 and day[0].heart_rate == 90.0


def test_merge_text_once(spark):
    pnl = spark.createDataFrame([(1, 10, dt.date(2150, 1, d), 0) for d in (1, 2, 3)],
                                "PatientID long, AdmissionID long, RecordTime date, Outcome int")
    for c in ("LOS", "Readmission", "Age", "Sex"):
        pnl = pnl.withColumn(c, F.lit(None).cast("double" if c == "LOS" else "int"))
    # Made-up notes of one admission; the later note is stored first.
    notes = spark.createDataFrame([(1, ts("2150-01-03 00:00:00"), 10, "later", 0),
                                   (1, ts("2150-01-02 00:00:00"), 10, "earlier", 1)],
                                  "PatientID long, RecordTime timestamp_ntz, AdmissionID long, Text string, _seq long")
    got = merge.ehr_note_merge(pnl, notes, []).collect()
    assert len(got) == 6
    texts = sorted((r.RecordTime.day, r.Text) for r in got if r.Text)
    assert texts == [(1, "earlier")]
    assert sum(1 for r in got if r.Text == "") == 5


def test_first_day_document(spark):
    # Made-up bedside notes of one admission over two days.
    rows = [
        (1, 1, 5, ts("2150-01-01 00:00:00"), ts("2150-01-01 08:00:00"), "Nursing", None, "Slept", 0),
        (2, 1, 5, ts("2150-01-01 00:00:00"), None, "Nursing", None, "Late", 1),
        (3, 1, 5, ts("2150-01-01 00:00:00"), ts("2150-01-01 10:00:00"), "Physician ", None, "Plan: rest", 2),
        (4, 1, 5, ts("2150-01-01 00:00:00"), ts("2150-01-01 07:00:00"), "Nursing/other", None, "OK", 3),
        (5, 1, 5, ts("2150-01-02 00:00:00"), ts("2150-01-02 07:00:00"), "Nursing", None, "Day two", 4),
        (6, 2, 6, ts("2150-01-01 00:00:00"), ts("2150-01-01 07:00:00"), "Radiology", None, "X", 5),
        (7, 2, 6, ts("2150-01-01 00:00:00"), ts("2150-01-01 07:00:00"), "Nursing", None, "Y", 6),
        (8, 3, 7, ts("2150-01-01 00:00:00"), ts("2150-01-01 07:00:00"), "Physician", None, "no space", 7),
        (9, 3, 7, ts("2150-01-01 00:00:00"), ts("2150-01-01 09:00:00"), "Nursing", 0, "error zero", 8),
    ]
    notes = spark.createDataFrame(rows, "row_id long, subject_id long, hadm_id long, chartdate timestamp_ntz, "
                                        "charttime timestamp_ntz, category string, iserror int, text string, _seq long")
    notes = notes.withColumn("storetime", F.lit(None).cast("timestamp_ntz")).withColumn(
        "description", F.lit("x")).withColumn("cgid", F.lit(None).cast("long"))
    got = {r.PatientID: r.Text for r in older.first_day_notes(notes).collect()}
    assert got == {1: "notes of type physician plan rest notes of type nursing slept late notes of type nursingother ok"}
