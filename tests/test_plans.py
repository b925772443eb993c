"""Plan shape and invariants of the main jobs."""

import pytest
from pyspark.sql import functions as F

from clinspark.plans import chart, merge, older, panel, stays

JOBS = {
    "icu_stay_labels": stays.icu_stay_labels_job,
    "wide_chart_events": chart.wide_chart_events_job,
    "daily_panel": panel.daily_panel_job,
    "ehr_note_merge": merge.ehr_note_merge_job,
    "iii_note_labels": older.iii_note_labels_job,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian_operators(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_wide_chart_is_one_hash_aggregate_exchange(spark, sf0001):
    plan = _plan(chart.wide_chart_events_job(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["daily_panel", "ehr_note_merge", "iii_note_labels", "icu_stay_labels"])
def test_same_result_for_any_partition_count(spark, sf001, name):
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(JOBS[name](spark, sf001).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    a, b = (sorted(map(tuple, r), key=repr) for r in results)
    assert a == b


def test_panel_and_merge_invariants(spark, sf001):
    p = panel.daily_panel_job(spark, sf001)
    assert p.groupBy("PatientID", "AdmissionID").count().where("count > 8").count() == 0
    assert p.groupBy("PatientID", "AdmissionID", "RecordTime").count().where("count > 1").count() == 0
    assert p.where(F.col("glascow_coma_scale_total").isNull()).count() == 0
    m = merge.ehr_note_merge_job(spark, sf001)
    per = m.groupBy("RecordID").agg(F.count_if(F.col("Text") != "").alias("texts"),
                                    F.count_if(F.col("Text").isNull()).alias("nulls"))
    assert per.where("texts > 1 or nulls > 0").count() == 0
    labels = stays.icu_stay_labels_job(spark, sf001)
    cols = ["Outcome", "Readmission", "InUnitOutcome", "InHospitalOutcome", "Sex"]
    assert labels.where(" or ".join(f"{c} is null" for c in cols)).count() == 0


@pytest.mark.parametrize("name", ["daily_panel", "icu_stay_labels", "iii_note_labels"])
def test_same_result_for_any_session_time_zone(spark, sf001, name):
    results = []
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            results.append(JOBS[name](spark, sf001).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    a, b = (sorted(map(tuple, r), key=repr) for r in results)
    assert a == b


def test_chart_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(chart.wide_chart_events_job(spark, sf0001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "chartevents" in line]
    assert scans
    for unused in ("caregiver_id", "valueuom", "warning", "storetime"):
        assert all(unused not in s for s in scans), unused


def _scans(df, table):
    return [line for line in _plan(df).split("\n") if "FileScan parquet" in line and table in line]


def test_note_reports_do_not_read_text(spark, sf0001):
    for job in (older.iii_note_filter_funnel_job, older.admission_note_coverage_job):
        scans = _scans(job(spark, sf0001), "noteevents")
        assert scans and all("text:string" not in s for s in scans)
    assert sum("text:string" in s for s in _scans(older.iii_first_day_notes_job(spark, sf0001), "noteevents")) == 1


def test_merge_moves_text_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = merge.ehr_note_merge_job(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
        prepared = _plan(merge.ehr_note_merge_job(spark, sf0001)).split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum("text:string" in line for line in plan.split("\n") if "FileScan" in line) == 1
    at = next(i for i, line in enumerate(prepared) if "FileScan" in line and "text:string" in line)
    depth = [len(line) - len(line.lstrip(" :+-")) for line in prepared]
    above, level = 0, depth[at]
    for i in range(at - 1, -1, -1):
        if depth[i] < level:
            level = depth[i]
            above += "Exchange" in prepared[i]
    assert above == 1
