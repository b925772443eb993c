"""File-level builds: outputs, reuse, rebuild of incomplete outputs, modes, missing inputs."""

import os

import pytest

from clinspark import spec as S
from clinspark.plans import build, merge, older, panel
from clinspark.sources import fs


def _report(df):
    return {r.table: r.asDict() for r in df.collect()}


def test_build_iv_reuse_and_rebuild(spark, sf0001):
    out = fs.shared_scratch(spark, "t-build")
    first = _report(build.build_iv(spark, sf0001, out))
    assert set(first) == {"stays", "events", "panel", "notes", "merged", "diagnoses", "procedures", "prescriptions"}
    assert all(r["reused"] == 0 for r in first.values())
    assert first["panel"]["rows"] == panel.daily_panel_job(spark, sf0001).count()
    assert first["merged"]["rows"] == merge.ehr_note_merge_job(spark, sf0001).count()
    assert first["diagnoses"]["rows"] == merge.cohort_diagnoses_job(spark, sf0001).count()

    second = _report(build.build_iv(spark, sf0001, out, parts=["icd", "note", "ehr"]))
    assert all(r["reused"] == 1 for r in second.values())

    # A stopped run leaves a run folder without its completion marker; it is ignored and built again.
    panel_path = build.iv_paths(out)["panel"]
    run = fs.latest_complete_run(spark, panel_path)
    local = run.replace("file:", "")
    os.remove(os.path.join(local, "_SUCCESS"))
    third = _report(build.build_iv(spark, sf0001, out))
    assert third["panel"]["reused"] == 0 and third["stays"]["reused"] == 1
    assert third["panel"]["rows"] == first["panel"]["rows"]
    assert fs.latest_complete_run(spark, panel_path) != run
    assert len(fs.list_dirs(spark, panel_path)) == 2

    forced = _report(build.build_iv(spark, sf0001, out, parts=["ehr"], merge=False, overwrite=True))
    assert set(forced) == {"stays", "events", "panel"} and all(r["reused"] == 0 for r in forced.values())


def test_build_iv_missing_inputs(spark, sf0001):
    out = fs.shared_scratch(spark, "t-build-missing")
    with pytest.warns(RuntimeWarning):
        rep = _report(build.build_iv(spark, sf0001, out, parts=["ehr"], merge=True))
    assert "merged" not in rep
    with pytest.raises(build.MissingInput):
        build.build_iv(spark, sf0001, out, parts=["icd"], merge=False)


def test_build_iv_one_hot(spark, sf0001):
    out = fs.shared_scratch(spark, "t-build-onehot")
    rep = _report(build.build_iv(spark, sf0001, out, one_hot=True))
    paths = build.iv_paths(out, one_hot=True)
    p = build.read_current(spark, paths["panel"])
    m = build.read_current(spark, paths["merged"])
    n_ind = sum(len(S.VOCABULARY[f]) for f in S.CATEGORICAL)
    assert n_ind == 47
    assert len(p.columns) == 8 + 12 + 47
    assert len(m.columns) == 9 + 12 + 47 + 2
    assert p.columns[8:20] == [S.column_name(f) for f in S.DEFAULT_SPEC.numeric]
    assert m.columns[9:68] == p.columns[8:]
    assert rep["panel"]["rows"] == panel.daily_panel_job(spark, sf0001).count()
    # Exactly one indicator per categorical feature can be set on a row.
    for f in S.CATEGORICAL:
        cols = [S.indicator_name(f, v) for v in S.VOCABULARY[f]]
        total = sum((p[f"`{c}`"] for c in cols[1:]), p[f"`{cols[0]}`"])
        assert p.where(total > 1).count() == 0


def test_build_iii(spark, sf0001):
    out = fs.shared_scratch(spark, "t-build-iii")
    rep = _report(build.build_iii(spark, sf0001, out))
    assert rep["note_labels"]["rows"] == older.iii_note_labels_job(spark, sf0001).count()
    again = _report(build.build_iii(spark, sf0001, out))
    assert again["note_labels"]["rows"] == rep["note_labels"]["rows"]
    assert all(r["reused"] == 0 for r in again.values())


def test_check_report_and_quarantine_are_written(spark, sf0001):
    from clinspark.plans import checks, stays
    out = fs.shared_scratch(spark, "t-checks")
    rep = checks.write_raw_table_checks(spark, sf0001, out + "/checks")
    assert rep.count() == checks.raw_table_checks_job(spark, sf0001).count() == 16
    q = stays.write_stay_quarantine(spark, sf0001, out + "/quarantine")
    assert q.count() == stays.stay_validation_job(spark, sf0001).count()
    assert fs.latest_complete_run(spark, out + "/checks") and fs.latest_complete_run(spark, out + "/quarantine")


def test_build_from_csv_exports_matches_parquet(spark, sf001):
    from clinspark.sources.tables import SCHEMAS, RawTables
    csv_root = fs.shared_scratch(spark, "t-csv-root")
    t = RawTables(spark, sf001)
    for name in SCHEMAS:
        df = t.read(name, ordered=True)
        # Several files per table, written in stored order, so splits and file order both matter.
        parts = 3 if name == "chartevents" else 1
        (df.repartitionByRange(parts, "_seq").sortWithinPartitions("_seq").drop("_seq").write
           .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
           .csv(f"{csv_root}/{name}.csv"))
    csv_tables = RawTables(spark, csv_root, fmt="csv")
    a, b = fs.shared_scratch(spark, "t-from-csv"), fs.shared_scratch(spark, "t-from-parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "262144")
    try:
        build.build_iv(spark, csv_root, a, tables=csv_tables)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    build.build_iv(spark, sf001, b)
    for key in ("stays", "events", "panel", "merged", "prescriptions"):
        x = build.read_current(spark, build.iv_paths(a)[key])
        y = build.read_current(spark, build.iv_paths(b)[key]).select(*x.columns)
        assert x.count() == y.count() and x.exceptAll(y).count() == 0, key
    build.build_iii(spark, csv_root, a + "-iii", tables=csv_tables)
    build.build_iii(spark, sf001, b + "-iii")
    x = build.read_current(spark, a + "-iii/note_labels")
    y = build.read_current(spark, b + "-iii/note_labels").select(*x.columns)
    assert x.count() == y.count() and x.exceptAll(y).count() == 0


def test_build_iv_with_chosen_features(spark, sf0001):
    out = fs.shared_scratch(spark, "t-build-chosen")
    run = lambda **more: _report(build.build_iv(spark, sf0001, out, parts=["ehr", "note"], one_hot=True, **more))
    run(features=["ph", "glascow_coma_scale_total->15"])
    merged = build.read_current(spark, build.iv_paths(out, one_hot=True)["merged"])
    assert merged.columns[9:-2] == ["ph", "glascow_coma_scale_total->15"]
    # Other columns change the merged table only.
    assert {t for t, r in run(features=["heart_rate"]).items() if not r["reused"]} == {"merged"}
    with pytest.raises(ValueError, match="no feature.*hart_rate"):
        run(features=["hart_rate"])
