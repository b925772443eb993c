import datetime as dt

from pyspark.sql import functions as F

from clinspark.sources.tables import RawTables
from clinspark.plans import stays

def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_readmission_edges(spark):
    # Made-up stays: gaps of -1 h, 0 s, 1 s, 30 d and 30 d + 1 s to the next stay.
    base = _ts("2150-01-01 00:00:00")
    gaps = [dt.timedelta(hours=-1), dt.timedelta(0), dt.timedelta(seconds=1),
            dt.timedelta(days=30), dt.timedelta(days=30, seconds=1)]
    rows_s, rows_a, rows_p = [], [], []
    for i, g in enumerate(gaps):
        subj = 100 + i
        out = base + dt.timedelta(days=2)
        rows_s += [(subj, 1000 + i, 2 * i, base, out, 2.0), (subj, 1000 + i, 2 * i + 1, out + g, out + g + dt.timedelta(days=1), 1.0)]
        rows_a.append((subj, 1000 + i, base - dt.timedelta(days=1), base + dt.timedelta(days=90), None))
        rows_p.append((subj, "M", 60, None))
    icu = spark.createDataFrame(rows_s, "subject_id long, hadm_id long, stay_id long, intime timestamp_ntz, outtime timestamp_ntz, los double")
    adm = spark.createDataFrame(rows_a, "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, deathtime timestamp_ntz")
    pat = spark.createDataFrame(rows_p, "subject_id long, gender string, anchor_age int, dod timestamp_ntz")
    got = {r.StayID: r.Readmission for r in stays.icu_stay_labels(icu, adm, pat).collect()}
    first = [got[2 * i] for i in range(len(gaps))]
    assert first == [0, 0, 1, 1, 0]


def test_death_after_last_stay_only(spark):
    # Made-up patient: death 10 days after the stay with no next stay counts;
    # with an overlapping next stay it does not.
    t0 = _ts("2150-01-01 00:00:00")
    out = t0 + dt.timedelta(days=1)
    dod = out + dt.timedelta(days=10)
    icu = spark.createDataFrame([(1, 10, 1, t0, out, 1.0), (2, 20, 2, t0, out, 1.0), (2, 20, 3, out - dt.timedelta(hours=2), out + dt.timedelta(days=1), 1.0)],
                                "subject_id long, hadm_id long, stay_id long, intime timestamp_ntz, outtime timestamp_ntz, los double")
    adm = spark.createDataFrame([(1, 10, t0, t0 + dt.timedelta(days=3), None), (2, 20, t0, t0 + dt.timedelta(days=3), None)],
                                "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, deathtime timestamp_ntz")
    pat = spark.createDataFrame([(1, "F", 70, dod), (2, None, None, dod)],
                                "subject_id long, gender string, anchor_age int, dod timestamp_ntz")
    got = {r.StayID: (r.Readmission, r.Sex, r.Age) for r in stays.icu_stay_labels(icu, adm, pat).collect()}
    assert got[1] == (1, 0, 70)
    assert got[2][0] == 0
    assert got[3] == (1, 0, None)


def test_labels_never_null(spark, sf001):
    df = stays.icu_stay_labels_job(spark, sf001)
    nulls = df.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in
                        ["InUnitOutcome", "InHospitalOutcome", "Readmission", "Outcome", "Sex"]]).first()
    assert all(v == 0 for v in nulls)


def test_horizon_sweep_of_an_empty_table_has_a_row_per_horizon(spark, sf0001):
    t = RawTables(spark, sf0001)
    got = stays.readmission_horizon_sweep(t.icustays.limit(0), t.admissions, t.patients).collect()
    assert len(got) == 5
    assert all((r.stays, r.readmitted, r.rate) == (0, 0, None) for r in got)
