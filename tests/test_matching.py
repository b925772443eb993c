"""Matched controls against a search for the largest pairing."""

import random

from clinspark.plans.matching import matched_controls, matched_controls_job
from clinspark.plans.stays import icu_stay_labels_job


def _most_pairs(cases, controls) -> int:
    """Size of the largest pairing, by augmenting paths."""
    fits = [[j for j, c in enumerate(controls) if None not in (x[3], c[3]) and x[2] == c[2] and x[4] == c[4] and abs(x[3] - c[3]) <= 5] for x in cases]
    taken: dict[int, int] = {}

    def place(i, seen):
        for j in fits[i]:
            if j not in seen:
                seen.add(j)
                if j not in taken or place(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(cases)))


def _check(got, rows):
    cases, controls = [r for r in rows if r[5]], {r[1]: r for r in rows if not r[5]}
    assert sorted(r.StayID for r in got) == sorted(r[1] for r in cases)
    pairs = [r for r in got if r.ControlStayID is not None]
    assert len({r.ControlStayID for r in pairs}) == len(pairs) == _most_pairs(cases, list(controls.values()))
    for r in pairs:
        c = controls[r.ControlStayID]
        assert (r.ControlPatientID, r.first_careunit, r.ControlAge, r.Sex) == (c[0], c[2], c[3], c[4]) and abs(r.Age - r.ControlAge) <= 5
    assert all(r.ControlPatientID is None and r.ControlAge is None for r in got if r.ControlStayID is None)


def test_as_many_pairs_as_possible(spark):
    rnd = random.Random(5)
    rows = [(i, 1000 + i, rnd.choice("ab"), rnd.choice([None, *range(20, 60)]), rnd.randint(0, 1), rnd.random() < 0.5) for i in range(300)]
    stays = spark.createDataFrame(rows, "PatientID long, StayID long, first_careunit string, Age int, Sex int, case boolean")
    _check(matched_controls(stays).collect(), rows)
    assert matched_controls(stays.limit(0)).count() == 0


def test_stored_stays(spark, odd):
    labels = icu_stay_labels_job(spark, odd).toPandas().astype(object)
    labels = labels.where(labels.notna(), None)
    units = {r.stay_id: r.first_careunit for r in spark.read.parquet(f"{odd}/icustays.parquet").collect()}
    first = labels.sort_values(["ICUAdmissionTime", "StayID"]).drop_duplicates("PatientID")
    _check(matched_controls_job(spark, odd).collect(), [(r.PatientID, r.StayID, units[r.StayID], r.Age, r.Sex, r.Outcome == 1) for r in first.itertuples()])
