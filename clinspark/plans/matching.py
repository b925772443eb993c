"""Matched controls for case-control studies of ICU patients."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.labels import binary_sex, died_within
from clinspark.operators.sequence import with_previous
from clinspark.plans.stays import joined_stays
from clinspark.sources.tables import RawTables

GROUP = ["first_careunit", "Sex"]
_PLAN = "first_careunit string, Sex int, Age int, first long, last long, ControlAge int, shift long"


def first_stays(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Each patient's first labelled ICU stay: StayID, PatientID, first_careunit, Age, Sex and whether the patient died."""
    died = lambda since, until: died_within(F.col(since), F.col(until), F.col("dod"), F.col("deathtime"))
    case: Column = F.greatest(died("intime", "outtime"), died("admittime", "dischtime")) == 1
    units = icustays.select("stay_id", "first_careunit").dropDuplicates(["stay_id"])
    stays = joined_stays(icustays, admissions, patients).join(units, "stay_id")
    first = F.min(F.struct(F.col("intime").isNull().alias("late"), "intime", F.col("stay_id").alias("StayID"), "first_careunit",
                           F.col("anchor_age").cast("int").alias("Age"), binary_sex(F.col("gender")).alias("Sex"), case.alias("case")))
    return stays.groupBy(F.col("subject_id").alias("PatientID")).agg(first.alias("s")).select("PatientID", "s.StayID", "s.first_careunit", "s.Age", "s.Sex", "s.case")


def _planner(years: int):
    def plan(counts: pd.DataFrame) -> pd.DataFrame:
        """Pairs of ages with their places: the youngest case left takes the youngest control that fits, which gives the most pairs."""
        unit, sex = counts["first_careunit"].iloc[0], counts["Sex"].iloc[0]
        sides = [counts[counts["case"] == side].sort_values("Age")[["Age", "n"]].to_numpy().tolist() for side in (True, False)]
        rows, i, j, used = [], 0, 0, [0, 0]
        while i < len(sides[0]) and j < len(sides[1]):
            (age, n), (other, m) = sides[0][i], sides[1][j]
            pairs = min(n - used[0], m - used[1]) if abs(age - other) <= years else 0
            if pairs:
                rows.append((unit, sex, age, used[0] + 1, used[0] + pairs, other, used[1] - used[0]))
                used = [used[0] + pairs, used[1] + pairs]
            if used[0] == n or other > age + years:
                i, used[0] = i + 1, 0
            if used[1] == m or other < age - years:
                j, used[1] = j + 1, 0
        return pd.DataFrame(rows, columns=["first_careunit", "Sex", "Age", "first", "last", "ControlAge", "shift"])

    return plan


def matched_controls(stays: DataFrame, years: int = 5) -> DataFrame:
    """Each case with a control of equal care unit and sex and at most ``years`` apart in age; null where none is left.

    ``stays`` has one row per patient, as from ``first_stays``. As many cases as possible get a control of their own. The pairing is planned
    over numbers of patients per age; patients then take their places by their rank within unit, sex and age, so
    no task holds a whole unit.
    """
    ranked = with_previous(stays, [*GROUP, "Age", "case"], ["StayID"], [], index="place")
    counts = stays.where("Age is not null").groupBy(*GROUP, "Age", "case").agg(F.count("*").alias("n"))
    plan = counts.groupBy(*GROUP).applyInPandas(_planner(years), _PLAN)
    cases = ranked.where("case").select("StayID", "PatientID", *GROUP, "Age", "place")
    # Parts of the plan for one age don't overlap, so a case has at most one.
    planned = cases.join(plan.withColumnsRenamed({c: f"of_{c}" for c in (*GROUP, "Age")}), (
        (F.col("first_careunit") == F.col("of_first_careunit")) & (F.col("Sex") == F.col("of_Sex")) & (F.col("Age") == F.col("of_Age"))
        & F.col("place").between(F.col("first"), F.col("last"))), "left").withColumn("control_place", F.col("place") + F.col("shift"))
    controls = ranked.where("not case and Age is not null").select(*GROUP, F.col("Age").alias("ControlAge"), F.col("place").alias("control_place"),
                                                                   F.col("StayID").alias("ControlStayID"), F.col("PatientID").alias("ControlPatientID"))
    return planned.join(controls, [*GROUP, "ControlAge", "control_place"], "left").select(
        "StayID", "PatientID", "first_careunit", "Age", "Sex", "ControlStayID", "ControlPatientID", "ControlAge")


def matched_controls_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return matched_controls(first_stays(t.icustays, t.admissions, t.patients))
