"""One ordered event table per patient, from all tables of the ICU system that hold dated events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.labels import days_between
from clinspark.operators.sequence import with_previous
from clinspark.sources.tables import RawTables

# Event types in the order in which events of one time follow each other: table, time and detail of each.
EVENTS = {
    "admission": ("admissions", "admittime", "admission_type"),
    "icu_in": ("icustays", "intime", "first_careunit"),
    "procedure": ("procedures_icd", "chartdate", "icd_code"),
    "prescription": ("prescriptions", "starttime", "drug"),
    "icu_out": ("icustays", "outtime", "last_careunit"),
    "discharge": ("admissions", "dischtime", "discharge_location"),
    "note": ("discharge", "charttime", "note_id"),
    "death": ("patients", "dod", None),
}


def _event(rank: int, kind: str, time: str, detail: str | None) -> Column:
    return F.struct(F.col(time).alias("EventTime"), F.lit(rank).alias("rank"), F.lit(kind).alias("EventType"),
                    (F.col(detail) if detail else F.lit(None)).cast("string").alias("Detail"))


def patient_events(tables: RawTables) -> DataFrame:
    """All dated events, unordered. Each table is read once, also if a row holds two events."""
    by_table = {}
    for rank, (kind, (table, time, detail)) in enumerate(EVENTS.items()):
        by_table.setdefault(table, []).append(_event(rank, kind, time, detail))
    parts = []
    for name, events in by_table.items():
        admission = F.lit(None).cast("long") if name == "patients" else F.col("hadm_id")
        parts.append(tables.read(name).select(F.col("subject_id").alias("PatientID"), admission.alias("AdmissionID"), F.inline(F.array(*events))))
    return reduce(DataFrame.unionByName, parts).where(F.col("EventTime").isNotNull())


def patient_timeline(events: DataFrame) -> DataFrame:
    """Number each patient's events by time and add the hours since the one before.

    Events of one time follow in the order of ``EVENTS``, then by admission and detail, null last. A patient
    with a large share of all events is spread over many tasks.
    """
    order = ["EventTime", "rank", "AdmissionID", "Detail"]
    rows = with_previous(events, ["PatientID"], order, ["EventTime"], index="EventIndex")
    return rows.select("PatientID", "EventIndex", "EventTime", "EventType", "AdmissionID", "Detail",
                       (days_between(F.col("prev_EventTime"), F.col("EventTime")) * 24).alias("HoursSincePrevious"))


def patient_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_timeline(patient_events(RawTables(spark, root)))
