"""Older-system jobs: bedside-note documents, admission demographics, labelled notes.

Bedside notes are first deduplicated on (subject, admission, chart date, chart
time), keeping the note stored first whatever its category; then notes flagged
as errors (any non-null flag), notes outside the physician and nursing
categories and notes without an admission are dropped, in that order. The
notes of one admission day form one document (see
``clinspark.operators.documents``); the first-day job keeps only the
admission's earliest day and picks that day before assembling, so no other
day's document is built. All of this is decided on the notes' keys and flags;
text is fetched by stored order for the notes that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.functions.labels import binary_sex, capped_age, died_within
from clinspark.functions.text import clean_text, record_id
from clinspark.operators.dedup import keep_first
from clinspark.operators.documents import section_documents
from clinspark.sources.tables import SEQ, RawTables

NOTE_KEY = ["subject_id", "hadm_id", "chartdate", "charttime"]
DAY = ["subject_id", "hadm_id", "chartdate"]


def dedup_notes(noteevents: DataFrame) -> DataFrame:
    """One note per (subject, admission, chart date, chart time), nulls equal: the first stored."""
    return noteevents.join(first_stored(noteevents).select(SEQ), SEQ, "left_semi").select(*noteevents.columns)


def first_stored(noteevents: DataFrame) -> DataFrame:
    """Keys, error flag, category and stored order of the notes that ``dedup_notes`` keeps."""
    return keep_first(noteevents.select(*NOTE_KEY, "iserror", "category", SEQ), NOTE_KEY, F.col(SEQ))


def _with_text(notes: DataFrame, noteevents: DataFrame) -> DataFrame:
    return notes.join(noteevents.select(SEQ, "text"), SEQ)


def qualifying_notes(deduped: DataFrame, categories=S.NOTE_CATEGORIES) -> DataFrame:
    """Deduplicated notes without an error flag, of the document categories, with an admission."""
    return (deduped.where(F.col("iserror").isNull())
            .where(F.col("category").isin(list(categories)))
            .where(F.col("hadm_id").isNotNull()))


def day_documents(notes: DataFrame, categories=S.NOTE_CATEGORIES) -> DataFrame:
    """One cleaned document per (subject, admission, chart date)."""
    docs = section_documents(notes, DAY, "category", "charttime", SEQ, "text", list(categories), out="_doc")
    return docs.select(
        F.col("subject_id").alias("PatientID"),
        F.col("hadm_id").alias("AdmissionID"),
        F.col("chartdate").alias("RecordDate"),
        clean_text(F.col("_doc")).alias("Text"),
    )


def first_day_notes(noteevents: DataFrame) -> DataFrame:
    """One cleaned document per admission from its earliest day of qualifying notes."""
    qual = qualifying_notes(first_stored(noteevents))
    first = qual.groupBy("subject_id", "hadm_id").agg(F.min("chartdate").alias("chartdate"))
    return day_documents(_with_text(qual.join(first, DAY, "left_semi"), noteevents))


def daily_note_documents(noteevents: DataFrame) -> DataFrame:
    """One cleaned document per admission day with qualifying notes."""
    return day_documents(_with_text(qualifying_notes(first_stored(noteevents)), noteevents))


def _notes(spark: SparkSession, root: str) -> DataFrame:
    return RawTables(spark, root).read("noteevents", ordered=True)


def iii_first_day_notes_job(spark: SparkSession, root: str) -> DataFrame:
    return first_day_notes(_notes(spark, root))


def iii_daily_note_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_note_documents(_notes(spark, root))


def iii_note_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_notes(_notes(spark, root)).drop(SEQ)


def note_filter_funnel(noteevents: DataFrame) -> DataFrame:
    """Rows left after each stage of the first-day note filters."""
    loaded = noteevents.agg(F.count(F.lit(1)).alias("loaded"))
    d = first_stored(noteevents)
    no_err = F.col("iserror").isNull()
    cat = no_err & F.col("category").isin(list(S.NOTE_CATEGORIES))
    adm = cat & F.col("hadm_id").isNotNull()
    later = d.agg(F.count(F.lit(1)).alias("deduplicated"), F.count_if(no_err).alias("no_error"),
                  F.count_if(cat).alias("category"), F.count_if(adm).alias("with_admission"))
    first = loaded.unpivot([], ["loaded"], "stage", "rows")
    rest = later.unpivot([], ["deduplicated", "no_error", "category", "with_admission"], "stage", "rows")
    return first.unionByName(rest).select("stage", F.col("rows").cast("long"))


def iii_note_filter_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return note_filter_funnel(_notes(spark, root))


def admission_demographics(admissions_iii: DataFrame, patients_iii: DataFrame,
                           age_cap: int = S.AGE_CAP) -> DataFrame:
    """Per admission: times, sex, capped age and in-hospital mortality.

    The first stored row is kept per (subject, admission) and per (row id,
    subject); a subject with several distinct patient rows gives several rows.
    """
    adm = keep_first(admissions_iii, ["subject_id", "hadm_id"], F.col(SEQ)).select(
        "subject_id", "hadm_id", "admittime", "dischtime", "deathtime")
    pat = keep_first(patients_iii, ["row_id", "subject_id"], F.col(SEQ)).select(
        "subject_id", "gender", "dob", "dod")
    j = adm.join(pat, "subject_id")
    return j.select(
        F.col("subject_id").alias("PatientID"),
        F.col("hadm_id").alias("AdmissionID"),
        F.col("admittime").alias("AdmissionTime"),
        F.col("dischtime").alias("DischargeTime"),
        F.col("deathtime").alias("DeathTime"),
        F.col("dod").alias("DOD"),
        binary_sex(F.col("gender")).alias("Gender"),
        F.col("dob").alias("DOB"),
        died_within(F.col("admittime"), F.col("dischtime"), F.col("dod"), F.col("deathtime")).alias("InHospitalOutcome"),
        capped_age(F.col("admittime"), F.col("dob"), age_cap).alias("Age"),
    )


def iii_admission_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return admission_demographics(t.read("admissions_iii", ordered=True), t.read("patients_iii", ordered=True))


def note_labels(demographics: DataFrame, first_notes: DataFrame) -> DataFrame:
    """Labelled note table: demographics joined with the first-day document of the admission."""
    j = demographics.join(first_notes, ["PatientID", "AdmissionID"])
    return j.select(record_id(F.col("PatientID"), F.col("AdmissionID")).alias("RecordID"),
                    *demographics.columns, "RecordDate", "Text")


def iii_note_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return note_labels(iii_admission_demographics_job(spark, root), iii_first_day_notes_job(spark, root))


def admission_note_coverage(admissions_iii: DataFrame, noteevents: DataFrame) -> DataFrame:
    """Per older-system admission: its notes left after each filter stage, and whether
    it gets a first-day document (so whether it reaches the labelled note table)."""
    adm = admissions_iii.select("subject_id", "hadm_id").distinct()
    keys = ["subject_id", "hadm_id"]
    loaded = noteevents.groupBy(*keys).agg(F.count(F.lit(1)).alias("notes_loaded"))
    d = first_stored(noteevents)
    no_err = F.col("iserror").isNull()
    qual = no_err & F.col("category").isin(list(S.NOTE_CATEGORIES))
    staged = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("notes_deduplicated"),
        F.count_if(no_err).alias("notes_no_error"),
        F.count_if(qual).alias("notes_qualifying"),
        F.min(F.when(qual, F.col("chartdate"))).alias("first_note_date"),
    )
    j = adm.join(loaded, keys, "left").join(staged, keys, "left")
    counts = ["notes_loaded", "notes_deduplicated", "notes_no_error", "notes_qualifying"]
    return j.select(
        F.col("subject_id").alias("PatientID"), F.col("hadm_id").alias("AdmissionID"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "first_note_date",
        (F.coalesce(F.col("notes_qualifying"), F.lit(0)) > 0).cast("int").alias("has_document"),
    )


def admission_note_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return admission_note_coverage(t.admissions_iii, t.read("noteevents", ordered=True))
