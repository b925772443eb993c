"""The panel-and-note merge, the cohort code tables and the cohort reports.

The merge joins every daily panel row of an admission with every discharge
note of that admission. Within a record (patient and admission) rows are
ordered by panel date, note time (nulls last) and note stored order; only the
first row carries the note text, the others hold ''. That row is known before
the notes are joined, so the text moves once and only kept texts are cleaned.

The cohort is the set of admissions that appear in the merge, that is, in both
the panel and the notes. The code tables (diagnoses, procedures,
prescriptions) are cut to it with a semi join, so each code row is kept once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.functions.text import clean_text, record_id
from clinspark.operators.cohort import restrict_to_cohort
from clinspark.operators.stage import materialize
from clinspark.plans import notes as N
from clinspark.plans import panel as P
from clinspark.plans.chart import wide_chart_events, wide_chart_events_labels
from clinspark.plans.stays import icu_stay_labels
from clinspark.sources.tables import SEQ, RawTables

KEYS = ["PatientID", "AdmissionID"]


def _note_key():
    return F.struct(F.col("NoteRecordTime").isNull().alias("late"), F.col("NoteRecordTime").alias("t"),
                    F.col(SEQ).alias("seq"))


def ehr_note_merge(panel: DataFrame, notes: DataFrame, feature_columns: list[str] | None = None,
                   clean: bool = False) -> DataFrame:
    """Join the daily panel with each admission's notes, text on the record's first row.

    ``notes`` must carry the stored order ``_seq``; with ``clean`` their text is
    raw and is cleaned here. ``feature_columns`` are the panel's feature columns
    in output order (default: every non-key panel column after the labels and
    demographics).
    """
    base = KEYS + ["RecordTime"] + P.PANEL_LABELS
    feats = feature_columns or [c for c in panel.columns if c not in base]
    light = notes.select(*KEYS, F.col("RecordTime").alias("NoteRecordTime"), SEQ)
    first_date = panel.groupBy(*KEYS).agg(F.min("RecordTime").alias("_first_date"))
    first_note = light.groupBy(*KEYS).agg(F.min(_note_key()).alias("k")).select(*KEYS, F.col("k.seq").alias("_first_note"))
    days = panel.join(first_date, KEYS).join(first_note, KEYS)
    merged = days.join(notes.select(*KEYS, F.col("RecordTime").alias("NoteRecordTime"), SEQ, "Text"), KEYS)
    first = (F.col("RecordTime") == F.col("_first_date")) & (F.col(SEQ) == F.col("_first_note"))
    text = clean_text(F.col("Text")) if clean else F.coalesce(F.col("Text"), F.lit(""))
    return merged.select(
        record_id(F.col("PatientID"), F.col("AdmissionID")).alias("RecordID"),
        "PatientID", "RecordTime", "AdmissionID", *P.PANEL_LABELS,
        *[F.col(f"`{c}`") for c in feats],
        "NoteRecordTime",
        F.when(first, text).otherwise("").alias("Text"),
    )


def chosen_features(panel: DataFrame, features: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """The panel and its feature columns in output order, all or those chosen.

    An indicator such as ``capillary_refill_rate->1.0`` can also be chosen as a plain column name,
    ``capillary_refill_rate_1_0``, and bears it then.
    """
    have = [c for c in panel.columns if c not in KEYS + ["RecordTime"] + P.PANEL_LABELS]
    if features is None:
        return panel, have
    plain = {S.column_name(c): c for c in have} | {c: c for c in have}
    unknown = [f for f in features if f not in plain]
    if unknown:
        raise ValueError(f"the panel has no feature {unknown}; choose from {sorted(plain)}")
    base = [c for c in panel.columns if c not in have]
    return panel.select(*base, *[F.col(f"`{plain[f]}`").alias(f) for f in features]), list(features)


def custom_merge(tables: RawTables, features: Sequence[str], spec: S.FeatureSpec = S.DEFAULT_SPEC, one_hot: bool = True) -> DataFrame:
    """The panel-and-note merge with the user's own item dictionary, feature set and choice of columns.

    A further measurement needs its items in the dictionary of ``tables`` and its name in ``spec.features``.
    """
    labels = materialize(icu_stay_labels(tables.icustays, tables.admissions, tables.patients))
    wide = (wide_chart_events_labels if one_hot else wide_chart_events)(tables.read("chartevents", ordered=True), tables.item_dictionary, spec)
    panel = P.daily_panel(labels, wide, spec, label_mode=one_hot)
    panel, feats = chosen_features(P.one_hot_panel(panel, spec) if one_hot else panel, features)
    return ehr_note_merge(materialize(panel), N.raw_notes(tables), feats, clean=True)


def _panel_and_notes(spark: SparkSession, root: str):
    t = RawTables(spark, root)
    labels = materialize(icu_stay_labels(t.icustays, t.admissions, t.patients))
    wide = wide_chart_events(t.read("chartevents", ordered=True), t.item_dictionary)
    return P.daily_panel(labels, wide), N.ordered_notes(spark, root)


def ehr_note_merge_job(spark: SparkSession, root: str) -> DataFrame:
    panel, notes = _panel_and_notes(spark, root)
    return ehr_note_merge(materialize(panel), notes, S.DEFAULT_SPEC.columns(), clean=True)


def ehr_note_merge_one_hot_job(spark: SparkSession, root: str) -> DataFrame:
    """The merge in one-hot mode: the one-hot panel joined with the notes."""
    t = RawTables(spark, root)
    labels = materialize(icu_stay_labels(t.icustays, t.admissions, t.patients))
    wide = wide_chart_events_labels(t.read("chartevents", ordered=True), t.item_dictionary)
    one_hot = materialize(P.one_hot_panel(P.daily_panel(labels, wide, label_mode=True)))
    feats = [c for c in one_hot.columns if c not in KEYS + ["RecordTime"] + P.PANEL_LABELS]
    return ehr_note_merge(one_hot, N.ordered_notes(spark, root), feats, clean=True)


def cohort_keys(panel: DataFrame, notes: DataFrame) -> DataFrame:
    """The (PatientID, AdmissionID) pairs of the merge: in the panel and with a note."""
    note_keys = notes.select(*KEYS).distinct()
    return panel.select(*KEYS).distinct().join(note_keys, KEYS, "left_semi")


def _cohort(spark: SparkSession, root: str) -> DataFrame:
    panel, notes = _panel_and_notes(spark, root)
    return cohort_keys(panel, notes)


def cohort_diagnoses_job(spark: SparkSession, root: str) -> DataFrame:
    return restrict_to_cohort(RawTables(spark, root).diagnoses_icd, _cohort(spark, root))


def cohort_procedures_job(spark: SparkSession, root: str) -> DataFrame:
    return restrict_to_cohort(RawTables(spark, root).procedures_icd, _cohort(spark, root))


def cohort_prescriptions_job(spark: SparkSession, root: str) -> DataFrame:
    return restrict_to_cohort(RawTables(spark, root).prescriptions, _cohort(spark, root))


def cohort_diagnosis_counts(diagnoses: DataFrame) -> DataFrame:
    """Frequency of each (icd_version, icd_code) in the cohort's diagnoses."""
    return diagnoses.groupBy("icd_version", "icd_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("PatientID", "AdmissionID").alias("admissions"),
        F.count_distinct("PatientID").alias("patients"),
        F.count_if(F.col("seq_num") == 1).alias("primary_rows"),
    )


def cohort_diagnosis_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_diagnosis_counts(cohort_diagnoses_job(spark, root))


def cohort_procedure_counts(procedures: DataFrame) -> DataFrame:
    """Frequency of each (icd_version, icd_code) in the cohort's procedures, with their date span."""
    return procedures.groupBy("icd_version", "icd_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("PatientID", "AdmissionID").alias("admissions"),
        F.count_distinct("PatientID").alias("patients"),
        F.min("chartdate").alias("first_chartdate"),
        F.max("chartdate").alias("last_chartdate"),
    )


def cohort_procedure_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_procedure_counts(cohort_procedures_job(spark, root))


def cohort_drug_gsn_counts(prescriptions: DataFrame) -> DataFrame:
    """Frequency of each stored gsn value in the cohort's prescriptions."""
    return prescriptions.groupBy("gsn").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("PatientID", "AdmissionID").alias("admissions"),
        F.count_distinct("drug").alias("drugs"),
    )


def cohort_drug_gsn_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_drug_gsn_counts(cohort_prescriptions_job(spark, root))


def merged_row_counts(panel: DataFrame, notes: DataFrame) -> DataFrame:
    """Distinct admissions and patients, and rows, of the merge without building it.

    The merge has panel rows x notes rows per admission, so per-admission
    counts of both sides give its size.
    """
    pc = panel.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("pr"))
    nc = notes.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("nr"))
    return pc.join(nc, KEYS).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("PatientID").alias("patients"),
        F.sum(F.col("pr") * F.col("nr")).cast("long").alias("rows"),
    )


def _stage(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count_distinct("AdmissionID").alias("admissions"),
                  F.count_distinct("PatientID").alias("patients"),
                  F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "*")


def cohort_funnel(admissions: DataFrame, stay_labels: DataFrame, wide: DataFrame, panel: DataFrame,
                  notes: DataFrame) -> DataFrame:
    """Admissions and patients left at each stage from raw admissions to the merge."""
    adm = admissions.select(F.col("hadm_id").alias("AdmissionID"), F.col("subject_id").alias("PatientID"))
    merged = merged_row_counts(panel, notes).select(F.lit("merged").alias("stage"), "admissions", "patients", "rows")
    parts = [_stage(adm, "admissions"), _stage(stay_labels, "icu_stays"), _stage(wide, "charted"),
             _stage(panel, "panel"), _stage(notes, "noted"), merged]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("admissions").cast("long"), F.col("patients").cast("long"),
                      F.col("rows").cast("long"))


def cohort_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    labels = materialize(icu_stay_labels(t.icustays, t.admissions, t.patients))
    wide = materialize(wide_chart_events(t.read("chartevents", ordered=True), t.item_dictionary))
    panel = materialize(P.daily_panel(labels, wide))
    notes = N.discharge_notes_clean(t.discharge)
    return cohort_funnel(t.admissions, labels, wide, panel, notes)


def panel_admissions_without_note(panel: DataFrame, discharge: DataFrame) -> DataFrame:
    """Panel admissions with no discharge note, which the merge drops."""
    per = panel.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("panel_rows"),
                                   F.max_by("Outcome", "RecordTime").alias("Outcome"))
    noted = discharge.select(F.col("subject_id").alias("PatientID"), F.col("hadm_id").alias("AdmissionID"))
    return per.join(noted, KEYS, "left_anti")


def panel_admissions_without_note_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return panel_admissions_without_note(P.daily_panel_job(spark, root), t.discharge)
