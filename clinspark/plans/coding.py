"""Training table for models that assign diagnosis and procedure codes to discharge notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.text import clean_text
from clinspark.operators.stage import spread
from clinspark.sources.tables import RawTables

ADMISSION = ["subject_id", "hadm_id"]


def patient_split(patient: Column) -> Column:
    """'train', 'validation' or 'test' for 80, 10 and 10 % of the patients, by a hash of the id alone."""
    tenth = F.conv(F.substring(F.md5(patient.cast("string").cast("binary")), 1, 8), 16, 10).cast("long") % 10
    return F.when(tenth < 8, "train").when(tenth == 8, "validation").otherwise("test")


def diagnosis_coding_dataset(discharge: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """One row per admission with text and codes: all its cleaned notes, its distinct codes as version:code, and its split.

    Codes are brought to one row per admission first, and notes move once, to be put in order within their admission.
    """
    codes = [t.select(*ADMISSION, F.lit(kind).alias("kind"), F.concat(F.col("icd_version").cast("string"), F.lit(":"), "icd_code").alias("code"))
             for kind, t in (("d", diagnoses), ("p", procedures))]
    listed = lambda kind: F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("code"))))
    coded = codes[0].union(codes[1]).groupBy(*ADMISSION).agg(listed("d").alias("diagnoses"), listed("p").alias("procedures"))
    order = [x for c in ("charttime", "note_seq", "note_id") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    notes = spread(discharge).select(*ADMISSION, F.struct(*order, clean_text(F.col("text")).alias("text")).alias("note")).where("note.text <> ''")
    texts = notes.groupBy(*ADMISSION).agg(F.array_join(F.transform(F.array_sort(F.collect_list("note")), lambda n: n["text"]), " ").alias("Text"))
    return texts.join(coded, ADMISSION).select(F.col("subject_id").alias("PatientID"), F.col("hadm_id").alias("AdmissionID"), "Text", "diagnoses", "procedures",
                                               patient_split(F.col("subject_id")).alias("Split"))


def diagnosis_coding_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return diagnosis_coding_dataset(t.discharge, t.diagnoses_icd, t.procedures_icd)
