"""Discharge note jobs: cleaned note text and the reports on it.

Every discharge note is kept (no filter, no deduplication); its text is
normalised for language models by ``clinspark.functions.text.clean_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.text import clean_text, word_count
from clinspark.operators.stage import spread
from clinspark.sources.tables import SEQ, RawTables

NOTE_COLUMNS = ["PatientID", "RecordTime", "AdmissionID", "Text"]


def discharge_notes_clean(discharge: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per discharge note with ids renamed and the text cleaned.

    ``keep`` names extra source columns to carry along (for example the stored
    order ``_seq`` or ``note_id``).
    """
    return spread(discharge).select(
        F.col("subject_id").alias("PatientID"),
        F.col("charttime").alias("RecordTime"),
        F.col("hadm_id").alias("AdmissionID"),
        clean_text(F.col("text")).alias("Text"),
        *[F.col(c) for c in keep],
    )


def discharge_notes_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return discharge_notes_clean(RawTables(spark, root).discharge)


def ordered_notes(spark: SparkSession, root: str) -> DataFrame:
    return raw_notes(RawTables(spark, root))


def raw_notes(tables: RawTables) -> DataFrame:
    """Notes with their raw text and their stored order ``_seq``."""
    notes = tables.read("discharge", ordered=True)
    return notes.select(F.col("subject_id").alias("PatientID"), F.col("charttime").alias("RecordTime"),
                        F.col("hadm_id").alias("AdmissionID"), F.col("text").alias("Text"), SEQ)


def notes_per_admission(notes: DataFrame) -> DataFrame:
    """Per admission: notes, time span of the notes, cleaned characters and empty notes."""
    return notes.groupBy("PatientID", "AdmissionID").agg(
        F.count(F.lit(1)).alias("notes"),
        F.min("RecordTime").alias("first_time"),
        F.max("RecordTime").alias("last_time"),
        F.sum(F.length("Text")).cast("long").alias("text_chars"),
        F.count_if(F.col("Text") == "").alias("empty_notes"),
    )


def notes_per_admission_job(spark: SparkSession, root: str) -> DataFrame:
    return notes_per_admission(discharge_notes_clean_job(spark, root))


def note_length_quantiles(notes: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Distribution of cleaned note length in characters and in words.

    Counts and maxima are exact; percentiles come from Spark's approximate
    percentile sketch with rank error ``1 / accuracy``.
    """
    sized = notes.select(F.length("Text").cast("double").alias("chars"),
                         word_count(F.col("Text")).cast("double").alias("words"))
    aggs = []
    for m in ("chars", "words"):
        aggs.append(F.struct(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(m, list(quantiles), accuracy).alias("q"),
            F.max(m).alias("max_value"),
        ).alias(m))
    long = sized.agg(*aggs).unpivot([], ["chars", "words"], "measure", "s")
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return long.select("measure", F.col("s.n").alias("n"),
                       *[F.col("s.q")[i].alias(n) for i, n in enumerate(names)],
                       F.col("s.max_value").alias("max_value"))


def note_length_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return note_length_quantiles(discharge_notes_clean_job(spark, root))
