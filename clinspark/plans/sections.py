"""Sections of discharge notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.text import WHITESPACE, clean_text
from clinspark.operators.stage import spread
from clinspark.sources.tables import RawTables

# White space inside a line, and a line of letters and white space that ends in a colon.
_SPACE = r"\t\x0b\x0c\x1c-\x1f\x85\p{Z}"
HEADING_LINE = rf"[{_SPACE}]*+\p{{L}}[\p{{L}}{_SPACE}]*+:[{_SPACE}]*+(?![^\r\n])"


def note_sections(discharge: DataFrame) -> DataFrame:
    """One row per headed section of each note, with the heading in lower case and the cleaned text below it.

    Section 0 is what stands before the first heading. Notes are cut where they are read, so no text is shuffled. Notes
    without text have no sections.
    """
    # A line end in front makes section 0 exist also where a note begins with a heading.
    pieces = F.split(F.concat(F.lit("\n"), "text"), rf"(?<![^\r\n])(?={HEADING_LINE})")
    parts = spread(discharge.where(F.col("text").isNotNull())).select(
        "note_id", F.col("subject_id").alias("PatientID"), F.col("hadm_id").alias("AdmissionID"), F.posexplode(pieces).alias("SectionIndex", "piece"))
    headed = F.col("SectionIndex") > 0
    heading = F.lower(F.trim(F.regexp_replace(F.substring_index("piece", ":", 1), f"[{WHITESPACE}]+", " ")))
    below = F.when(headed, F.regexp_replace("piece", r"\A[^:]*+:", "")).otherwise(F.col("piece"))
    return parts.select("note_id", "PatientID", "AdmissionID", "SectionIndex", F.when(headed, heading).otherwise("").alias("Section"), clean_text(below).alias("Text"))


def note_sections_job(spark: SparkSession, root: str) -> DataFrame:
    return note_sections(RawTables(spark, root).discharge)
