"""Drug exposure of ICU stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators.intervals import union_of_intervals
from clinspark.sources.tables import RawTables

MICROS_PER_HOUR = 3_600_000_000.0


def icu_drug_exposure(prescriptions: DataFrame, icustays: DataFrame) -> DataFrame:
    """Per (stay, drug): orders that ran during the stay, hours covered by them, and unbroken courses.

    An order counts for every stay of its admission with the part that lies inside the stay. Drug names
    match regardless of case. Orders and stays that lack a time are left out.
    """
    orders = prescriptions.select("subject_id", "hadm_id", F.lower("drug").alias("drug"), "starttime", "stoptime").dropna(subset=["starttime", "stoptime"])
    stays = icustays.select("subject_id", "hadm_id", "stay_id", "intime", "outtime").dropna(subset=["intime", "outtime"])
    parts = orders.join(stays, ["subject_id", "hadm_id"]).select(
        F.col("subject_id").alias("PatientID"), F.col("hadm_id").alias("AdmissionID"), F.col("stay_id").alias("StayID"), "drug",
        F.greatest("starttime", "intime").alias("first_start"), F.least("stoptime", "outtime").alias("last_stop"))
    found = union_of_intervals(parts.where("first_start < last_stop"), ["PatientID", "AdmissionID", "StayID", "drug"], "first_start", "last_stop")
    return found.select("PatientID", "AdmissionID", "StayID", "drug", F.col("intervals").alias("orders"), "first_start", "last_stop",
                        (F.col("covered") / MICROS_PER_HOUR).alias("exposure_hours"), F.col("periods").alias("courses"))


def icu_drug_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return icu_drug_exposure(t.prescriptions, t.icustays)
