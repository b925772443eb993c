"""Survival after the first ICU admission, per care unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.sources.tables import RawTables


def survival_curves(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Per first care unit and day: patients at risk, deaths, patients lost from view, and the share still alive.

    Each patient enters once, with the first stay. Patients without a date of death count until the last time
    that any of their records shows them alive (the product-limit estimate). A death before the first stay is an error in
    the data, and such patients are left out. Patients are summed up per day first, so the running
    counts go over days, not patients.
    """
    last = F.greatest(F.max("intime"), F.max("outtime"))
    first = icustays.groupBy("subject_id").agg(F.min(F.struct("intime", "stay_id", "first_careunit")).alias("first"), last.alias("in_unit"))
    seen = admissions.groupBy("subject_id").agg(F.greatest(F.max("admittime"), F.max("dischtime")).alias("in_hospital"))
    rows = first.join(patients.select("subject_id", "dod").distinct(), "subject_id").join(seen, "subject_id", "left")
    until = F.coalesce("dod", F.greatest("in_unit", "in_hospital"))
    own = rows.select(F.col("first.first_careunit").alias("first_careunit"), F.datediff(until, F.col("first.intime")).alias("Day"), F.col("dod").isNotNull().alias("died"))
    days = own.where("Day >= 0").groupBy("first_careunit", "Day").agg(F.count_if("died").alias("deaths"), F.count_if(~F.col("died")).alias("censored"))
    unit = Window.partitionBy("first_careunit").orderBy("Day")
    days = days.withColumn("at_risk", F.sum(F.col("deaths") + F.col("censored")).over(unit.rowsBetween(0, Window.unboundedFollowing)))
    alive = F.product(1 - F.col("deaths") / F.col("at_risk")).over(unit.rowsBetween(Window.unboundedPreceding, 0))
    return days.select("first_careunit", "Day", "at_risk", "deaths", "censored", alive.alias("survival"))


def survival_curves_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return survival_curves(t.icustays, t.admissions, t.patients)
