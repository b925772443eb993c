"""Baseline characteristics of the merged panel-and-note cohort, by outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.plans.merge import KEYS
from clinspark.plans.panel import daily_panel_job
from clinspark.sources.tables import RawTables

GROUPS = {"survived": 0, "died": 1}


def cohort_baseline_table(panel: DataFrame, discharge: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """One row per characteristic: number, mean and standard deviation of survivors and deaths, and their
    standardized mean difference.

    Each admission with a note counts once, by its latest panel day. All moments come from one aggregation,
    which merges partial sums from every task.
    """
    names = ["Age", "Sex", "LOS", "Readmission", *spec.columns()]
    noted = discharge.select(F.col("subject_id").alias("PatientID"), F.col("hadm_id").alias("AdmissionID")).distinct()
    latest = F.max_by(F.struct("Outcome", *names), "RecordTime").alias("day")
    days = panel.join(noted, KEYS, "left_semi").groupBy(*KEYS).agg(latest).select("day.*")
    sums = []
    for group, outcome in GROUPS.items():
        for c in names:
            value = F.when(F.col("Outcome") == outcome, F.col(c).cast("double"))
            # The divisor n - 1 leaves a single value without a deviation.
            sums.append(F.struct(F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd")).alias(f"{group}_{c}"))
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("characteristic"), *[F.col(f"{g}_{c}").alias(g) for g in GROUPS]) for c in names]))
    table = days.agg(*sums).select(rows)
    table = table.select("characteristic", *[F.col(f"{g}.{m}").alias(f"{m}_{g}") for g in GROUPS for m in ("n", "mean", "sd")])
    spread = F.sqrt((F.col("sd_died") * F.col("sd_died") + F.col("sd_survived") * F.col("sd_survived")) / 2)
    return table.withColumn("smd", F.try_divide(F.col("mean_died") - F.col("mean_survived"), spread))


def cohort_baseline_table_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_baseline_table(daily_panel_job(spark, root), RawTables(spark, root).discharge)
