"""ICU stay jobs: outcome labels per stay and the reports built on them.

The stay label table joins each ICU stay to its admission and patient, and
labels it with in-unit and in-hospital mortality and 30-day readmission. The
readmission rule looks at the patient's very next ICU stay, across admissions,
in the order (intime, stay_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.functions.labels import binary_sex, days_between, died_within, readmitted
from clinspark.operators.quantiles import exact_quantiles
from clinspark.operators.sequence import episodes, with_neighbour
from clinspark.sources import fs
from clinspark.sources.tables import RawTables

STAY_ORDER = ("intime", "stay_id")

LABEL_COLUMNS = ["PatientID", "AdmissionID", "StayID", "AdmissionTime", "DischargeTime", "DeathTime",
                 "ICUAdmissionTime", "ICUDischargeTime", "DeathDate", "LOS", "InUnitOutcome",
                 "InHospitalOutcome", "Age", "Sex", "Readmission", "Outcome"]


def joined_stays(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """ICU stays with their admission and patient columns (inner joins)."""
    adm = admissions.select("subject_id", "hadm_id", "admittime", "dischtime", "deathtime")
    pat = patients.select("subject_id", "gender", "anchor_age", "dod")
    stays = icustays.select("subject_id", "hadm_id", "stay_id", "intime", "outtime", "los")
    return stays.join(adm, ["subject_id", "hadm_id"]).join(pat, "subject_id")


def with_next_stay(stays: DataFrame) -> DataFrame:
    """Add the patient's next ICU stay (``next_stay_id``, ``next_intime``, ``next_exists``)
    and the gaps ``days_to_next`` and ``days_to_death`` from this stay's outtime."""
    out = with_neighbour(stays, ["subject_id"], list(STAY_ORDER), ["stay_id", "intime"], prefix="next_")
    return (out.withColumn("days_to_next", days_between(F.col("outtime"), F.col("next_intime")))
               .withColumn("days_to_death", days_between(F.col("outtime"), F.col("dod"))))


def label_stays(stays: DataFrame, horizon_days: float = S.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Stay label table from joined stays that carry their next-stay gaps."""
    in_unit = died_within(F.col("intime"), F.col("outtime"), F.col("dod"), F.col("deathtime"))
    in_hosp = died_within(F.col("admittime"), F.col("dischtime"), F.col("dod"), F.col("deathtime"))
    readmit = readmitted(F.col("days_to_next"), F.col("days_to_death"), F.col("next_exists"), horizon_days)
    return stays.select(
        F.col("subject_id").alias("PatientID"),
        F.col("hadm_id").alias("AdmissionID"),
        F.col("stay_id").alias("StayID"),
        F.col("admittime").alias("AdmissionTime"),
        F.col("dischtime").alias("DischargeTime"),
        F.col("deathtime").alias("DeathTime"),
        F.col("intime").alias("ICUAdmissionTime"),
        F.col("outtime").alias("ICUDischargeTime"),
        F.col("dod").alias("DeathDate"),
        (F.lit(24.0) * F.col("los")).alias("LOS"),
        in_unit.alias("InUnitOutcome"),
        in_hosp.alias("InHospitalOutcome"),
        F.col("anchor_age").cast("int").alias("Age"),
        binary_sex(F.col("gender")).alias("Sex"),
        readmit.alias("Readmission"),
        F.greatest(in_unit, in_hosp).alias("Outcome"),
    )


def icu_stay_labels(icustays: DataFrame, admissions: DataFrame, patients: DataFrame,
                    horizon_days: float = S.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Per ICU stay: times, length of stay in hours, age, sex, mortality and readmission."""
    return label_stays(with_next_stay(joined_stays(icustays, admissions, patients)), horizon_days)


def icu_stay_labels_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return icu_stay_labels(t.icustays, t.admissions, t.patients)


def admission_mortality(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """In-hospital mortality for every hospital admission, with or without an ICU stay."""
    joined = admissions.select("subject_id", "hadm_id", "admittime", "dischtime", "deathtime").join(
        patients.select("subject_id", "dod"), "subject_id")
    return joined.select(
        F.col("subject_id").alias("PatientID"),
        F.col("hadm_id").alias("AdmissionID"),
        F.col("admittime").alias("AdmissionTime"),
        F.col("dischtime").alias("DischargeTime"),
        died_within(F.col("admittime"), F.col("dischtime"), F.col("dod"), F.col("deathtime"))
        .alias("InHospitalOutcome"),
    )


def admission_mortality_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return admission_mortality(t.admissions, t.patients)


def next_icu_stay(icustays: DataFrame) -> DataFrame:
    """For every ICU stay, the patient's next ICU stay and the gap in fractional days."""
    stays = icustays.select("subject_id", "stay_id", "intime", "outtime")
    out = with_neighbour(stays, ["subject_id"], list(STAY_ORDER), ["stay_id", "intime"], prefix="next_")
    return out.select(
        F.col("subject_id").alias("PatientID"),
        F.col("stay_id").alias("StayID"),
        F.col("intime").alias("ICUAdmissionTime"),
        F.col("outtime").alias("ICUDischargeTime"),
        F.col("next_stay_id").alias("NextStayID"),
        F.col("next_intime").alias("NextICUAdmissionTime"),
        days_between(F.col("outtime"), F.col("next_intime")).alias("DaysToNext"),
    )


def next_icu_stay_job(spark: SparkSession, root: str) -> DataFrame:
    return next_icu_stay(RawTables(spark, root).icustays)


HORIZONS = (7, 14, 30, 60, 90)


def readmission_horizon_sweep(icustays: DataFrame, admissions: DataFrame, patients: DataFrame,
                              horizons=HORIZONS) -> DataFrame:
    """Readmitted stays under several horizons, from one pass over the joined stays."""
    stays = with_next_stay(joined_stays(icustays, admissions, patients))
    aggs = [F.count(F.lit(1)).alias("stays")]
    for h in horizons:
        rule = readmitted(F.col("days_to_next"), F.col("days_to_death"), F.col("next_exists"), h)
        aggs.append(F.sum(rule).cast("long").alias(f"h{h}"))
    wide = stays.agg(*aggs)
    rows = wide.unpivot(["stays"], [f"h{h}" for h in horizons], "h", "readmitted")
    return rows.select(
        F.regexp_extract("h", r"(\d+)", 1).cast("int").alias("horizon_days"),
        F.col("stays").cast("long").alias("stays"),
        F.coalesce(F.col("readmitted"), F.lit(0)).cast("long").alias("readmitted"),
        F.try_divide(F.coalesce(F.col("readmitted"), F.lit(0)), F.col("stays")).alias("rate"),
    )


def readmission_horizon_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return readmission_horizon_sweep(t.icustays, t.admissions, t.patients)


def readmission_episodes(icustays: DataFrame, horizon_days: float = S.DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Group each patient's ICU stays into episodes of stays within ``horizon_days`` of each other."""
    stays = icustays.select("subject_id", "stay_id", "intime", "outtime")
    prev = with_neighbour(stays, ["subject_id"], list(STAY_ORDER), ["outtime"], prefix="prev_", offset=-1)
    gap = days_between(F.col("prev_outtime"), F.col("intime"))
    cont = F.col("prev_exists") & (gap > 0) & (gap <= F.lit(float(horizon_days)))
    out = episodes(prev, ["subject_id"], list(STAY_ORDER), cont, row_id="stay_id")
    return out.select(
        F.col("subject_id").alias("PatientID"),
        F.col("stay_id").alias("StayID"),
        F.col("EpisodeID"),
        F.col("EpisodeIndex"),
        F.col("EpisodeSize"),
    )


def readmission_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    return readmission_episodes(RawTables(spark, root).icustays)


def careunit_outcome_rates(labels: DataFrame, icustays: DataFrame) -> DataFrame:
    """Outcome and readmission counts and mean length of stay per first care unit."""
    units = icustays.select(F.col("stay_id").alias("StayID"), "first_careunit")
    return labels.join(units, "StayID").groupBy("first_careunit").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("PatientID").alias("patients"),
        F.sum("InUnitOutcome").cast("long").alias("in_unit_deaths"),
        F.sum("Outcome").cast("long").alias("deaths"),
        F.sum("Readmission").cast("long").alias("readmissions"),
        F.avg("LOS").alias("mean_los_hours"),
    )


def careunit_outcome_rates_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return careunit_outcome_rates(icu_stay_labels(t.icustays, t.admissions, t.patients), t.icustays)


LOS_QUANTILES = {"p25_days": 0.25, "p50_days": 0.5, "p75_days": 0.75, "p90_days": 0.9, "p95_days": 0.95}


def stay_los_by_careunit_day(icustays: DataFrame) -> DataFrame:
    """Distribution of the length of stay per first care unit and weekday of the ICU admission (1 is Monday)."""
    keys = ["first_careunit", "weekday"]
    stays = icustays.select("first_careunit", (F.weekday("intime") + 1).alias("weekday"), "los")
    sums = stays.groupBy(*keys).agg(
        F.count("*").alias("stays"), F.count("los").alias("with_los"), F.avg("los").alias("mean_days"),
        F.min("los").alias("min_days"), F.max("los").alias("max_days"))
    found = exact_quantiles(stays, keys, "los", LOS_QUANTILES).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return sums.join(found, same, "left").select(*keys, "stays", "with_los", "mean_days", "min_days", *LOS_QUANTILES, "max_days")


def stay_los_by_careunit_day_job(spark: SparkSession, root: str) -> DataFrame:
    return stay_los_by_careunit_day(RawTables(spark, root).icustays)


def stay_validation(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per (stay, failed check) for stays the label job drops or cannot label fully."""
    adm = (admissions.select("subject_id", "hadm_id", "admittime", "dischtime").distinct()
           .withColumn("_has_adm", F.lit(True)))
    pat = patients.select("subject_id").distinct().withColumn("_has_pat", F.lit(True))
    s = (icustays.select("subject_id", "hadm_id", "stay_id", "intime", "outtime")
         .join(adm, ["subject_id", "hadm_id"], "left")
         .join(pat, "subject_id", "left"))
    checks = F.array(
        F.when(F.col("_has_adm").isNull(), F.lit("no_admission")),
        F.when(F.col("_has_pat").isNull(), F.lit("no_patient")),
        F.when(F.col("outtime").isNull(), F.lit("no_outtime")),
        F.when(F.col("outtime") < F.col("intime"), F.lit("outtime_before_intime")),
        F.when(F.col("_has_adm").isNotNull()
               & (F.coalesce(F.col("intime") < F.col("admittime"), F.lit(False))
                  | F.coalesce(F.col("outtime") > F.col("dischtime"), F.lit(False))),
               F.lit("outside_admission")),
    )
    return (s.select(F.col("stay_id").alias("StayID"), F.col("subject_id").alias("PatientID"),
                     F.col("hadm_id").alias("AdmissionID"), F.explode(checks).alias("check"))
            .where(F.col("check").isNotNull())
            .distinct())


def stay_validation_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return stay_validation(t.icustays, t.admissions, t.patients)


def write_stay_quarantine(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the stays that fail validation as a new run of the quarantine table at ``out``."""
    run = fs.new_run_dir(out)
    stay_validation_job(spark, root).write.mode("errorifexists").parquet(run)
    return spark.read.parquet(run)
