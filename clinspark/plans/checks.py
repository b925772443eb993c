"""Validation report of the raw tables, run before any job.

Every raw table is read by column name with its declared types (a missing
column or an unreadable type fails the read). Each check counts failing rows,
repeats counted, and is reported even when it finds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators.joins import broadcast_bounded
from clinspark.sources import fs
from clinspark.sources.tables import RawTables


def _absent(df: DataFrame, ref: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys).join(ref.select(*keys).distinct(), keys, "left_anti")


def _count(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table"), F.lit(check).alias("check"), "rows")


def _conditions(df: DataFrame, table: str, checks: dict) -> DataFrame:
    one = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    return one.unpivot([], list(checks), "check", "rows").select(F.lit(table).alias("table"), "check", "rows")


def _repeats(df: DataFrame, keys: list[str], table: str, check: str) -> DataFrame:
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows")).select(
        F.lit(table).alias("table"), F.lit(check).alias("check"), "rows")


def raw_table_checks(t: RawTables) -> DataFrame:
    """One row per (table, check) with the number of failing rows."""
    adm, pat, icu = t.admissions, t.patients, t.icustays
    ce, dic = t.chartevents, t.item_dictionary
    adm_keys = ["subject_id", "hadm_id"]
    parts = [
        _count(_absent(adm, pat, ["subject_id"]), "admissions", "no_patient"),
        _conditions(adm, "admissions", {
            "null_dischtime": F.col("dischtime").isNull(),
            "dischtime_before_admittime": F.col("dischtime") < F.col("admittime"),
        }),
        _count(_absent(ce, icu, ["stay_id"]), "chartevents", "no_stay"),
        _count(ce.select("itemid").join(broadcast_bounded(dic.select("itemid").distinct()), "itemid", "left_anti"),
               "chartevents", "unmapped_item"),
        _conditions(ce, "chartevents", {"null_value": F.col("value").isNull()}),
        _count(_absent(t.discharge, adm, adm_keys), "discharge", "no_admission"),
        _conditions(t.discharge, "discharge", {"null_text": F.col("text").isNull()}),
        _count(_absent(t.diagnoses_icd, adm, adm_keys), "diagnoses_icd", "no_admission"),
        _count(_absent(t.procedures_icd, adm, adm_keys), "procedures_icd", "no_admission"),
        _count(_absent(t.prescriptions, adm, adm_keys), "prescriptions", "no_admission"),
        _conditions(t.noteevents, "noteevents", {
            "null_hadm_id": F.col("hadm_id").isNull(),
            "error_flagged": F.col("iserror").isNotNull(),
        }),
        _count(_absent(t.noteevents.where(F.col("hadm_id").isNotNull()), t.admissions_iii, adm_keys),
               "noteevents", "no_admission"),
        _repeats(t.admissions_iii, adm_keys, "admissions_iii", "repeated_admission"),
        _repeats(t.patients_iii, ["row_id", "subject_id"], "patients_iii", "repeated_patient"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "check", F.col("rows").cast("long"))


def raw_table_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return raw_table_checks(RawTables(spark, root))



def write_raw_table_checks(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run the raw-table checks, write the report as a new run under ``out`` and return it."""
    run = fs.new_run_dir(out)
    raw_table_checks(RawTables(spark, root)).coalesce(1).write.mode("errorifexists").parquet(run)
    return spark.read.parquet(run)
