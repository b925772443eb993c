"""Comorbidity groups and a weighted score per admission, from its diagnosis codes.

The groups and weights are those of the Charlson index, with the code lists published for both code versions by
Quan and others (Medical Care, 2005).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators.joins import broadcast_bounded
from clinspark.sources.tables import RawTables


@dataclass(frozen=True)
class Group:
    """Codes that begin with one of the prefixes, of version 9 and 10. ``a-b`` stands for all from a to b.

    An admission with this group doesn't count for the group it ``overrides``, its milder form.
    """

    name: str
    weight: int
    icd9: str
    icd10: str
    overrides: str | None = field(default=None)


CHARLSON = (
    Group("myocardial_infarction", 1, "410 412", "I21 I22 I252"),
    Group("heart_failure", 1, "39891 40201 40211 40291 40401 40403 40411 40413 40491 40493 4254-4259 428",
          "I099 I110 I130 I132 I255 I420 I425-I429 I43 I50 P290"),
    Group("peripheral_vascular", 1, "0930 4373 440 441 4431-4439 4471 5571 5579 V434",
          "I70 I71 I731 I738 I739 I771 I790 I792 K551 K558 K559 Z958 Z959"),
    Group("cerebrovascular", 1, "36234 430-438", "G45 G46 H340 I60-I69"),
    Group("dementia", 1, "290 2941 3312", "F00-F03 F051 G30 G311"),
    Group("chronic_pulmonary", 1, "4168 4169 490-505 5064 5081 5088", "I278 I279 J40-J47 J60-J67 J684 J701 J703"),
    Group("rheumatic", 1, "4465 7100-7104 7140-7142 7148 725", "M05 M06 M315 M32-M34 M351 M353 M360"),
    Group("peptic_ulcer", 1, "531-534", "K25-K28"),
    Group("mild_liver", 1, "07022 07023 07032 07033 07044 07054 0706 0709 570 571 5733 5734 5738 5739 V427",
          "B18 K700-K703 K709 K713-K715 K717 K73 K74 K760 K762-K764 K768 K769 Z944"),
    Group("diabetes", 1, "2500-2503 2508 2509",
          "E100 E101 E106 E108 E109 E110 E111 E116 E118 E119 E120 E121 E126 E128 E129 E130 E131 E136 E138 E139 E140 E141 E146 E148 E149"),
    Group("diabetes_with_damage", 2, "2504-2507", "E102-E105 E107 E112-E115 E117 E122-E125 E127 E132-E135 E137 E142-E145 E147", "diabetes"),
    Group("paralysis", 2, "3341 342 343 3440-3446 3449", "G041 G114 G801 G802 G81 G82 G830-G834 G839"),
    Group("renal", 2, "40301 40311 40391 40402 40403 40412 40413 40492 40493 582 5830-5837 585 586 5880 V420 V451 V56",
          "I120 I131 N032-N037 N052-N057 N18 N19 N250 Z490-Z492 Z940 Z992"),
    Group("cancer", 2, "140-172 174-194 1950-1958 200-208 2386", "C00-C26 C30-C34 C37-C41 C43 C45-C58 C60-C76 C81-C85 C88 C90-C97"),
    Group("severe_liver", 3, "4560-4562 5722-5728", "I850 I859 I864 I982 K704 K711 K721 K729 K765-K767", "mild_liver"),
    Group("metastatic_cancer", 6, "196-199", "C77-C80", "cancer"),
    Group("aids", 6, "042-044", "B20-B22 B24"),
)


def prefixes(codes: str) -> list[str]:
    """The prefixes of a list such as ``I21 I425-I429``."""
    out = []
    for part in codes.split():
        first, _, last = part.partition("-")
        letters = first.rstrip("0123456789")
        width = len(first) - len(letters)
        span = range(int(first[len(letters):]), int((last or first)[len(letters):]) + 1)
        out += [f"{letters}{n:0{width}d}" for n in span]
    return out


def code_groups(codes: DataFrame, groups: tuple[Group, ...] = CHARLSON) -> DataFrame:
    """(icd_version, icd_code, group) of the distinct codes that belong to a group.

    Of all prefixes that a code begins with, the longest decides; two groups that share it both count. Case, dots
    and spaces in codes don't matter.
    """
    rows = [(version, p, g.name) for g in groups for version, text in ((9, g.icd9), (10, g.icd10)) for p in prefixes(text)]
    lookup = codes.sparkSession.createDataFrame(rows, "icd_version int, prefix string, group string")
    longest = max(len(p) for _, p, _ in rows)
    plain = F.upper(F.regexp_replace("icd_code", r"[.\s]", ""))
    starts = F.explode(F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.left(plain, n))).alias("prefix")
    hits = codes.select("icd_version", "icd_code", starts).distinct().join(F.broadcast(lookup), ["icd_version", "prefix"])
    best = hits.groupBy("icd_version", "icd_code", "prefix").agg(F.collect_set("group").alias("groups"))
    best = best.groupBy("icd_version", "icd_code").agg(F.max_by("groups", F.length("prefix")).alias("groups"))
    return best.select("icd_version", "icd_code", F.explode("groups").alias("group"))


def admission_comorbidities(admissions: DataFrame, patients: DataFrame, diagnoses: DataFrame, groups: tuple[Group, ...] = CHARLSON) -> DataFrame:
    """One row per admission: a 0/1 column per group, their number, the weighted score, and the score with age.

    Every admission has a row, also without diagnoses. Age at admission adds a point per decade from 50 on, four at most;
    ``age_score`` is null where the age isn't known. Codes are looked up once per distinct code, not per diagnosis.
    """
    codes = broadcast_bounded(code_groups(diagnoses.select("icd_version", "icd_code").distinct(), groups))
    has = lambda name: F.coalesce(F.max(F.col("group") == name), F.lit(False))
    found = diagnoses.join(codes, ["icd_version", "icd_code"]).groupBy("subject_id", "hadm_id").agg(*[has(g.name).alias(g.name) for g in groups])
    rows = admissions.select("subject_id", "hadm_id", "admittime").distinct().join(found, ["subject_id", "hadm_id"], "left").join(
        patients.select("subject_id", "anchor_age", "anchor_year").distinct(), "subject_id", "left")
    stronger = {g.overrides: g.name for g in groups if g.overrides}
    counts = lambda name: F.coalesce(F.col(name), F.lit(False))
    flags = {g.name: (counts(g.name) & ~counts(stronger[g.name]) if g.name in stronger else counts(g.name)).cast("int") for g in groups}
    rows = rows.withColumns(flags).withColumn("Age", F.col("anchor_age") + F.year("admittime") - F.col("anchor_year"))
    total = lambda weight: sum((F.col(g.name) * F.lit(weight(g)) for g in groups), F.lit(0))
    points = F.greatest(F.lit(0), F.least(F.lit(4), F.floor(F.col("Age") / 10) - 4)).cast("int")
    return rows.select(
        F.col("subject_id").alias("PatientID"), F.col("hadm_id").alias("AdmissionID"), "Age", *flags,
        total(lambda g: 1).alias("comorbidities"), total(lambda g: g.weight).alias("score"),
        F.when(F.col("Age").isNotNull(), total(lambda g: g.weight) + points).alias("age_score"))


def admission_comorbidities_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return admission_comorbidities(t.admissions, t.patients, t.diagnoses_icd)
