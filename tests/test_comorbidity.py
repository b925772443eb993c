"""Comorbidity groups of made-up admissions, worked out by hand."""

from clinspark.plans.comorbidity import admission_comorbidities, prefixes


def test_prefixes():
    assert prefixes("042-044 I425-I427 V56") == ["042", "043", "044", "I425", "I426", "I427", "V56"]


def test_admissions_by_hand(spark):
    admissions = spark.createDataFrame([(1, 10, "2150-06-01"), (1, 11, "2161-01-01"), (2, 20, "2150-01-01"), (3, 30, "2150-01-01")],
                                       "subject_id long, hadm_id long, t string").selectExpr("subject_id", "hadm_id", "cast(t as timestamp_ntz) admittime")
    patients = spark.createDataFrame([(1, 49, 2150), (2, None, 2150)], "subject_id long, anchor_age int, anchor_year int")
    codes = [
        (1, 10, "4280", 9), (1, 10, "428.0", 9), (1, 10, "25000", 9), (1, 10, "25040", 9), (1, 10, "40403", 9),
        (1, 11, "C780", 10), (1, 11, "c50", 10), (1, 11, "4280", 10), (1, 11, "I21", 9),
        # The longer prefix decides: this code is one of the vessels of the body, not of the brain.
        (2, 20, "4373", 9), (2, 20, "4371", 9), (2, 20, None, 10),
    ]
    diagnoses = spark.createDataFrame(codes, "subject_id long, hadm_id long, icd_code string, icd_version int")
    got = {r.AdmissionID: r for r in admission_comorbidities(admissions, patients, diagnoses).collect()}
    groups = lambda r: {c for c, v in r.asDict().items() if v == 1 and c not in ("comorbidities", "score", "age_score", "PatientID")}
    assert groups(got[10]) == {"heart_failure", "diabetes_with_damage", "renal"}
    assert (got[10].comorbidities, got[10].score, got[10].Age, got[10].age_score) == (3, 5, 49, 5)
    assert groups(got[11]) == {"metastatic_cancer"} and (got[11].score, got[11].Age, got[11].age_score) == (6, 60, 8)
    assert groups(got[20]) == {"peripheral_vascular", "cerebrovascular"} and got[20].age_score is None
    assert got[30].comorbidities == 0 and len(got) == 4
