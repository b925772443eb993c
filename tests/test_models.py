"""Each model finds a signal that made-up data hold, on patients it hasn't seen."""

import pytest
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.plans import models
from clinspark.plans import panel as P


@pytest.fixture(scope="module")
def days(spark):
    """Five dates for each of 300 patients. Heart rate on the first two tells the length of stay, and later ones mislead."""
    base = spark.range(300).select(F.col("id").alias("PatientID"), F.col("id").alias("AdmissionID"), F.col("id").alias("StayID"), (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000).alias("u"),
                                   F.explode(F.sequence(F.lit(0), F.lit(4))).alias("n"))
    noise = {S.column_name(f): F.rand(i) for i, f in enumerate(S.FEATURES)}
    rows = base.withColumns(noise).withColumn("heart_rate", F.when(F.col("n") < 2, F.col("u")).otherwise(1 - F.col("u")) * 100)
    rows = rows.withColumns({"LOS": 24 + 50 * F.col("u"), "Age": F.lit(50) + F.col("PatientID") % 9, "Sex": F.col("PatientID") % 2,
                             "Outcome": (F.col("ph") > 0.5).cast("int"), "Readmission": (F.col("u") > 0.5).cast("int")})
    rows = rows.withColumn("weight", F.col("u") * 100)
    return rows.withColumn(P.DATE, F.date_add(F.lit("2150-01-01").cast("date"), F.col("n"))).withColumn("RecordTime", F.col(P.DATE)).cache()


def _test_row(report):
    return report.where("split = 'test'").first()


def test_classifiers_beat_a_constant_guess(days):
    for report in (models.mortality_prediction_model(days), models.readmission_prediction_model(days)):
        row = _test_row(report)
        assert 0 < row.positives < row.rows
        assert row.auc_roc > 0.95 and row.accuracy > 0.85


def test_length_of_stay_uses_first_days_only(days):
    row = _test_row(models.los_regression_model(days))
    assert row.r2 > 0.98
    # All days together say little, as the later ones cancel the first.
    assert _test_row(models.los_regression_model(days.drop("weight").withColumn("weight", F.rand(9)), first_days=4)).r2 < 0.9


def test_notes_tell_outcome(spark):
    docs = spark.range(400).select(F.col("id").cast("string").alias("PatientID"), (F.col("id") % 2).alias("label"),
                                   F.concat(F.lit("patient seen "), F.when(F.col("id") % 2 == 1, "grave").otherwise("well"), F.lit(" today")).alias("Text"))
    assert _test_row(models.note_outcome_classifier(docs, 1 << 10)).accuracy == 1


def test_clusters_follow_the_data(spark, days):
    apart = days.withColumns({S.column_name(f): F.col("PatientID") % 2 * 100 + F.rand(i) for i, f in enumerate(S.FEATURES)})
    found = models.panel_phenotype_clusters(apart, k=2).groupBy((F.col("PatientID") % 2).alias("half")).agg(F.collect_set("phenotype").alias("p")).collect()
    assert sorted(len(r.p) for r in found) == [1, 1] and found[0].p != found[1].p
