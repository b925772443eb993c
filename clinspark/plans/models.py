"""Models on the model-ready tables, trained and evaluated with Spark ML.

Every model is evaluated on held-out patients: each patient falls in the test
split when a hash of its id (with a fixed salt) lands in the test fraction,
so all rows of one patient stay on one side and the split does not depend on
partitioning. All rows are used, either for training or for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, IDF, Imputer, StandardScaler, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.operators.stage import materialize
from clinspark.plans import merge as M
from clinspark.plans import older
from clinspark.plans import panel as P
from clinspark.plans.stays import admission_mortality
from clinspark.sources.tables import RawTables

TEST_FRACTION = 0.2
SALT = 17
SPLIT = "split"


def patient_split(df: DataFrame, patient: str = "PatientID", fraction: float = TEST_FRACTION,
                  salt: int = SALT) -> DataFrame:
    """Add ``split`` = 'test' for held-out patients, else 'train'."""
    u = F.pmod(F.xxhash64(F.col(patient), F.lit(salt)), F.lit(10_000)) / F.lit(10_000.0)
    return df.withColumn(SPLIT, F.when(u < fraction, F.lit("test")).otherwise(F.lit("train")))


def numeric_features(spec: S.FeatureSpec = S.DEFAULT_SPEC) -> list[str]:
    return [S.column_name(f) for f in spec.features]


def _assembler(cols: list[str]) -> list:
    imputed = [f"{c}__imp" for c in cols]
    return [Imputer(inputCols=cols, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)]


def _binary_report(scored: DataFrame, label: str) -> DataFrame:
    """Per split: rows, positives, ROC and PR areas, log loss and accuracy."""
    p1 = vector_to_array(F.col("probability"))[1]
    eps = F.lit(1e-15)
    p = F.least(F.greatest(p1, eps), F.lit(1.0) - eps)
    ll = -(F.col(label) * F.log(p) + (F.lit(1.0) - F.col(label)) * F.log(F.lit(1.0) - p))
    per = scored.groupBy(SPLIT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(label)).cast("long").alias("positives"),
        F.avg(ll).alias("log_loss"),
        F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy"),
    )
    spark = scored.sparkSession
    areas = []
    for split in ("train", "test"):
        part = scored.where(F.col(SPLIT) == split)
        ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction")
        has_both = part.select(F.countDistinct(label)).first()[0] == 2
        roc = ev.setMetricName("areaUnderROC").evaluate(part) if has_both else None
        pr = ev.setMetricName("areaUnderPR").evaluate(part) if has_both else None
        areas.append((split, roc, pr))
    area_df = spark.createDataFrame(areas, f"{SPLIT} string, auc_roc double, auc_pr double")
    return per.join(area_df, SPLIT, "left")


def _fit_classifier(data: DataFrame, feature_cols: list[str], label: str) -> DataFrame:
    data = materialize(patient_split(data).withColumn(label, F.col(label).cast("double")))
    stages = _assembler(feature_cols) + [LogisticRegression(labelCol=label, featuresCol="features",
                                                            maxIter=50, regParam=0.01)]
    model = Pipeline(stages=stages).fit(data.where(F.col(SPLIT) == "train"))
    return _binary_report(model.transform(data), label)


def mortality_prediction_model(panel: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Predict Outcome from each daily panel row's features and demographics."""
    cols = numeric_features(spec) + ["Age", "Sex"]
    data = panel.select("PatientID", "Outcome", *[F.col(c).cast("double").alias(c) for c in cols])
    return _fit_classifier(data.where(F.col("Outcome").isNotNull()), cols, "Outcome")


def mortality_prediction_model_job(spark: SparkSession, root: str) -> DataFrame:
    return mortality_prediction_model(P.daily_panel_job(spark, root))


def admission_features(panel: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """One row per admission: mean, min and max of each feature over its panel rows,
    the number of panel rows, demographics and the labels of its last row."""
    feats = numeric_features(spec)
    aggs = [F.count(F.lit(1)).cast("double").alias("panel_rows")]
    for c in feats:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.min(c).cast("double").alias(f"{c}__min"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    for c in ("Age", "Sex", "Readmission", "Outcome", "LOS"):
        aggs.append(F.max_by(c, "RecordTime").alias(c))
    return panel.groupBy("PatientID", "AdmissionID").agg(*aggs)


def readmission_prediction_model(panel: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Predict 30-day Readmission per admission from summaries of its daily panel rows."""
    adm = admission_features(panel, spec)
    cols = [c for c in adm.columns if "__" in c] + ["panel_rows", "Age", "Sex"]
    data = adm.select("PatientID", "Readmission", *[F.col(c).cast("double").alias(c) for c in cols])
    return _fit_classifier(data.where(F.col("Readmission").isNotNull()), cols, "Readmission")


def readmission_prediction_model_job(spark: SparkSession, root: str) -> DataFrame:
    return readmission_prediction_model(P.daily_panel_job(spark, root))


def los_regression_model(days: DataFrame, first_days: int = 2, spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Regress each stay's LOS hours on its first days' mean features and on demographics.

    ``days`` are single observed dates of ``panel.joined_days``. The panel itself won't do: its first row
    sums up later days of long stays, which would tell how long they are.
    """
    feats = [S.column_name(f) for f in spec.charted] + ["Age", "Sex"]
    start = F.min(P.DATE).over(Window.partitionBy(*P.STAY_KEYS))
    early = days.withColumn("_first", start).where(F.datediff(P.DATE, "_first") < first_days)
    first = early.groupBy(*P.STAY_KEYS).agg(F.max("LOS").alias("LOS"), *[F.avg(c).alias(c) for c in feats])
    data = materialize(patient_split(first.select("PatientID", "LOS", *feats).where(F.col("LOS").isNotNull())))
    stages = _assembler(feats) + [LinearRegression(labelCol="LOS", featuresCol="features", regParam=0.1)]
    model = Pipeline(stages=stages).fit(data.where(F.col(SPLIT) == "train"))
    scored = model.transform(data)
    rows = []
    for split in ("train", "test"):
        part = scored.where(F.col(SPLIT) == split)
        n = part.count()
        ev = RegressionEvaluator(labelCol="LOS", predictionCol="prediction")
        rmse = ev.setMetricName("rmse").evaluate(part) if n else None
        mae = ev.setMetricName("mae").evaluate(part) if n else None
        r2 = ev.setMetricName("r2").evaluate(part) if n > 1 else None
        rows.append((split, n, rmse, mae, r2))
    return days.sparkSession.createDataFrame(rows, f"{SPLIT} string, rows long, rmse double, mae double, r2 double")


def los_regression_model_job(spark: SparkSession, root: str) -> DataFrame:
    return los_regression_model(P.joined_days_job(spark, root))


def labelled_documents(iii_labels: DataFrame, merged: DataFrame, mortality: DataFrame) -> DataFrame:
    """Note texts with in-hospital mortality from both systems, one row per text."""
    older_docs = iii_labels.select(F.concat(F.lit("iii:"), F.col("PatientID").cast("string")).alias("PatientID"),
                                   F.lit("iii").alias("source"), "Text",
                                   F.col("InHospitalOutcome").alias("label"))
    noted = merged.where(F.col("Text") != "").select("PatientID", "AdmissionID", "Text")
    newer = noted.join(mortality.select("PatientID", "AdmissionID", "InHospitalOutcome"), ["PatientID", "AdmissionID"])
    newer_docs = newer.select(F.concat(F.lit("iv:"), F.col("PatientID").cast("string")).alias("PatientID"),
                              F.lit("iv").alias("source"), "Text", F.col("InHospitalOutcome").alias("label"))
    return older_docs.unionByName(newer_docs)


def note_outcome_classifier(docs: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """TF-IDF logistic regression on cleaned note text predicting in-hospital mortality."""
    data = materialize(patient_split(docs).withColumn("label", F.col("label").cast("double")))
    stages = [Tokenizer(inputCol="Text", outputCol="tokens"),
              StopWordsRemover(inputCol="tokens", outputCol="words"),
              HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
              IDF(inputCol="tf", outputCol="features", minDocFreq=2),
              LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.05)]
    model = Pipeline(stages=stages).fit(data.where(F.col(SPLIT) == "train"))
    return _binary_report(model.transform(data), "label")


def note_outcome_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    docs = labelled_documents(older.iii_note_labels_job(spark, root), M.ehr_note_merge_job(spark, root),
                              admission_mortality(t.admissions, t.patients))
    return note_outcome_classifier(docs)


def panel_phenotype_clusters(panel: DataFrame, k: int = 4, seed: int = 7,
                             spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Cluster admissions on their mean daily features (k-means, iterated until centres settle).

    Returns one row per admission with its phenotype and its distance to the
    phenotype's centre, in standardized feature units.
    """
    adm = admission_features(panel, spec)
    cols = [f"{c}__mean" for c in numeric_features(spec)] + ["Age", "Sex"]
    data = materialize(adm.select("PatientID", "AdmissionID", *[F.col(c).cast("double").alias(c) for c in cols]))
    stages = _assembler(cols) + [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features",
                                        predictionCol="phenotype")]
    model = Pipeline(stages=stages).fit(data)
    scored = model.transform(data)
    centres = model.stages[-1].clusterCenters()
    spark = panel.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                      "phenotype int, centre array<double>")
    with_c = scored.join(F.broadcast(centre_df), "phenotype")
    diff = F.zip_with(vector_to_array(F.col("features")), F.col("centre"), lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return with_c.select("PatientID", "AdmissionID", F.col("phenotype").cast("int"), dist.alias("distance"))


def panel_phenotype_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_phenotype_clusters(P.daily_panel_job(spark, root))
