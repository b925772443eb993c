"""Daily panel jobs: a daily feature matrix per admission and the reports on it.

The panel joins the stay labels to the wide chart table on (patient,
admission, stay), dates each row, and folds all but the last ``max_window``
observed dates of an admission into one row dated at the fold date. Each
column of a (patient, admission, date) row then takes its last non-null value,
in the order (original date, stay intime, stay id, chart time), so labels may
come from a later stay of the same admission. The coma-scale total is summed
again from the day's parts.

The work is staged so that every shuffle follows a map-side partial
aggregation: wide rows are first reduced to one row per (stay, date), the fold
date comes from a window over distinct dates only (bounded by the calendar),
and the final aggregation reduces each fold group before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.functions.values import gcs_sum, label_score
from clinspark.operators.fold import fold_dates, last_non_null, observed_dates
from clinspark.operators.onehot import one_hot
from clinspark.operators.stage import materialize
from clinspark.plans.chart import wide_chart_events, wide_chart_events_labels
from clinspark.plans.stays import icu_stay_labels
from clinspark.sources.tables import RawTables

KEYS = ["PatientID", "AdmissionID"]
STAY_KEYS = ["PatientID", "AdmissionID", "StayID"]
PANEL_LABELS = list(S.LABELS) + list(S.DEMOGRAPHICS)
DATE = "_date"


def _features(spec: S.FeatureSpec) -> list[str]:
    return [S.column_name(f) for f in spec.charted]


def joined_days(stay_labels: DataFrame, wide: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """One row per (patient, admission, stay, date) that has chart rows and a labelled stay.

    Each feature holds its last non-null value of the day in chart-time order;
    the stay's intime and labels are attached.
    """
    feats = _features(spec)
    dated = wide.withColumn(DATE, F.to_date("RecordTime"))
    daily = last_non_null(dated, [*STAY_KEYS, DATE], feats, F.col("RecordTime"))
    stays = stay_labels.select(*STAY_KEYS, "ICUAdmissionTime", *PANEL_LABELS)
    return daily.join(stays, STAY_KEYS)


def fold_panel(days: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC, max_window: int = S.DEFAULT_MAX_WINDOW,
               label_mode: bool = False) -> DataFrame:
    """Fold each admission's history to ``max_window`` dates plus one summary row."""
    feats = _features(spec)
    folded = fold_dates(days, KEYS, DATE, max_window, out="RecordTime")
    order = F.struct(F.col(DATE), F.col("ICUAdmissionTime").isNull(), F.col("ICUAdmissionTime"), F.col("StayID"))
    panel = last_non_null(folded, [*KEYS, "RecordTime"], PANEL_LABELS + feats, order)
    if label_mode:
        parts = [label_score(F.col(S.column_name(c)), c, spec) for c in spec.gcs_components]
    else:
        parts = [F.col(S.column_name(c)) for c in spec.gcs_components]
    panel = panel.withColumn(S.column_name(spec.gcs_total), gcs_sum(parts).cast("int"))
    return panel.select(*KEYS, "RecordTime", *PANEL_LABELS, *spec.columns())


def daily_panel(stay_labels: DataFrame, wide: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC,
                max_window: int = S.DEFAULT_MAX_WINDOW, label_mode: bool = False) -> DataFrame:
    """Daily matrix per admission: labels, demographics and features over its last
    ``max_window`` observed dates plus one earlier summary row."""
    return fold_panel(joined_days(stay_labels, wide, spec), spec, max_window, label_mode)


def one_hot_panel(panel_labels: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """The label-mode panel with categorical features replaced by 0/1 indicators."""
    vocab = {S.column_name(f): spec.vocabulary.get(f, ()) for f in spec.categorical}
    names = {S.column_name(f): [S.indicator_name(f, v) for v in spec.vocabulary.get(f, ())]
             for f in spec.categorical}
    return one_hot(panel_labels, vocab, names)


def _inputs(spark: SparkSession, root: str, label_mode: bool = False):
    t = RawTables(spark, root)
    labels = materialize(icu_stay_labels(t.icustays, t.admissions, t.patients))
    chart = t.read("chartevents", ordered=True)
    wide = (wide_chart_events_labels if label_mode else wide_chart_events)(chart, t.item_dictionary)
    return labels, wide


def joined_days_job(spark: SparkSession, root: str) -> DataFrame:
    return joined_days(*_inputs(spark, root))


def daily_panel_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_panel(*_inputs(spark, root))


def daily_panel_one_hot_job(spark: SparkSession, root: str) -> DataFrame:
    labels, wide = _inputs(spark, root, label_mode=True)
    return one_hot_panel(daily_panel(labels, wide, label_mode=True))


def admission_observed_dates(days: DataFrame, max_window: int = S.DEFAULT_MAX_WINDOW) -> DataFrame:
    """Per admission: observed chart dates, first and last date, and the fold date."""
    ranked = observed_dates(days, KEYS, DATE)
    per = ranked.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("observed_dates"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.max(F.when(F.col("date_rank") == max_window + 1, F.col(DATE))).alias("cutoff_date"),
    )
    return per.select(
        *KEYS, "observed_dates", "first_date", "last_date", "cutoff_date",
        F.least(F.col("observed_dates"), F.lit(max_window + 1)).cast("int").alias("panel_rows"),
        F.greatest(F.col("observed_dates") - F.lit(max_window + 1), F.lit(0)).cast("int").alias("folded_dates"),
    )


def admission_observed_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return admission_observed_dates(joined_days(*_inputs(spark, root)))


WINDOWS = (1, 3, 7, 14, 30)


def panel_window_sweep(days: DataFrame, windows=WINDOWS) -> DataFrame:
    """Panel size under several history windows.

    An admission with n observed dates gives least(n, W + 1) panel rows under
    window W, so one count of dates per admission answers every window.
    """
    per = days.select(*KEYS, DATE).distinct().groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.count(F.lit(1)).alias("admissions")]
    for w in windows:
        aggs.append(F.sum(F.least(F.col("n"), F.lit(w + 1))).alias(f"rows_{w}"))
        aggs.append(F.count_if(F.col("n") > w + 1).alias(f"folded_{w}"))
    wide = per.agg(*aggs)
    rows = wide.select(F.explode(F.array(*[
        F.struct(F.lit(w).alias("max_window"), F.col(f"rows_{w}").cast("long").alias("rows"),
                 F.col("admissions").cast("long").alias("admissions"),
                 F.col(f"folded_{w}").cast("long").alias("folded_admissions"))
        for w in windows])).alias("r"))
    return rows.select("r.*").select(
        F.col("max_window").cast("int"), F.coalesce("rows", F.lit(0)).alias("rows"),
        "admissions", "folded_admissions")


def panel_window_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_window_sweep(joined_days(*_inputs(spark, root)))


def panel_feature_missingness(panel: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Per feature column: panel rows, filled cells and the filled fraction."""
    cols = spec.columns()
    counts = panel.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], cols, "feature", "filled")
    return long.select("feature", F.col("_rows").alias("rows"), F.col("filled").cast("long"),
                       F.try_divide("filled", "_rows").alias("filled_fraction"))


def panel_feature_missingness_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_feature_missingness(daily_panel_job(spark, root))


QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def panel_feature_quantiles(panel: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch, rank error 1/accuracy) per numeric feature."""
    feats = [S.column_name(f) for f in spec.numeric] + [S.column_name(spec.gcs_total)]
    aggs = [F.struct(F.count(F.col(c)).alias("n"),
                     F.percentile_approx(F.col(c).cast("double"), list(QUANTILES), accuracy).alias("q"))
            .alias(c) for c in feats]
    one = panel.agg(*aggs)
    long = one.unpivot([], feats, "feature", "s")
    names = ["p05", "p25", "p50", "p75", "p95"]
    return long.select("feature", F.col("s.n").alias("n"),
                       *[F.col("s.q")[i].alias(n) for i, n in enumerate(names)])


def panel_feature_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_feature_quantiles(daily_panel_job(spark, root))
