"""Chart event jobs: standardized readings, the wide chart table and chart audits.

Chart readings are mapped to their variable through the item dictionary (a
broadcast lookup of checked size). Per cell, that is per (patient, chart time,
admission, stay, variable), only the reading stored last counts, even when its
value is junk. Values are standardized by variable: refill text becomes a flag,
coma-scale items keep ``valuenum``, temperature, weight and height are
converted to Celsius, kilograms and centimetres, everything else is parsed as a
decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.functions.values import gcs_sum, label_score, standard_value, to_number
from clinspark.operators.joins import broadcast_bounded
from clinspark.operators.pivot import pivot_last
from clinspark.sources.tables import SEQ, RawTables

CELL = ["subject_id", "charttime", "hadm_id", "stay_id", "variable"]
WIDE_KEYS = ["PatientID", "AdmissionID", "StayID", "RecordTime"]
# The standardized value of a reading (kept apart from the raw ``value`` text,
# since Spark resolves column names without regard to case).
STD = "_std"


def mapped_readings(chartevents: DataFrame, dictionary: DataFrame,
                    spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Chart rows of mapped items with ``variable``, ``item_label`` and the standard value ``_std``."""
    lookup = broadcast_bounded(dictionary.select("itemid", "variable", "item_label"))
    mapped = chartevents.join(lookup, "itemid").withColumn("_num", to_number(F.col("value")))
    std = standard_value(F.col("variable"), F.col("value"), F.col("valuenum"), F.col("item_label"), spec,
                         number=F.col("_num"))
    return mapped.withColumn(STD, std).drop("_num")


def standardized_chart_events(chartevents: DataFrame, dictionary: DataFrame,
                              spec: S.FeatureSpec = S.DEFAULT_SPEC, order: Column | None = None) -> DataFrame:
    """One standardized reading per (stay, time, variable): the one stored last, if not junk."""
    return last_readings(mapped_readings(chartevents, dictionary, spec), order)


def last_readings(readings: DataFrame, order: Column | None = None) -> DataFrame:
    """``standardized_chart_events`` of chart rows that ``mapped_readings`` has mapped already."""
    order = F.col(SEQ) if order is None else order
    last = readings.groupBy(*CELL).agg(F.max_by(STD, order).alias(STD))
    return last.where(F.col(STD).isNotNull()).select(
        F.col("subject_id").alias("PatientID"),
        F.col("hadm_id").alias("AdmissionID"),
        F.col("stay_id").alias("StayID"),
        F.col("charttime").alias("RecordTime"),
        F.col("variable").alias("Variable"),
        F.col(STD).alias("Value"),
    )


def _wide(readings: DataFrame, spec: S.FeatureSpec, values: dict, order: Column) -> DataFrame:
    keyed = readings.withColumnsRenamed({"subject_id": "PatientID", "hadm_id": "AdmissionID",
                                         "stay_id": "StayID", "charttime": "RecordTime"})
    names = [S.column_name(v) for v in spec.charted]
    return pivot_last(keyed, WIDE_KEYS, "variable", values, order, list(spec.charted), names)


def wide_chart_events(chartevents: DataFrame, dictionary: DataFrame,
                      spec: S.FeatureSpec = S.DEFAULT_SPEC, order: Column | None = None) -> DataFrame:
    """One row per (patient, admission, stay, chart time) with the 17 features, numeric mode.

    Deduplication and pivot run as one hash aggregate: per key and variable the
    reading stored last wins, and a row is kept when any variable has a value.
    The coma-scale total is the sum of its three parts, a missing part counting 0.
    """
    return pivot_readings(mapped_readings(chartevents, dictionary, spec), spec, order)


def pivot_readings(readings: DataFrame, spec: S.FeatureSpec = S.DEFAULT_SPEC, order: Column | None = None) -> DataFrame:
    """``wide_chart_events`` of chart rows that ``mapped_readings`` has mapped already."""
    order = F.col(SEQ) if order is None else order
    wide = _wide(readings, spec, {"*": F.col(STD)}, order)
    parts = [F.col(S.column_name(c)) for c in spec.gcs_components]
    wide = wide.withColumn(S.column_name(spec.gcs_total), gcs_sum(parts))
    return wide.select("PatientID", "RecordTime", "AdmissionID", "StayID", *spec.columns())


def wide_chart_events_labels(chartevents: DataFrame, dictionary: DataFrame,
                             spec: S.FeatureSpec = S.DEFAULT_SPEC, order: Column | None = None) -> DataFrame:
    """The wide chart table in label mode: coma-scale parts keep the charted text label.

    The numeric variables are pivoted over all readings by a hash aggregate; the
    text labels need a sort-based aggregate, so it runs over the coma-scale
    readings only. Both results are hash-partitioned on the same keys, so the
    full outer join that puts them side by side adds no shuffle. The total is
    the sum of the labels' scores, an unscored or missing label counting 0.
    """
    order = F.col(SEQ) if order is None else order
    readings = mapped_readings(chartevents, dictionary, spec)
    keyed = readings.withColumnsRenamed({"subject_id": "PatientID", "hadm_id": "AdmissionID",
                                         "stay_id": "StayID", "charttime": "RecordTime"})
    gcs = list(spec.gcs_components)
    numeric_vars = [v for v in spec.charted if v not in gcs]
    numeric = pivot_last(keyed, WIDE_KEYS, "variable", {"*": F.col(STD)}, order, numeric_vars,
                         [S.column_name(v) for v in numeric_vars], keep_empty=True)
    labels = pivot_last(keyed.where(F.col("variable").isin(gcs)), WIDE_KEYS, "variable", {"*": F.col("value")},
                        order, gcs, [S.column_name(v) for v in gcs], keep_empty=True)
    wide = numeric.join(labels, WIDE_KEYS, "full_outer")
    names = [S.column_name(v) for v in spec.charted]
    any_value = F.lit(False)
    for n in names:
        any_value = any_value | F.col(n).isNotNull()
    parts = [label_score(F.col(S.column_name(c)), c, spec) for c in gcs]
    wide = wide.where(any_value).withColumn(S.column_name(spec.gcs_total), gcs_sum(parts))
    return wide.select("PatientID", "RecordTime", "AdmissionID", "StayID", *spec.columns())


def _tables(spark: SparkSession, root: str):
    t = RawTables(spark, root)
    return t.read("chartevents", ordered=True), t.item_dictionary


def standardized_chart_events_job(spark: SparkSession, root: str) -> DataFrame:
    return standardized_chart_events(*_tables(spark, root))


def wide_chart_events_job(spark: SparkSession, root: str) -> DataFrame:
    return wide_chart_events(*_tables(spark, root))


def wide_chart_events_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return wide_chart_events_labels(*_tables(spark, root))


def chart_value_rejects(chartevents: DataFrame, dictionary: DataFrame,
                        spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Mapped readings that win their cell but whose value cannot be standardized."""
    readings = mapped_readings(chartevents, dictionary, spec)
    kept = F.struct(F.col(STD).alias("std"), F.col("value").alias("raw"))
    last = readings.groupBy(*CELL).agg(F.max_by(kept, F.col(SEQ)).alias("kept"))
    junk = last.where(F.col("kept.std").isNull())
    return junk.groupBy("variable", F.col("kept.raw").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def chart_value_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return chart_value_rejects(*_tables(spark, root))


def unmapped_chart_items(chartevents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Chart items absent from the item dictionary, with their volume and time span."""
    lookup = broadcast_bounded(dictionary.select("itemid"))
    rows = chartevents.select("itemid", "stay_id", "charttime").join(lookup, "itemid", "left_anti")
    return rows.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("stay_id").alias("stays"),
        F.min("charttime").alias("first_charttime"),
        F.max("charttime").alias("last_charttime"),
    )


def unmapped_chart_items_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return unmapped_chart_items(t.chartevents, t.item_dictionary)


def chart_variable_stats(standardized: DataFrame) -> DataFrame:
    """Per variable: readings, distinct stays, and range and mean of standardized values."""
    return standardized.groupBy("Variable").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("StayID").alias("stays"),
        F.min("Value").alias("min_value"),
        F.max("Value").alias("max_value"),
        F.avg("Value").alias("mean_value"),
    )


def chart_variable_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return chart_variable_stats(standardized_chart_events_job(spark, root))


def distinct_stays_per_variable_approx(standardized: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stays per variable (HyperLogLog++, relative error ``rsd``)."""
    return standardized.groupBy("Variable").agg(
        F.approx_count_distinct("StayID", rsd).cast("double").alias("stays_estimate"))


def distinct_stays_per_variable_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_stays_per_variable_approx(standardized_chart_events_job(spark, root))


def frequent_chart_items(chartevents: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Heavy-hitter items holding at least ``min_share`` of all chart rows.

    Item counts come from a hash aggregate with map-side combine, so each task
    ships one partial count per item; the item vocabulary bounds the final
    table, over which the share of each item is taken.
    """
    counts = chartevents.groupBy("itemid").agg(F.count(F.lit(1)).cast("double").alias("rows_estimate"))
    total = F.sum("rows_estimate").over(Window.partitionBy())
    shared = counts.withColumn("share_estimate", F.col("rows_estimate") / total)
    return shared.where(F.col("share_estimate") >= min_share)


def frequent_chart_items_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_chart_items(RawTables(spark, root).chartevents)


def late_chart_rows(chartevents: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Per stay with late rows: rows stored more than ``lateness_hours`` after chart time."""
    lag_hours = F.timestamp_diff("MICROSECOND", F.col("charttime"), F.col("storetime")) / F.lit(3.6e9)
    rows = chartevents.select("stay_id", lag_hours.alias("lag"))
    per = rows.groupBy("stay_id").agg(
        F.count_if(F.col("lag") > lateness_hours).alias("late_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.max("lag").alias("max_lag_hours"),
    )
    return per.where(F.col("late_rows") > 0).withColumnRenamed("stay_id", "StayID")


def late_chart_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return late_chart_rows(RawTables(spark, root).chartevents)


def chart_density_per_day(chartevents: DataFrame, dictionary: DataFrame,
                          spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Raw mapped readings per (stay, chart date, variable), and how many are junk."""
    readings = mapped_readings(chartevents, dictionary, spec)
    return readings.groupBy(F.col("stay_id").alias("StayID"), F.to_date("charttime").alias("ChartDate"),
                            F.col("variable").alias("Variable")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col(STD).isNull()).alias("junk"),
    )


def chart_density_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return chart_density_per_day(t.chartevents, t.item_dictionary)


def chart_repeated_rows(chartevents: DataFrame) -> DataFrame:
    """Per stay with repeats: rows stored more than once verbatim (nulls equal)."""
    copies = chartevents.groupBy(*chartevents.columns).agg(F.count(F.lit(1)).alias("n"))
    per = copies.groupBy("stay_id").agg(
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per.where(F.col("repeated_rows") > 0).withColumnRenamed("stay_id", "StayID")


def chart_repeated_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return chart_repeated_rows(RawTables(spark, root).chartevents)


def chart_rows_outside_stay(chartevents: DataFrame, icustays: DataFrame) -> DataFrame:
    """Per stay with chart rows before its intime or after its outtime."""
    bounds = icustays.select("stay_id", "intime", "outtime")
    rows = chartevents.select("stay_id", "charttime").join(bounds, "stay_id")
    per = rows.groupBy("stay_id").agg(
        F.count_if(F.col("charttime") < F.col("intime")).alias("before"),
        F.count_if(F.coalesce(F.col("charttime") > F.col("outtime"), F.lit(False))).alias("after"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where((F.col("before") + F.col("after")) > 0).select(
        F.col("stay_id").alias("StayID"), "before", "after", "rows")


def chart_rows_outside_stay_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return chart_rows_outside_stay(t.chartevents, t.icustays)


def gcs_label_audit(chartevents: DataFrame, dictionary: DataFrame,
                    spec: S.FeatureSpec = S.DEFAULT_SPEC) -> DataFrame:
    """Coma-scale labels as charted, with their score and vocabulary membership."""
    lookup = broadcast_bounded(dictionary.where(F.col("variable").isin(list(spec.gcs_components)))
                               .select("itemid", "variable"))
    rows = chartevents.select("itemid", "value").join(lookup, "itemid")
    counts = rows.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("readings"))
    score = None
    member = None
    for c in spec.gcs_components:
        vocab = list(spec.vocabulary.get(c, ()))
        s = label_score(F.col("value"), c, spec)
        m = F.col("value").isin(vocab) if vocab else F.lit(False)
        score = (F.when(F.col("variable") == c, s) if score is None else score.when(F.col("variable") == c, s))
        member = (F.when(F.col("variable") == c, m) if member is None else member.when(F.col("variable") == c, m))
    return counts.select("variable", "value", "readings", score.alias("score"),
                         F.coalesce(member, F.lit(False)).cast("int").alias("in_vocabulary"))


def gcs_label_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return gcs_label_audit(t.chartevents, t.item_dictionary)
