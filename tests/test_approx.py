"""Approximate reports within their stated error bounds, against exact computations."""

import pytest
from pyspark.sql import functions as F

from clinspark import spec as S
from clinspark.functions.text import word_count
from clinspark.plans import chart, notes, panel


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    return le >= (q - slack) * n and lt <= (q + slack) * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_stays_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    std = chart.standardized_chart_events_job(spark, root)
    exact = {r.Variable: r.n for r in std.groupBy("Variable").agg(F.count_distinct("StayID").alias("n")).collect()}
    approx = {r.Variable: r.stays_estimate for r in chart.distinct_stays_per_variable_approx(std).collect()}
    assert set(exact) == set(approx)
    for v, n in exact.items():
        assert abs(approx[v] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_items(spark, request, which):
    root = request.getfixturevalue(which)
    ce = spark.read.parquet(f"{root}/chartevents.parquet")
    total = ce.count()
    exact = {r.itemid: r.n for r in ce.groupBy("itemid").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.itemid: r for r in chart.frequent_chart_items_approx_job(spark, root).collect()}
    for item, n in exact.items():
        share = n / total
        if share >= 0.05:
            assert item in got
        if share < 0.04:
            assert item not in got
    for item, r in got.items():
        assert abs(r.rows_estimate - exact[item]) <= 0.01 * exact[item]
        assert r.share_estimate == pytest.approx(r.rows_estimate / total)


def test_panel_quantiles(spark, sf001):
    p = panel.daily_panel_job(spark, sf001)
    got = {r.feature: r for r in panel.panel_feature_quantiles(p).collect()}
    feats = [S.column_name(f) for f in S.DEFAULT_SPEC.numeric] + [S.column_name(S.GCS_TOTAL)]
    assert sorted(got) == sorted(feats)
    for f in feats:
        vals = [r[0] for r in p.select(f).where(F.col(f).isNotNull()).collect()]
        r = got[f]
        assert r.n == len(vals)
        for q, c in zip((0.05, 0.25, 0.5, 0.75, 0.95), ("p05", "p25", "p50", "p75", "p95")):
            if vals:
                assert _rank_ok(vals, r[c], q), (f, c)
            else:
                assert r[c] is None


def test_note_length_quantiles(spark, sf001):
    cleaned = notes.discharge_notes_clean_job(spark, sf001)
    got = {r.measure: r for r in notes.note_length_quantiles_approx_job(spark, sf001).collect()}
    rows = cleaned.select(F.length("Text").alias("c"), word_count(F.col("Text")).alias("w")).collect()
    for m, vals in (("chars", [r.c for r in rows]), ("words", [r.w for r in rows])):
        r = got[m]
        assert r.n == len(vals) and r.max_value == max(vals)
        for q, c in zip((0.5, 0.9, 0.99), ("p50", "p90", "p99")):
            assert _rank_ok(vals, r[c], q), (m, c)
