"""Evaluation against brute force, running totals, histograms, calendars and forward fill."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from conftest import rows
from wardlight.functions.cumulative import running_totals
from wardlight.operators import evaluation as ev
from wardlight.operators import ward as wrd


def _scored(spark, n=400, seed=3):
    rnd = random.Random(seed)
    data = [(i, rnd.randint(0, 1), rnd.choice([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 1.0]) + rnd.choice([0, 0.05]))
            for i in range(n)]
    return data, spark.createDataFrame(data, "icustay_id long, label int, score double")


def test_auc_and_roc_equal_brute_force(spark):
    data, df = _scored(spark)
    pos = [s for _, y, s in data if y == 1]
    neg = [s for _, y, s in data if y == 0]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    r = ev.auc_rank(ev.score_counts(df)).first()
    assert abs(r["auc"] - brute) < 1e-12 and r["positives"] == len(pos) and r["negatives"] == len(neg)
    roc = {t: (f, p) for t, f, p in rows(ev.roc_points(ev.score_counts(df)))}
    assert roc[None] == (0.0, 0.0)
    for t in {s for _, _, s in data}:
        assert abs(roc[t][0] - sum(q >= t for q in neg) / len(neg)) < 1e-12
        assert abs(roc[t][1] - sum(p >= t for p in pos) / len(pos)) < 1e-12
    pts = sorted(((f, p) for t, (f, p) in roc.items() if t is not None)) + [(0.0, 0.0)]
    pts = sorted(set(pts))
    trapezoid = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    assert abs(trapezoid - brute) < 1e-9


def test_auc_null_when_one_class_missing(spark):
    df = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.6)], "icustay_id long, label int, score double")
    r = ev.auc_rank(ev.score_counts(df)).first()
    assert r["auc"] is None and r["negatives"] == 0
    roc = rows(ev.roc_points(ev.score_counts(df)))
    assert all(f is None for t, f, _ in roc if t is not None)


def test_running_totals_equal_brute_force(spark):
    data = [(float(k), k % 5) for k in range(1, 3001)]
    df = spark.createDataFrame(data, "k double, v long").repartition(6)
    got = dict(rows(running_totals(df, "k", ["v"], slices=16), "k", "v_cum"))
    acc = 0
    for k, v in data:
        acc += v
        assert got[k] == acc


def test_confusion_metrics_sweep_and_outcomes(spark):
    data, df = _scored(spark, n=200, seed=9)
    cm = {(a, b): c for a, b, c in rows(ev.confusion_matrix(df))}
    assert len(cm) == 4 and sum(cm.values()) == 200
    tp = sum(1 for _, y, s in data if y == 1 and s >= 0.5)
    fp = sum(1 for _, y, s in data if y == 0 and s >= 0.5)
    assert cm[(1, 1)] == tp and cm[(0, 1)] == fp
    m = ev.classification_metrics(df).first()
    assert abs(m["precision"] - tp / (tp + fp)) < 1e-12
    sweep = rows(ev.threshold_sweep(df))
    assert [t for t, *_ in sweep] == sorted(ev.SWEEP_THRESHOLDS)
    assert all(sum(r[1:]) == 200 for r in sweep)
    outcomes = {o: n for o, n, *_ in rows(ev.outcome_split(df))}
    assert outcomes.get(2, 0) == tp and sum(outcomes.values()) == 200


def test_probability_histogram_edges(spark):
    df = spark.createDataFrame([(1, 0, 0.0), (2, 0, 0.1), (3, 0, 1.0), (4, 1, 0.4), (5, 1, 0.4)],
                               "icustay_id long, label int, score double")
    h = {(lab, b): (s, e, n) for lab, b, s, e, n in rows(ev.probability_histogram(df))}
    assert len(h) == 20
    assert h[(0, 0)][2] == 1 and h[(0, 1)][2] == 1 and h[(0, 9)][2] == 1   # the maximum falls in the last bin
    assert abs(h[(1, 0)][0] - (-0.1)) < 1e-12 and h[(1, 5)][2] == 2        # single value: range v - .5 .. v + .5


def test_ward_draw_and_rebase(spark):
    risk = spark.range(0, 300).select(
        F.col("id").alias("icustay_id"), F.lit(1).cast("long").alias("subject_id"),
        F.lit(2).cast("long").alias("hadm_id")).select(
        "*", F.explode(F.sequence(F.lit(1), (F.col("icustay_id") % 4 + 1).cast("int"))).alias("day_n")).select(
        "*", F.date_add(F.lit(dt.date(2101, 1, 1)), F.col("day_n")).alias("dos"),
        F.when(F.col("icustay_id") % 10 == 0, 0.9).otherwise(0.1).alias("mortality_risk"))
    a = wrd.ward_sample(risk, seed=5)
    b = wrd.ward_sample(risk.repartition(9), seed=5)
    assert rows(a) == rows(b)
    stays = [r[0] for r in a.select("icustay_id").distinct().collect()]
    assert 0 < len(stays) <= 80
    assert any(s % 10 == 0 for s in stays)
    per_stay = risk.groupBy("icustay_id").count().collect()
    n_days = {r["icustay_id"]: r["count"] for r in per_stay}
    assert a.count() == sum(n_days[s] for s in stays)          # every day of each drawn stay
    rebased = wrd.ward_rebased(a)
    last = rebased.filter(F.col("day_n") == F.col("max_days")).select("new_dos").distinct().collect()
    assert [r[0] for r in last] == [dt.date(2018, 10, 31)]
