"""Logistic fits, laboratory code counts, mean ROC curves and word forms, on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from wardlight.functions.stemming import stem
from wardlight.operators import evaluation as ev
from wardlight.operators import events as evt
from wardlight.operators import logistic
from wardlight.operators.cohort import cv_folds
from wardlight.operators.logistic import LogisticFit, fit_logistic
from wardlight.operators.notes import token_normalised


def test_logistic_fit_is_the_optimum(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(80, 3)) * [1, 50, 0.1]
    y = (x[:, 0] + rng.normal(size=80) > 0).astype(int)
    table = spark.createDataFrame([(a.tolist(), int(b), i % 4) for i, (a, b) in enumerate(zip(x, y, strict=True))],
                                  "features array<double>, label int, fold int")
    for fit, model in zip(fits := [LogisticFit(2.0), LogisticFit(500.0, 1, (0, 2))], fit_logistic(table, fits), strict=True):
        rows = np.arange(80) % 4 != fit.left_out if fit.left_out is not None else np.full(80, True)
        w = np.array(model.coefficients)
        error = 1 / (1 + np.exp(-(x[rows] @ w + model.intercept))) - y[rows]
        used = [0, 1, 2] if fit.columns is None else list(fit.columns)
        slope = (x[rows].T @ error + w / fit.c)[used]
        assert np.abs(slope).max() < 0.05 and abs(error.sum()) < 0.05


def test_logistic_fit_spreads_a_table_of_one_file(spark, monkeypatch):
    table = spark.range(12_000).coalesce(1).selectExpr("array(id % 7 / 7D, id % 5 / 5D) AS features", "int(id % 7 > 3) AS label")
    parts, totals = [], logistic._totals
    monkeypatch.setattr(logistic, "_totals", lambda t, fits: parts.append(t.rdd.getNumPartitions()) or totals(t, fits))
    model = fit_logistic(table, [LogisticFit()])[0]
    assert set(parts) == {min(spark.sparkContext.defaultParallelism, 3)} and model.coefficients[0] > 10


def test_lab_code_counts(spark):
    rows = [(1, 50868, 5.0), (1, 50868, 5.0), (2, 50868, None), (3, 50868, -1.0), (4, 50868, 20000.0), (5, 1, 3.0)]
    counts = {r["itemid"]: tuple(r)[1:] for r in evt.lab_code_counts(
        spark.createDataFrame(rows, "row_id long, itemid int, valuenum double")).collect()}
    assert counts[50868] == ("aniongap", 5, 1, 0, 2, 2, 1)
    assert counts[1] == (None, 1, 0, 1, 0, 0, 0)
    assert counts[50862] == ("albumin", 0, 0, 0, 0, 0, 0) and len(counts) == 18


def test_mean_roc_leaves_out_folds_without_deaths(spark):
    perfect = spark.createDataFrame([(1, 0.9), (0, 0.1)], "label int, score double")
    chance = spark.createDataFrame([(1, 0.5), (0, 0.5)], "label int, score double")
    one_label = spark.createDataFrame([(0, 0.5)], "label int, score double")
    rows = ev.mean_roc([perfect, chance, one_label]).orderBy("point").collect()
    assert len(rows) == 100 and rows[0]["mean_tpr"] == 0 and rows[99]["mean_tpr"] == 1 and rows[0]["folds"] == 2
    assert rows[33]["mean_tpr"] == pytest.approx((1 + 1 / 3) / 2) and rows[33]["std_tpr"] == pytest.approx(1 / 3)
    assert ev.mean_roc([one_label]).first()["mean_auc"] is None


@pytest.mark.parametrize("forms", [
    "fill filling", "bleed bleeds bled", "stress stressed stresses", "swell swelling swollen", "diagnosis diagnoses",
    "increase increased increasing", "dilate dilated dilation dilating", "control controlled", "axis axes", "stenosis stenoses",
    "agree agreed", "reduce reduction", "die dying", "treat treatment", "calcified calcification", "thrombus thrombi", "dose doses",
    "study studies", "regurgitation regurgitant", "measure measurement", "stop stopped", "abnormal abnormality", "valve valves"])
def test_word_forms_share_a_stem(forms):
    assert len({stem(word) for word in forms.split()}) == 1


@pytest.mark.parametrize("words", ["station state", "department depart", "hop hope", "conduct conduce", "lens length", "mass mast",
                                   "apartment apart", "sinus sinister", "basement base", "diabetes diabolic"])
def test_unrelated_words_stay_apart(words):
    assert len({stem(word) for word in words.split()}) == 2


def test_tokens_keep_their_order_when_stemmed(spark):
    docs = spark.createDataFrame([(1, 2, ["valves", "dilated", "valves"]), (1, 3, []), (1, 4, None), (2, 5, ["température"])],
                                 "subject_id long, hadm_id long, tokens array<string>").repartition(2)
    found = {r["hadm_id"]: r["tokens"] for r in token_normalised(docs).collect()}
    assert found == {2: ["valv", "dilat", "valv"], 3: [], 4: [], 5: [stem("température")]}


def test_folds_do_not_depend_on_partitioning(spark):
    stays = spark.range(600).withColumnRenamed("id", "icustay_id")
    folds = cv_folds(stays.repartition(7))
    assert sorted(folds.collect()) == sorted(cv_folds(stays.repartition(2)).collect())
    assert all(95 <= r["count"] <= 105 for r in folds.groupBy("fold").count().collect())
