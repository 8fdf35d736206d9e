"""Topic model, classifiers, model storage and the continuously maintained daily vitals."""

from __future__ import annotations

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows, ts
from wardlight.operators import events as evt
from wardlight.operators import models as mdl
from wardlight.operators import topics as tpc
from wardlight.sources.schemas import CHARTEVENTS
from wardlight.streaming import vitals_daily as vstream


def _docs(spark):
    rnd = random.Random(1)
    heart = ["ventricle", "valve", "mitral", "aortic", "ejection"]
    rhythm = ["sinus", "rhythm", "tachycardia", "interval", "axis"]
    data = []
    for i in range(60):
        words = heart if i % 2 else rhythm
        data.append((i, i * 10, [rnd.choice(words) for _ in range(12)]))
    data += [(100, 1000, []), (101, 1010, ["unseenword"])]
    return spark.createDataFrame(data, "subject_id long, hadm_id long, tokens array<string>")


def test_topic_model_invariants_and_storage(spark):
    docs = _docs(spark)
    model = tpc.fit_topic_model(docs.filter(F.col("subject_id") < 100), k=4, passes=2, seed=7)
    terms = tpc.topic_terms(model, top=3).collect()
    assert sorted({r["topic"] for r in terms}) == [0, 1, 2, 3]
    for t in range(4):
        ws = [r["weight"] for r in sorted(terms, key=lambda r: r["rank"]) if r["topic"] == t]
        assert all(0 < w <= 1 for w in ws) and ws == sorted(ws, reverse=True)
    top = {r["subject_id"]: (r["top1"], r["top2"]) for r in tpc.dominant_topics(model, docs, ["subject_id"]).collect()}
    assert top[100] == (-1, -1) and top[101] == (-1, -1)   # no terms, or only terms outside the vocabulary
    assert all(a != b and 0 <= a < 4 and 0 <= b < 4 for s, (a, b) in top.items() if s < 100)
    again = tpc.fit_topic_model(docs.filter(F.col("subject_id") < 100), k=4, passes=2, seed=7)
    assert rows(tpc.topic_terms(again, top=3)) == rows(tpc.topic_terms(model, top=3))
    path = os.path.join(tempfile.mkdtemp(prefix="topics-"), "model")
    tpc.save_model(model, path)
    with pytest.raises(Exception):
        tpc.save_model(model, path)
    tpc.save_model(model, path, overwrite=True)


def test_topic_coherence_equals_brute_force(spark):
    docs = _docs(spark)
    words = [set(r["tokens"]) for r in docs.collect()]
    models = {(2, 0): ["valve", "mitral", "axis"], (2, 1): ["sinus", "rhythm"], (3, 0): ["valve", "sinus"], (3, 1): ["axis"], (3, 2): ["aortic", "valve"]}
    terms = spark.createDataFrame([(*m, i + 1, t) for m, ts_ in models.items() for i, t in enumerate(ts_)],
                                  "topics int, topic int, rank int, term string")

    def coherence(ts_):
        links = [math.log((sum({a, b} <= w for w in words) + 1) / sum(a in w for w in words)) for i, a in enumerate(ts_) for b in ts_[i + 1:]]
        return sum(links) / len(links) if links else None

    found = {(r["topics"], r["topic"]): r for r in tpc.topic_coherence(terms, docs).collect()}
    assert {m: r["terms"] for m, r in found.items()} == models
    for m, row in found.items():
        known = [c for n, ts_ in models.items() if n[0] == m[0] and (c := coherence(ts_)) is not None]
        assert row["coherence"] == (None if len(models[m]) < 2 else pytest.approx(coherence(models[m])))
        assert row["mean_coherence"] == pytest.approx(sum(known) / len(known))
    means = {m[0]: r["mean_coherence"] for m, r in found.items()}
    assert {m[0] for m, r in found.items() if r["best"]} == {max(means, key=means.get)}


def _table(spark, n=300):
    rnd = random.Random(4)
    data = []
    for i in range(n):
        x = [rnd.random() for _ in range(5)]
        data.append((i, i, i, 1 if x[0] + 0.3 * rnd.random() > 0.8 else 0, x, [f"f{j}" for j in range(5)]))
    return spark.createDataFrame(data, "subject_id long, hadm_id long, icustay_id long, label int, "
                                       "features array<double>, feature_names array<string>")


def test_forest_and_logistic_scores(spark):
    table = _table(spark)
    forest = mdl.train_forest(table, num_trees=12, max_depth=4)
    scored = mdl.score(forest, table, ["icustay_id", "label"])
    vals = [r["probability"] for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in vals)
    auc = mdl.auc_value(scored.select("label", F.col("probability").alias("score")))
    assert auc > 0.8
    imp = mdl.feature_importance(forest, [f"f{j}" for j in range(5)], top=3).collect()
    assert [r["rank"] for r in imp] == [1, 2, 3] and imp[0]["feature"] == "f0"
    logistic = mdl.train_logistic(table)
    lp = mdl.score(logistic, table, ["icustay_id"]).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in lp)


def test_training_uses_all_cores_whatever_the_files(spark):
    table = _table(spark, 2_500)
    one, five = (mdl.dealt_out(t).select("icustay_id") for t in (table.coalesce(1), table.repartition(5)))
    assert one.rdd.getNumPartitions() == min(spark.sparkContext.defaultParallelism, 3)
    assert one.rdd.glom().collect() == five.rdd.glom().collect() and one.distinct().count() == 2_500
    # So the same stays give the same forest.
    forests = [mdl.train_forest(t, num_trees=3, max_depth=3) for t in (table.coalesce(1), table.repartition(5))]
    assert forests[0].toDebugString.split("\n")[1:] == forests[1].toDebugString.split("\n")[1:]


def test_cross_validated_sweep(spark):
    table = _table(spark, 240)
    folds = table.select("icustay_id", (F.col("icustay_id") % 6).cast("int").alias("fold"))
    sweep = mdl.lr_regularisation_sweep(table, folds, cs=[0.6, 10.0]).collect()
    assert [r["c"] for r in sweep] == [0.6, 10.0]
    assert all(0 <= r["mean_auc"] <= 1 and r["std_auc"] >= 0 for r in sweep)
    # Without deaths in one fold there is no mean over all folds.
    survivors = table.withColumn("label", F.when(F.col("icustay_id") % 6 == 2, 0).otherwise(F.col("label")))
    row = mdl.lr_regularisation_sweep(survivors, folds, cs=[1.0]).first()
    assert (row["mean_auc"], row["std_auc"]) == (None, None)
    versions = mdl.feature_version_comparison(survivors, folds, {"all": ["f0", "f1"]}, [f"f{i}" for i in range(5)]).first()
    assert versions["n_features"] == 2 and versions["mean_auc"] is None


def _chart(row_id, charttime, itemid, v, icustay=100, storetime=None):
    return (row_id, 1, 10, icustay, itemid, ts(charttime), ts(storetime) if storetime else None, None, v, None, None)


def test_stream_restart_late_and_repeated_rows(spark):
    work = tempfile.mkdtemp(prefix="vitals-stream-")
    src, out, chk = (os.path.join(work, d) for d in ("source", "table", "checkpoint"))
    icu = spark.createDataFrame([(100, 1, 10, "metavision", "MICU", "MICU", ts("2101-01-01 08:00"),
                                  ts("2101-01-04 08:00"), 3.0)],
                                "icustay_id long, subject_id long, hadm_id long, dbsource string, "
                                "first_careunit string, last_careunit string, intime timestamp_ntz, "
                                "outtime timestamp_ntz, los double")
    first = [_chart(1, "2101-01-01 09:00", 220045, 80.0), _chart(2, "2101-01-01 10:00", 220045, 95.0),
             _chart(3, "2101-01-02 09:00", 223761, 100.4)]
    second = [_chart(2, "2101-01-01 10:00", 220045, 95.0),                              # repeated delivery
              _chart(4, "2101-01-01 11:00", 220045, 120.0, storetime="2101-01-03 09:00"),  # arrives late
              _chart(5, "2101-01-05 09:00", 220045, 130.0),                             # after the stay
             _chart(6, "2101-01-03 09:00", 220045, float("nan"))]                      # no reading that day
    spark.createDataFrame(first, CHARTEVENTS).coalesce(1).write.parquet(os.path.join(src, "part=1"))
    vstream.start_vitals_daily_stream(spark, os.path.join(src, "*"), icu, out, chk).awaitTermination()
    assert vstream.read_vitals_daily(spark, out).count() == 2
    spark.createDataFrame(second, CHARTEVENTS).coalesce(1).write.parquet(os.path.join(src, "part=2"))
    vstream.start_vitals_daily_stream(spark, os.path.join(src, "*"), icu, out, chk).awaitTermination()
    got = vstream.read_vitals_daily(spark, out)
    allrows = spark.createDataFrame(first + second, CHARTEVENTS)
    stays = icu.select("subject_id", "hadm_id", "icustay_id", "intime", "outtime")
    want = evt.vital_daily_wide(evt.vital_events_clean(allrows), stays).filter(F.col("chartdate").isNotNull())
    assert rows(got) == rows(want)
    assert dict(rows(got, "chartdate", "heartrate"))[ts("2101-01-01 00:00").date()] == 120.0


def test_repeated_batch_restores_days_lost_in_a_crash(spark):
    work = tempfile.mkdtemp(prefix="vitals-crash-")
    table, merged, emptied = (os.path.join(work, d) for d in ("table", "merged", "emptied"))
    schema = "subject_id long, hadm_id long, icustay_id long, chartdate date, label string, value double"
    date = ts("2101-01-01 00:00").date()
    first = spark.createDataFrame([(1, 10, 100, date, "heartrate", 80.0)], schema)
    second = spark.createDataFrame([(1, 10, 200, date, "heartrate", 90.0)], schema)
    vstream.merge_batch(first, 0, table, merged)
    vstream.merge_batch(second, 1, table, merged)
    vstream.merge_batch(second, 1, emptied, merged)  # as if the days had been removed, but not yet replaced
    for path in (table, emptied):
        assert rows(vstream.read_vitals_daily(spark, path), "icustay_id", "heartrate") == [(100, 80.0), (200, 90.0)]


def test_days_of_a_month_share_a_file(spark):
    work = tempfile.mkdtemp(prefix="vitals-months-")
    table, merged = (os.path.join(work, d) for d in ("table", "merged"))
    schema = "subject_id long, hadm_id long, icustay_id long, chartdate date, label string, value double"
    days = [ts(f"2101-{month}-{day:02d} 00:00").date() for month in ("01", "02") for day in range(1, 21)]
    first = [(1, 10, stay, day, "heartrate", 80.0) for stay in (100, 200) for day in days]
    vstream.merge_batch(spark.createDataFrame(first, schema).repartition(8), 0, table, merged)
    assert len(spark.read.parquet(table).inputFiles()) == 2
    # A late reading changes its own day; the other days of its month and the other month stay.
    late = spark.createDataFrame([(1, 10, 100, days[4], "heartrate", 95.0), (1, 10, 100, days[5], "heartrate", 70.0)], schema)
    vstream.merge_batch(late, 1, table, merged)
    want = [(stay, day, 95.0 if (stay, day) == (100, days[4]) else 80.0) for stay in (100, 200) for day in days]
    assert rows(vstream.read_vitals_daily(spark, table), "icustay_id", "chartdate", "heartrate") == want
