"""Mortality-model jobs over a whole extract: stored models, scores, reruns of one day and their invariants."""

from __future__ import annotations

import math
import os
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows
from wardlight.operators import admissions as adm
from wardlight.operators import events as evt
from wardlight.operators import features as feat
from wardlight.operators.models import score
from wardlight.plans import jobs

KEYS = ["subject_id", "hadm_id", "icustay_id"]


@pytest.fixture(scope="module")
def extract(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def trained(spark, extract):
    """Scores of the hold-out stays by a newly trained forest, which later jobs load."""
    return jobs.retrain_mortality_model(spark, extract).collect()


def tables_written(monkeypatch) -> list[str]:
    """Names of the tables that jobs store from now on."""
    names, write = [], jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda df, path, *more: names.append(os.path.basename(path)) or write(df, path, *more))
    return names


def test_training_scores_the_hold_out_and_keeps_a_stored_model(spark, extract, trained):
    union = rows(jobs.population_union(spark, extract), *KEYS, "population")
    hold_out = {r[:3] for r in union if r[3] == "hold_out"}
    assert {tuple(r[k] for k in KEYS) for r in trained} == hold_out
    assert len(union) == jobs.eligible_stays(spark, extract).count()
    assert all(0 <= r["probability"] <= 1 and r["label"] in (0, 1) for r in trained)
    with pytest.raises(FileExistsError):
        jobs.train_mortality_model(spark, extract)
    scored = {r["icustay_id"]: r["probability"] for r in jobs.score_stays(spark, extract).collect()}
    assert scored == pytest.approx({r["icustay_id"]: r["probability"] for r in trained})


def test_evaluation_follows_from_the_scores(spark, extract, trained, monkeypatch):
    high = [(r["probability"] >= 0.5, r["label"]) for r in trained]
    pairs = [(p["probability"] > n["probability"]) + (p["probability"] == n["probability"]) / 2
             for p in trained for n in trained if p["label"] == 1 and n["label"] == 0]
    row = jobs.evaluate_holdout(spark, extract).first()
    assert (row["n"], row["tp"], row["fp"]) == (len(trained), high.count((True, 1)), high.count((True, 0)))
    assert row["auc"] == pytest.approx(statistics.mean(pairs)) if pairs else row["auc"] is None
    with monkeypatch.context() as patch:
        written = tables_written(patch)
        both = {r["model"]: r for r in jobs.model_comparison(spark, extract).collect()}
    assert written.count("model_rows") == 1
    assert set(both) == {"rf", "lr"} and both["rf"]["auc"] == row["auc"]
    linear = jobs.train_lr_model(spark, extract).collect()
    assert both["lr"]["tp"] + both["lr"]["fp"] == sum(r["probability"] >= 0.5 for r in linear)
    assert all(r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["n"] == len(linear) for r in both.values())


def test_daily_risks_of_one_date_can_be_replaced(spark, extract, trained):
    everything = rows(jobs.daily_risk_scores(spark, extract))
    assert len(everything) == jobs.daily_panel_filled(spark, extract).count()
    path = jobs.Pipeline(spark, extract).path("tables", "daily_risk_scores")
    table = spark.read.parquet(path)
    assert len(table.inputFiles()) <= table.select("month").distinct().count() + spark.sparkContext.defaultParallelism
    date = str(everything[len(everything) // 2][4])
    one_day = rows(jobs.daily_risk_scores(spark, extract, date))
    assert one_day == [r for r in everything if str(r[4]) == date]
    assert rows(spark.read.parquet(path).select(*jobs.RISK_COLUMNS)) == everything
    exported = spark.read.option("header", True).csv(jobs.Pipeline(spark, extract).path("exports", "daily_risk_csv"))
    assert exported.count() == len(everything)


def test_exported_features_give_the_risk(spark, extract, trained):
    export = jobs.scored_feature_export(spark, extract)
    assert rows(export.select(*jobs.RISK_COLUMNS)) == rows(jobs.daily_risk_scores(spark, extract))
    names = {tuple(r["feature_names"]) for r in export.select("feature_names").distinct().collect()}
    model, cats, _ = jobs._stored_forest(jobs.Pipeline(spark, extract))
    assert names == {tuple(name for name, _ in feat.model_feature_columns(cats))}
    again = score(model, export, [*KEYS, "day_n", "mortality_risk"])
    assert again.filter(F.abs(F.col("probability") - F.col("mortality_risk")) > 1e-12).isEmpty()


def test_a_model_row_by_hand(spark):
    features = spark.createDataFrame(
        [(1, 2, 3, 1, None, "EMERGENCY", "MICU", "Private", "CATHOLIC", None, 5, 67, 1, None, 0, 1, 0, 0, 1)],
        "subject_id long, hadm_id long, icustay_id long, gender int, readmit_thirty int, admission_type string, first_careunit string, "
        "insurance string, relig string, marital string, admit_time_m int, age_ int, cirrhosis int, hiv int, immuno_def int, "
        "hep_fail int, blood_cncr int, metastatic_cncr int, death_4_days int")
    wide = spark.createDataFrame([(1, 2, 155.0, None)], "subject_id long, hadm_id long, sodium double, heartrate double")
    low, high = feat.NORMAL_RANGES["sodium"]
    scaled = wide.select("subject_id", "hadm_id", *[
        feat.range_distance(F.col(c) if c in wide.columns else F.lit(None).cast("double"), *feat.NORMAL_RANGES[c]).alias(c)
        for c in feat.SCALED_COLUMNS])
    topics = spark.createDataFrame([], "subject_id long, hadm_id long, top1 int, top2 int")
    cats = [(0, "admission_type", "ELECTIVE"), (0, "admission_type", "EMERGENCY")]
    row = feat.model_table(features, scaled, topics, cats).first()
    got = dict(zip(row["feature_names"], row["features"], strict=True))
    t = (5 + 1) * 2 * math.pi / 18
    expected = {"gender": 1, "readmit_thirty": 0, "x0_ELECTIVE": 0, "x0_EMERGENCY": 1, "admit_month_transform": 0.25 * math.sin(t) * math.cos(t),
                "age_deci": 6, "chronic": 2, **dict.fromkeys(feat.SCALED_COLUMNS, 0), "sodium": ((155 - high) / (high - low)) ** 2,
                "top2": -1, "top1": -1}
    assert list(got) == list(expected) and got == pytest.approx(expected)
    assert (row["label"], row["icustay_id"]) == (1, 3)


def test_profiles_by_hand(spark):
    table = spark.createDataFrame([(1, 4.0), (2, 8.0), (3, None)], "icustay_id long, age_ double")
    profile = {r[0]: r for r in adm.table_profile(table).collect()}
    assert (profile["age_"]["n"], profile["age_"]["mean"], profile["age_"]["min"], profile["age_"]["max"]) == (2, 6.0, 4.0, 8.0)
    assert profile["age_"]["stddev"] == pytest.approx(statistics.stdev([4.0, 8.0]))
    labs = spark.createDataFrame([("sodium", v) for v in (130.0, 140.0, 150.0, None)], "label string, value double")
    values = {r["label"]: r for r in evt.lab_value_profile(labs, labs.limit(0), ["sodium", "wbc"]).collect()}
    assert (values["sodium"]["n"], values["sodium"]["mean"], values["sodium"]["p50"], values["sodium"]["max"]) == (3, 140.0, 140.0, 150.0)
    assert values["wbc"]["n"] == 0 and values["wbc"]["mean"] is None


def test_value_limits_reach_the_scan(spark, extract):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    for name, clean in (("labevents", evt.lab_events_clean), ("chartevents", evt.vital_events_clean)):
        plan = clean(getattr(jobs.ClinicalTables(spark, extract), name))._jdf.queryExecution().executedPlan().toString()
        pushed = next(line for line in plan.splitlines() if "PushedFilters" in line).split("PushedFilters:")[1]
        assert "GreaterThan(valuenum,0.0)" in pushed and "In(itemid" in pushed
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_calibration_groups(spark, extract, trained):
    found = jobs.risk_calibration(spark, extract).collect()
    forest = sorted((r for r in found if r["model"] == "rf"), key=lambda r: r["risk_group"])
    ordered = sorted((r["probability"], r["icustay_id"], r["label"]) for r in trained)
    expected: dict[int, list] = {}
    for i, stay in enumerate(ordered):
        expected.setdefault(10 * i // len(ordered) + 1, []).append(stay)
    assert [r["risk_group"] for r in forest] == sorted(expected)
    for row in forest:
        group = expected[row["risk_group"]]
        assert (row["stays"], row["deaths"], row["max_probability"]) == (len(group), sum(s[2] for s in group), group[-1][0])
        assert row["gap"] == pytest.approx(sum(s[0] - s[2] for s in group) / len(group))
    assert sum(r["stays"] for r in found) == 2 * len(trained)


def test_subgroups_add_up_to_the_hold_out(spark, extract, trained):
    found = jobs.holdout_subgroups(spark, extract).collect()
    for dimension in jobs.SUBGROUPS:
        groups = [r for r in found if r["dimension"] == dimension]
        assert (sum(r["n"] for r in groups), sum(r["deaths"] for r in groups)) == (len(trained), sum(r["label"] for r in trained))
        assert all((r["auc"] is None) == (r["deaths"] in (0, r["n"])) for r in groups)


def test_risk_drivers_change_one_feature(spark, extract, trained):
    drivers = jobs.daily_risk_drivers(spark, extract)
    assert drivers.filter("scaled = 0 or abs(risk_drop - (mortality_risk - risk_if_normal)) > 1e-12").isEmpty()
    days = {}
    for row in drivers.collect():
        days.setdefault((row["icustay_id"], row["day_n"]), []).append(row)
    for rows_ in days.values():
        assert [r["rank"] for r in sorted(rows_, key=lambda r: (-r["risk_drop"], r["measurement"]))] == list(range(1, len(rows_) + 1))
    row = max((r for group in days.values() for r in group), key=lambda r: abs(r["risk_drop"]))
    low, high = feat.NORMAL_RANGES[row["measurement"]]
    assert row["scaled"] == pytest.approx(((row["value"] - high) / (high - low)) ** 2 if row["value"] > high else -((low - row["value"]) / (high - low)) ** 2)


def test_combined_models(spark, extract, trained, monkeypatch):
    with monkeypatch.context() as patch:  # the logistic model is still to be trained
        patch.setattr(jobs.MortalityModel, "exists", lambda self, spark: not self.path.endswith("mortality_logistic"))
        written = tables_written(patch)
        found = jobs.model_ensemble(spark, extract).collect()
    assert written.count("model_rows") == 1
    assert {r["icustay_id"]: r["rf"] for r in found} == pytest.approx({r["icustay_id"]: r["probability"] for r in trained})
    linear = {r["icustay_id"]: r["probability"] for r in jobs.train_lr_model(spark, extract).collect()}
    assert {r["icustay_id"]: r["lr"] for r in found} == pytest.approx(linear)
    assert all(r["averaged"] == pytest.approx((r["rf"] + r["lr"]) / 2) and 0 <= r["stacked"] <= 1 for r in found)
    p = jobs.Pipeline(spark, extract)
    learned = spark.read.parquet(p.path("tables", "stacked_rows"))
    assert {r[0] for r in learned.select("icustay_id").collect()} == {r[0] for r in p.cohort_features.select("icustay_id").collect()}
    stacked, cats, _ = jobs.MortalityModel(p.path("models", "mortality_stacked")).load(spark)
    assert stacked.numFeatures == len(feat.model_feature_columns(cats)) + 1
    compared = {r["model"]: r for r in spark.read.parquet(p.path("tables", "ensemble_comparison")).collect()}
    assert set(compared) == {"rf", "lr", "averaged", "stacked"}
    assert compared["stacked"]["accuracy"] == pytest.approx(statistics.mean((r["stacked"] >= 0.5) == (r["label"] == 1) for r in found))


def test_corpus_tokens_are_stored_once_from_many_tasks(spark, extract):
    p = jobs.Pipeline(spark, extract)
    p.topic_model(os.path.join(tempfile.mkdtemp(prefix="topics-"), "model"))
    stored = spark.read.parquet(p.path("tables", "corpus_tokens"))
    assert rows(stored) == rows(p.corpus_tokens)
    assert len(stored.inputFiles()) > 1 or spark.sparkContext.defaultParallelism == 1


def test_arrived_rows_make_one_file_for_each_month(spark, extract, trained):
    work, p = tempfile.mkdtemp(prefix="ward-files-"), jobs.Pipeline(spark, extract)
    for name in jobs.USED_ROWS:
        getattr(p.t, name).repartition(6).write.parquet(os.path.join(work, name))
    status = jobs.ward_status(spark, extract)
    status.path = os.path.join(work, "status")
    status.start({name: os.path.join(work, name) for name in jobs.USED_ROWS}).awaitTermination()
    arrived = spark.read.parquet(os.path.join(work, "status", "arrived"))
    assert len(arrived.inputFiles()) == arrived.select("source", "month").distinct().count()
