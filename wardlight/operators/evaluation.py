"""Evaluation of scored stays: confusion counts, rates, ROC, AUC, sweeps and histograms.

Inputs are (label, score) rows.  Everything is aggregated first: ROC and AUC work
on one row per distinct score, whose running totals come from
:func:`wardlight.functions.cumulative.running_totals` in parallel slices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.cumulative import running_totals

THRESHOLD = 0.5
SWEEP_THRESHOLDS = [0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.5]
HISTOGRAM_BINS = 10
ROC_GRID = 100
RISK_GROUPS = 10


def stand_in_scores(features: DataFrame, icustays: DataFrame) -> DataFrame:
    """Stay rows with label = death_4_days and score = least(los, 10) / 10 (null los gives 0).

    A deterministic score standing in for a model's probability, used to check
    the evaluation operators without a fitted model.
    """
    j = features.select("icustay_id", "death_4_days").join(icustays.select("icustay_id", "los"), "icustay_id")
    score = F.when(F.col("los").isNull(), F.lit(0.0)).otherwise(F.least(F.col("los"), F.lit(10.0)) / 10.0)
    return j.select("icustay_id", F.col("death_4_days").cast("int").alias("label"), score.alias("score"))


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def _prediction(threshold: float = THRESHOLD) -> Column:
    return F.when(F.col("score") >= threshold, 1).otherwise(0)


def confusion_matrix(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Stays per (label, prediction), all four cells present."""
    counts = scored.groupBy(F.col("label").cast("int").alias("label"),
                            _prediction(threshold).alias("prediction")).agg(F.count(F.lit(1)).alias("stays"))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("stays", F.lit(0)).cast("long").alias("stays"))


def _cells(scored: DataFrame, threshold: float) -> list[Column]:
    pred, lab = _prediction(threshold), F.col("label")
    return [F.sum(F.when((pred == 1) & (lab == 1), 1).otherwise(0)).cast("long"),
            F.sum(F.when((pred == 1) & (lab == 0), 1).otherwise(0)).cast("long"),
            F.sum(F.when((pred == 0) & (lab == 0), 1).otherwise(0)).cast("long"),
            F.sum(F.when((pred == 0) & (lab == 1), 1).otherwise(0)).cast("long")]


def classification_metrics(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """n, accuracy, precision and recall at ``threshold``; a zero denominator gives null."""
    tp, fp, tn, fn = _cells(scored, threshold)
    row = scored.agg(tp.alias("tp"), fp.alias("fp"), tn.alias("tn"), fn.alias("fn"),
                     F.count(F.lit(1)).alias("n"))
    return row.select(
        "n",
        _safe_div(F.col("tp") + F.col("tn"), F.col("n")).cast("double").alias("accuracy"),
        _safe_div(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        _safe_div(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"))


def score_counts(scored: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Positives and negatives of each distinct score: (score, pos, neg).

    ROC, AUC and :func:`summary` take this table, so storing it once spares computing the scores again for each.
    """
    return scored.groupBy(*keys, "score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                              F.count_if(F.col("label") == 0).alias("neg"))


def roc_points(by: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) per row of :func:`score_counts` plus a first (null, 0, 0) row.

    fpr and tpr at score s are the shares of negatives and positives scoring at
    least s; a label absent from the input makes its rate null.
    """
    totals = by.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()  # two numbers
    big_p, big_n = F.lit(totals["P"] or 0), F.lit(totals["N"] or 0)
    cum = running_totals(by, "score", ["pos", "neg"])
    pts = cum.select(F.col("score").cast("double").alias("threshold"),
                     _safe_div(big_n - (F.col("neg_cum") - F.col("neg")), big_n).cast("double").alias("fpr"),
                     _safe_div(big_p - (F.col("pos_cum") - F.col("pos")), big_p).cast("double").alias("tpr"))
    spark = by.sparkSession
    first = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return first.unionByName(pts)


def auc_rank(by: DataFrame) -> DataFrame:
    """AUC = P(score of a positive > score of a negative), ties counting one half; with counts.

    Over the rows of :func:`score_counts`: sum of pos(s) * (negatives below s + neg(s) / 2), divided
    by positives * negatives; null when either count is 0.
    """
    cum = running_totals(by, "score", ["neg"])
    row = cum.agg(F.sum("pos").cast("long").alias("positives"), F.sum("neg").cast("long").alias("negatives"),
                  F.sum(F.col("pos") * ((F.col("neg_cum") - F.col("neg")) + F.col("neg") * 0.5)).alias("u"))
    den = (F.col("positives") * F.col("negatives")).cast("double")
    return row.select(_safe_div(F.col("u"), den).cast("double").alias("auc"),
                      F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"))


def auc_value(scored: DataFrame) -> float | None:
    """The AUC of (label, score) rows as a Python float (one small result row)."""
    return auc_rank(score_counts(scored)).first()["auc"]


def aucs_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    """AUC of each group of (label, score) rows: (*keys, auc), null for a group without positives or negatives."""
    return subgroup_performance(scored, keys).select(*keys, "auc")


def subgroup_performance(scored: DataFrame, keys: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """How well scores work in each group of (label, score) rows: n, deaths, mean_probability, precision, recall, auc.

    A rate without cases and the AUC of a group without deaths or without survivors are null.
    """
    below = Window.partitionBy(*keys).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = score_counts(scored, tuple(keys)).withColumn("below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    high, stays = F.col("score") >= threshold, F.col("pos") + F.col("neg")
    totals = ranked.groupBy(*keys).agg(
        F.sum(stays).alias("n"), F.sum("pos").alias("deaths"), F.sum(stays * F.col("score")).alias("expected"),
        F.sum(F.when(high, F.col("pos")).otherwise(0)).alias("tp"), F.sum(F.when(high, stays).otherwise(0)).alias("warned"),
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") * 0.5)).alias("pairs"))
    return totals.select(
        *keys, "n", "deaths", _safe_div(F.col("expected"), F.col("n")).alias("mean_probability"),
        _safe_div(F.col("tp"), F.col("warned")).alias("precision"), _safe_div(F.col("tp"), F.col("deaths")).alias("recall"),
        _safe_div(F.col("pairs"), (F.col("deaths") * (F.col("n") - F.col("deaths"))).cast("double")).alias("auc"))


def risk_calibration(scored: DataFrame, groups: int = RISK_GROUPS) -> DataFrame:
    """Predicted risk against observed deaths in ``groups`` equal parts of (icustay_id, label, score) rows, by rising score.

    A stay's place comes from the running total of stays per distinct score and its rank among those of its own score, so no
    task orders all stays.
    """
    counts = running_totals(scored.groupBy("score").agg(F.count("*").alias("stays")), "score", ["stays"])
    within = F.row_number().over(Window.partitionBy("score").orderBy("icustay_id"))
    place = F.col("stays_cum") - F.col("stays") + within - 1
    part = (F.floor(place * groups / F.lit(scored.count())) + 1).cast("int")
    placed = scored.join(counts, "score").withColumn("risk_group", part)
    rows = placed.groupBy("risk_group").agg(
        F.count("*").alias("stays"), F.min("score").alias("min_probability"), F.max("score").alias("max_probability"),
        F.avg("score").alias("mean_probability"), F.count_if(F.col("label") == 1).alias("deaths"))
    rate = F.col("deaths") / F.col("stays")
    return rows.withColumns({"death_rate": rate, "gap": F.col("mean_probability") - rate})


def summary(by: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row from :func:`score_counts`: auc, accuracy, precision, recall, tp, fp, tn, fn and n; a rate without cases is null."""
    high = F.col("score") >= threshold
    cells = {"tp": ("pos", high), "fp": ("neg", high), "tn": ("neg", ~high), "fn": ("pos", ~high)}
    counts = by.agg(*(F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(name) for name, (c, side) in cells.items()),
                    F.coalesce(F.sum(F.col("pos") + F.col("neg")), F.lit(0)).alias("n"))
    return counts.select(
        F.lit(auc_rank(by).first()["auc"]).cast("double").alias("auc"),
        _safe_div(F.col("tp") + F.col("tn"), F.col("n")).cast("double").alias("accuracy"),
        _safe_div(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        _safe_div(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
        "tp", "fp", "tn", "fn", "n")


def roc_on_grid(scored: DataFrame, points: int = ROC_GRID) -> list[float] | None:
    """True-positive rate at ``points`` even false-positive rates from 0 to 1, on the lines between ROC points.

    The first is 0.  None if a label is missing.
    """
    point = F.struct("fpr", "tpr")
    grid = [i / (points - 1) for i in range(points)]
    curve = roc_points(score_counts(scored))
    around = curve.agg(*(f(F.when(side, point)).alias(f"{name}{i}") for i, g in enumerate(grid) for name, f, side in (
        ("at", F.max, F.col("fpr") <= g), ("next", F.min, F.col("fpr") > g)))).first()
    if any(around[f"at{points - 1}"][k] != 1.0 for k in ("fpr", "tpr")):
        return None
    rates = [0.0]
    for i, g in enumerate(grid[1:], 1):
        at, after = around[f"at{i}"], around[f"next{i}"]
        rise = 0.0 if after is None else (after["tpr"] - at["tpr"]) * (g - at["fpr"]) / (after["fpr"] - at["fpr"])
        rates.append(at["tpr"] + rise)
    return rates


def mean_roc(folds: list[DataFrame], points: int = ROC_GRID) -> DataFrame:
    """Mean, spread and area of the folds' ROC curves; folds without both labels have none and are left out."""
    curves = [(curve, auc_value(f)) for f in folds if (curve := roc_on_grid(f, points)) is not None]
    rates = np.array([curve for curve, _ in curves]).reshape(len(curves), points)
    rows = []
    if curves:
        mean, spread = rates.mean(axis=0), rates.std(axis=0)
        area, area_spread = float(np.trapezoid(mean, dx=1 / (points - 1))), float(np.std([auc for _, auc in curves]))
    for i in range(points):
        values = (None,) * 6 if not curves else (
            float(mean[i]), float(spread[i]), float(max(mean[i] - spread[i], 0)), float(min(mean[i] + spread[i], 1)), area, area_spread)
        rows.append((i, i / (points - 1), *values, len(curves)))
    return SparkSession.getActiveSession().createDataFrame(
        rows, "point int, fpr double, mean_tpr double, std_tpr double, tpr_lower double, tpr_upper double, "
              "mean_auc double, std_auc double, folds int")


def threshold_sweep(scored: DataFrame, thresholds: list[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Confusion cells at each threshold, all thresholds in one aggregate pass."""
    aggs = []
    for i, t in enumerate(thresholds):
        tp, fp, tn, fn = _cells(scored, t)
        aggs += [tp.alias(f"tp{i}"), fp.alias(f"fp{i}"), tn.alias(f"tn{i}"), fn.alias(f"fn{i}")]
    row = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"fp{i}").alias("fp"), F.col(f"tn{i}").alias("tn"), F.col(f"fn{i}").alias("fn"))
                     for i, t in enumerate(thresholds)])
    out = row.select(F.explode(rows).alias("x")).select("x.*")
    return out.select("threshold", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["tp", "fp", "tn", "fn"]])


def outcome_split(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """outcome = label + prediction (2 true positive, 0 true negative, 1 error) with score summaries."""
    o = scored.withColumn("outcome", (F.col("label") + _prediction(threshold)).cast("int"))
    return o.groupBy("outcome").agg(F.count(F.lit(1)).alias("stays"), F.avg("score").alias("mean_score"),
                                    F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def probability_histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per label, ``bins`` equal-width bins from the label's minimum to maximum score, all present.

    Bin b holds lo + b*w <= v < lo + (b+1)*w; the last also holds the maximum.
    A single-valued label uses the range value -0.5 .. value + 0.5.
    """
    stats = scored.groupBy("label").agg(F.min("score").alias("mn"), F.max("score").alias("mx"))
    stats = stats.select("label",
                         F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                         F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    j = scored.select("label", "score").join(F.broadcast(stats), "label")
    guess = F.least(F.greatest(F.floor((F.col("score") - F.col("lo")) / F.col("w")), F.lit(0)), F.lit(bins - 1))
    j = j.withColumn("b0", guess.cast("int"))
    start = F.col("lo") + F.col("b0") * F.col("w")
    end = F.col("lo") + (F.col("b0") + 1) * F.col("w")
    b = (F.when((F.col("score") < start) & (F.col("b0") > 0), F.col("b0") - 1)
         .when((F.col("score") >= end) & (F.col("b0") < bins - 1), F.col("b0") + 1)
         .otherwise(F.col("b0")))
    counts = j.groupBy("label", b.alias("bin")).agg(F.count(F.lit(1)).alias("stays"))
    grid = stats.select("label", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["label", "bin"], "left").select(
        F.col("label").cast("int").alias("label"), F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        F.coalesce("stays", F.lit(0)).cast("long").alias("stays"))


# Reference SQL (DuckDB) stating what the evaluation operators return over (label, score) rows.
def stand_in_scores_sql(features_sql: str) -> str:
    return f"""
SELECT f.icustay_id, CAST(f.death_4_days AS INTEGER) AS label,
  CASE WHEN i.los IS NULL THEN 0.0 ELSE least(i.los, 10.0) / 10.0 END AS score
FROM ({features_sql}) f JOIN icustays i ON i.icustay_id = f.icustay_id
"""


def confusion_matrix_sql(scored_sql: str, threshold: float = THRESHOLD) -> str:
    return f"""
SELECT g.label, g.prediction, count(s.label) AS stays
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)
LEFT JOIN ({scored_sql}) s ON s.label = g.label AND (CASE WHEN s.score >= {threshold} THEN 1 ELSE 0 END) = g.prediction
GROUP BY g.label, g.prediction
"""


def _cells_sql(threshold) -> str:
    pred = f"(score >= {threshold})"
    return (f"count(*) FILTER (WHERE {pred} AND label = 1) AS tp, count(*) FILTER (WHERE {pred} AND label = 0) AS fp, "
            f"count(*) FILTER (WHERE NOT {pred} AND label = 0) AS tn, "
            f"count(*) FILTER (WHERE NOT {pred} AND label = 1) AS fn")


def classification_metrics_sql(scored_sql: str, threshold: float = THRESHOLD) -> str:
    return f"""
WITH c AS (SELECT {_cells_sql(threshold)}, count(*) AS n FROM ({scored_sql}) s)
SELECT n, CASE WHEN n <> 0 THEN (tp + tn) / n END AS accuracy,
  CASE WHEN tp + fp <> 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS recall
FROM c
"""


def roc_points_sql(scored_sql: str) -> str:
    return f"""
WITH s AS (SELECT * FROM ({scored_sql}) x),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM s),
d AS (SELECT DISTINCT score FROM s)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT d.score,
  CASE WHEN tot.n <> 0 THEN (SELECT count(*) FROM s WHERE s.label = 0 AND s.score >= d.score) / tot.n END,
  CASE WHEN tot.p <> 0 THEN (SELECT count(*) FROM s WHERE s.label = 1 AND s.score >= d.score) / tot.p END
FROM d, tot
"""


def auc_rank_sql(scored_sql: str) -> str:
    return f"""
WITH s AS (SELECT * FROM ({scored_sql}) x),
pos AS (SELECT score FROM s WHERE label = 1), neg AS (SELECT score FROM s WHERE label = 0),
u AS (SELECT sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0.0 END) AS u
      FROM pos, neg)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN u.u / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
  (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives
FROM u
"""


def threshold_sweep_sql(scored_sql: str, thresholds: list[float] = SWEEP_THRESHOLDS) -> str:
    values = ", ".join(f"(CAST({t!r} AS DOUBLE))" for t in thresholds)
    return f"""
SELECT t.threshold,
  count(s.label) FILTER (WHERE s.score >= t.threshold AND s.label = 1) AS tp,
  count(s.label) FILTER (WHERE s.score >= t.threshold AND s.label = 0) AS fp,
  count(s.label) FILTER (WHERE s.score < t.threshold AND s.label = 0) AS tn,
  count(s.label) FILTER (WHERE s.score < t.threshold AND s.label = 1) AS fn
FROM (VALUES {values}) t(threshold) LEFT JOIN ({scored_sql}) s ON TRUE
GROUP BY t.threshold
"""


def outcome_split_sql(scored_sql: str, threshold: float = THRESHOLD) -> str:
    return f"""
SELECT CAST(label + CASE WHEN score >= {threshold} THEN 1 ELSE 0 END AS INTEGER) AS outcome, count(*) AS stays,
  avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM ({scored_sql}) s GROUP BY 1
"""


def probability_histogram_sql(scored_sql: str, bins: int = HISTOGRAM_BINS) -> str:
    return f"""
WITH s AS (SELECT * FROM ({scored_sql}) x),
st AS (
  SELECT label, CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
                CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
  FROM s GROUP BY label
), g AS (SELECT st.label, st.lo, (st.hi - st.lo) / {bins} AS w, b.b AS bin FROM st, range(0, {bins}) b(b))
SELECT CAST(g.label AS INTEGER) AS label, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS bin_start,
  g.lo + (g.bin + 1) * g.w AS bin_end,
  count(s.score) AS stays
FROM g LEFT JOIN s ON s.label = g.label AND s.score >= g.lo + g.bin * g.w
  AND (g.bin = {bins - 1} OR s.score < g.lo + (g.bin + 1) * g.w)
GROUP BY g.label, g.bin, g.lo, g.w
"""
