"""Mortality classifiers: training, scoring, cross-validation and importances.

Models are MLlib estimators over the ``features`` array of a model table,
turned into a vector column with ``array_to_vector``.  Cross-validation uses the
stored fold column: each fold's AUC is computed by the distributed rank AUC of
:mod:`wardlight.operators.evaluation`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.operators.evaluation import auc_value
from wardlight.operators.logistic import LogisticFit, LogisticModel, fit_logistic

FOREST_TREES = 250
FOREST_DEPTH = 9
FOREST_SEED = 18
LR_C = 1.0
SWEEP_C = [0.6, 1.0, 1.5, 2.0, 10.0, 500.0, 5000.0]
GRID_TREES = [100, 250, 500]
GRID_DEPTHS = [5, 9, 13]
_ROWS_A_PART = 1_000


def with_vector(table: DataFrame) -> DataFrame:
    """Add the ``vec`` vector column built from the ``features`` array."""
    return table.withColumn("vec", array_to_vector("features"))


def forest(num_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH, seed: int = FOREST_SEED):
    """An unfitted forest.  It keeps the node that each row has reached, so no level starts at the roots again."""
    return RandomForestClassifier(featuresCol="vec", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
                                  impurity="gini", featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True)


def dealt_out(table: DataFrame) -> DataFrame:
    """Stays of a stored model table dealt evenly to all cores, each always to the same place.

    Model rows are small, so their files would make only a task or two, and a forest reads them once for each level.
    """
    parts = min(table.sparkSession.sparkContext.defaultParallelism, 1 + table.count() // _ROWS_A_PART)
    return table.repartition(parts, "icustay_id").sortWithinPartitions("icustay_id")


def train_forest(table: DataFrame, num_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
                 seed: int = FOREST_SEED):
    return forest(num_trees, max_depth, seed).fit(with_vector(dealt_out(table)))


def train_logistic(table: DataFrame, c: float = LR_C) -> LogisticModel:
    """L2 logistic regression with inverse penalty strength ``c``."""
    return fit_logistic(table, [LogisticFit(c)])[0]


def score(model, table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``keys`` with ``probability`` of label 1 and ``prediction`` at 0.5."""
    out = model.transform(with_vector(table) if isinstance(model, RandomForestClassificationModel) else table)
    p = vector_to_array("probability")[1]
    return out.select(*keys, p.cast("double").alias("probability"),
                      F.when(p >= 0.5, 1).otherwise(0).alias("prediction"))


def logistic_fold_scores(table: DataFrame, folds: DataFrame, settings: dict[object, LogisticFit]) -> dict:
    """(icustay_id, label, score) of each fold under the model of the other folds: {(setting, fold): scores}."""
    return _fold_scores(table.join(folds, "icustay_id"), folds, settings)


def _fold_scores(joined: DataFrame, folds: DataFrame, settings: dict[object, LogisticFit]) -> dict:
    fold_ids = sorted(r["fold"] for r in folds.select("fold").distinct().collect())
    jobs = [(key, fold) for key in settings for fold in fold_ids]
    models = fit_logistic(joined, [replace(settings[key], left_out=fold) for key, fold in jobs])
    return {(key, fold): model.transform(joined.filter(F.col("fold") == fold)).select(
        "icustay_id", "label", vector_to_array("probability")[1].alias("score")) for (key, fold), model in zip(jobs, models, strict=True)}


def with_feature(table: DataFrame, scores: DataFrame, score: str) -> DataFrame:
    """A model table with each stay's ``score`` as one more feature, the last one."""
    return table.join(scores.select("icustay_id", F.col(score).alias("_score")), "icustay_id").withColumns({
        "features": F.concat("features", F.array("_score")),
        "feature_names": F.concat("feature_names", F.array(F.lit(score)))}).drop("_score")


def logistic_cv_aucs(table: DataFrame, folds: DataFrame, settings: dict[object, LogisticFit]) -> dict:
    """Fold AUCs per setting; all fits share each pass over the table."""
    joined = dealt_out(table).join(folds, "icustay_id").persist()  # read for each AUC
    scores = _fold_scores(joined, folds, settings)
    # Each AUC is a few short jobs that mostly wait for each other.
    with ThreadPoolExecutor(max_workers=table.sparkSession.sparkContext.defaultParallelism) as pool:
        aucs = list(pool.map(auc_value, scores.values()))
    joined.unpersist()
    out: dict = {key: [] for key in settings}
    for (key, _), auc in zip(scores, aucs, strict=True):
        out[key].append(auc)
    return out


def _mean_std(values: list[float | None]) -> tuple[float | None, float | None]:
    """Mean and population standard deviation; none if a fold has no AUC, as a mean over fewer folds says something else."""
    if not values or None in values:
        return None, None
    m = sum(values) / len(values)
    return m, (sum((v - m) ** 2 for v in values) / len(values)) ** 0.5


def lr_regularisation_sweep(table: DataFrame, folds: DataFrame, cs: list[float] = SWEEP_C) -> DataFrame:
    """Mean and population standard deviation of fold AUCs per inverse penalty ``c``."""
    aucs = logistic_cv_aucs(table, folds, {c: LogisticFit(c) for c in cs})
    rows = [(float(c), *_mean_std(aucs[c])) for c in cs]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "c double, mean_auc double, std_auc double")


@dataclass
class GridResult:
    table: DataFrame
    best_trees: int
    best_depth: int


def grid_result(fold_aucs: dict[tuple[int, int], list[float | None]]) -> GridResult:
    """Mean fold AUC per (trees, depth); the best has the highest AUC, ties to fewer trees, then less depth."""
    rows = [(n, d, _mean_std(aucs)[0]) for (n, d), aucs in fold_aucs.items()]
    best = min(rows, key=lambda r: (-(r[2] if r[2] is not None else -1.0), r[0], r[1]))
    out = SparkSession.getActiveSession().createDataFrame(
        [(*row, row is best) for row in rows], "num_trees int, max_depth int, mean_auc double, best boolean")
    return GridResult(out, best[0], best[1])


def risk_drivers(model, days: DataFrame, measurements: list[str], names: list[str]) -> DataFrame:
    """How far each stay-day's risk would fall if one abnormal measurement were normal.

    ``days`` has icustay_id, day_n, ``features`` (named ``names``), ``measured`` (the values behind ``measurements``) and
    mortality_risk.  A measurement is abnormal if its feature is not 0.  Each gets a row with the risk that the same model
    gives when this feature alone is 0, and its rank within the day by the fall of risk.
    """
    places = F.array(*[F.struct(F.lit(m).alias("measurement"), F.lit(names.index(m)).alias("place"), F.col("measured")[i].alias("value"))
                       for i, m in enumerate(measurements)])
    keys = [c for c in days.columns if c not in ("features", "measured")]
    abnormal = days.select(*keys, "features", F.inline(places)).withColumn("scaled", F.col("features")[F.col("place")]).filter("scaled <> 0")
    normal = F.transform("features", lambda x, i: F.when(i == F.col("place"), 0.0).otherwise(x))
    rows = score(model, abnormal.withColumn("features", normal), [*keys, "measurement", "value", "scaled"])
    fall = F.col("mortality_risk") - F.col("probability")
    order = Window.partitionBy("icustay_id", "day_n").orderBy(F.desc("risk_drop"), "measurement")
    return rows.withColumn("risk_drop", fall).select(
        *[c for c in keys if c != "mortality_risk"], "measurement", "value", "scaled", "mortality_risk",
        F.col("probability").alias("risk_if_normal"), "risk_drop", F.row_number().over(order).alias("rank"))


def feature_importance(model, feature_names: list[str], top: int = 10) -> DataFrame:
    """Top features by the forest's normalised impurity importance; ties by name."""
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(feature_names, [float(x) for x in imp]), key=lambda r: (-r[1], r[0]))[:top]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def select_features(table: DataFrame, names: list[str], all_names: list[str]) -> DataFrame:
    """A model table keeping only the named features, in the given order."""
    idx = [all_names.index(n) for n in names]
    return table.withColumn("features", F.array(*[F.col("features")[i] for i in idx]))


def feature_version_comparison(table: DataFrame, folds: DataFrame, versions: dict[str, list[str]],
                               all_names: list[str], c: float = LR_C) -> DataFrame:
    """Mean fold AUC of the logistic model for each cumulative feature-set version."""
    aucs = logistic_cv_aucs(table, folds, {version: LogisticFit(c, columns=tuple(map(all_names.index, names)))
                                           for version, names in versions.items()})
    rows = [(version, len(names), _mean_std(aucs[version])[0]) for version, names in versions.items()]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "version string, n_features int, mean_auc double")
