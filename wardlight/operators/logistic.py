"""L2-penalised logistic regression by Newton's method, many fits in one pass.

Each step sums gradients and second derivatives of all fits over the partitions of the table; only these sums,
whose size depends on the number of features alone, reach the driver.  A dozen steps are usually enough, however
weak the penalty or uneven the features' scales.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_STEPS = 1500
TOLERANCE = 1e-8
_ROWS_A_PART = 5_000  # a small table is not worth many tasks a step


@dataclass(frozen=True)
class LogisticFit:
    """One fit: inverse penalty strength, the fold it leaves out, and the features it uses (all if None)."""

    c: float = 1.0
    left_out: int | None = None
    columns: tuple[int, ...] | None = None


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients by position in ``features``, and the intercept."""

    coefficients: tuple[float, ...]
    intercept: float

    def transform(self, table: DataFrame) -> DataFrame:
        """Add ``probability``, a vector with the probabilities of labels 0 and 1."""
        weights = F.array(*map(F.lit, self.coefficients)) if self.coefficients else F.array().cast("array<double>")
        products = F.zip_with("features", weights, lambda x, w: x * w)
        p = 1 / (1 + F.exp(-(F.aggregate(products, F.lit(0.0), lambda a, b: a + b) + self.intercept)))
        return table.withColumn("probability", array_to_vector(F.array(1 - p, p)))

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        row = spark.createDataFrame([(list(self.coefficients), self.intercept)], "coefficients array<double>, intercept double")
        row.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        row = spark.read.parquet(path).first()
        return cls(tuple(row["coefficients"]), row["intercept"])


def _sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and second derivatives, one after the other; the last feature is the constant 1."""
    z = x @ weights
    p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
    loss = np.sum(np.logaddexp(0, z) - y * z)
    return np.concatenate([[loss], x.T @ (p - y), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(float)


def _totals(table: DataFrame, fits: dict[int, tuple[LogisticFit, np.ndarray]]) -> dict[int, np.ndarray]:
    def partial(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                values = _numbers(batch.column(0).flatten())
                x = values.reshape(batch.num_rows, len(values) // batch.num_rows)
                y, fold = _numbers(batch.column(1)), _numbers(batch.column(2))
                x = np.hstack([x, np.ones((len(x), 1))])
                for i, (fit, weights) in fits.items():
                    used = slice(None) if fit.columns is None else [*fit.columns, x.shape[1] - 1]
                    rows = slice(None) if fit.left_out is None else fold != fit.left_out
                    found[i] = found.get(i, 0) + _sums(x[rows][:, used], y[rows], weights)
        yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.float64()))],
                              names=["fit", "sums"])

    def merge(part: pa.Table) -> pa.Table:
        total = np.sum(part["sums"].to_pylist(), axis=0)
        return pa.table([pa.array([part["fit"][0].as_py()]), pa.array([total], pa.list_(pa.float64()))], names=["fit", "sums"])

    schema = "fit long, sums array<double>"
    rows = table.select("features", "label", "fold").mapInArrow(partial, schema).groupBy("fit").applyInArrow(merge, schema)
    return {r["fit"]: np.array(r["sums"]) for r in rows.collect()}


def fit_logistic(table: DataFrame, fits: list[LogisticFit], max_steps: int = MAX_STEPS) -> list[LogisticModel]:
    """Minimise half the squared coefficients plus ``c`` times the log loss; the intercept is free of penalty.

    ``table`` has ``features``, ``label`` and, if a fit leaves a fold out, ``fold``.  Without rows all weights stay 0.
    """
    if "fold" not in table.columns:
        table = table.withColumn("fold", F.lit(-1))
    width, rows = table.select(F.coalesce(F.max(F.size("features")), F.lit(0)), F.count("*")).first()
    parts = min(table.sparkSession.sparkContext.defaultParallelism, 1 + rows // _ROWS_A_PART)
    table = table.select("features", "label", "fold").repartition(parts).persist()  # its files would make only a task or two
    sizes = [width if fit.columns is None else len(fit.columns) for fit in fits]
    best = [np.zeros(size + 1) for size in sizes]
    tried, losses, open_ = [w.copy() for w in best], [np.inf] * len(fits), set(range(len(fits)))
    for _ in range(max_steps):
        totals = _totals(table, {i: (fits[i], tried[i]) for i in open_})
        for i in sorted(open_):
            if i not in totals:
                open_.discard(i)
                continue
            n, c, trial = sizes[i] + 1, fits[i].c, tried[i]
            penalty = np.append(np.full(n - 1, 1 / c), 0.0)
            loss = totals[i][0] + 0.5 * penalty @ trial**2
            if loss > losses[i]:  # the step was too long
                tried[i] = (best[i] + trial) / 2
                if np.allclose(tried[i], best[i], rtol=1e-10, atol=1e-12):
                    open_.discard(i)
                continue
            gained, best[i], losses[i] = losses[i] - loss, trial, loss
            slope = totals[i][1:n + 1] + penalty * trial
            curve = totals[i][n + 1:].reshape(n, n) + np.diag(penalty + 1e-10)
            step = np.linalg.lstsq(curve, slope, rcond=None)[0]
            tried[i] = trial - step
            if gained <= TOLERANCE * max(1.0, loss) or slope @ step <= TOLERANCE * max(1.0, loss):
                open_.discard(i)
        if not open_:
            break
    table.unpersist()
    models = []
    for fit, weights in zip(fits, best, strict=True):
        full = np.zeros(width)
        full[slice(None) if fit.columns is None else list(fit.columns)] = weights[:-1]
        models.append(LogisticModel(tuple(full.tolist()), float(weights[-1])))
    return models
