"""Whitening of embeddings by their leading principal components.

Every task takes in its vectors one at a time by centred rank-one updates of an eigendecomposition.  Spectra of
tasks are combined by further rank-one updates, some at a time.  A last pass over all vectors projects their exact
covariance onto the axes found (Rayleigh-Ritz), so the result has full precision whatever order the updates had.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.corpus import corpus_table, stored
from wardlight.llm.spectrum import Spectrum
from wardlight.llm.vectors import matrix, whole_vectors, width

COMPONENTS = 8
OFFSET = 100_000
_VECTORS_PER_TASK = 8_192
_MERGED_AT_ONCE = 16
_LEAST_SHARE = 1e-12  # of the total variance, below which a component counts as constant

_SPECTRUM = "count long, sums array<long>, `values` array<double>, basis array<double>"
_COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def _spectrum_batch(spectrum: Spectrum) -> pa.RecordBatch:
    return pa.record_batch([pa.array([spectrum.count]), pa.array([spectrum.sums]), pa.array([spectrum.values]),
                            pa.array([spectrum.basis.ravel()])], names=["count", "sums", "values", "basis"])


def fitted_spectrum(vectors: DataFrame, columns: int, filler: int = 0) -> Spectrum:
    """Count, sums and spectrum of all ``vectors``.  Only spectra, whose size the data do not change, are combined."""
    def fit(batches):
        spectrum = Spectrum.empty(columns)
        for batch in batches:
            for vector in matrix(batch.column(0), columns, filler):
                spectrum.add(vector)
        yield _spectrum_batch(spectrum)

    def merge(batches):
        total = Spectrum.empty(columns)
        for batch in batches:
            for row in batch.to_pylist():
                total.merge(Spectrum(row["count"], np.array(row["sums"]), np.array(row["values"]),
                                     np.array(row["basis"]).reshape(columns, columns)))
        yield _spectrum_batch(total)

    spectra = stored(vectors.select("vector").mapInArrow(fit, _SPECTRUM))
    while (left := spectra.count()) > 1:
        spectra = stored(spectra.repartition(-(-left // _MERGED_AT_ONCE)).mapInArrow(merge, _SPECTRUM))
    row = spectra.first()
    return Spectrum(row["count"], np.array(row["sums"]), np.array(row["values"]),
                    np.array(row["basis"]).reshape(columns, columns))


def _mean_products(vectors: DataFrame, projected: Callable[[pa.ListArray], np.ndarray], columns: int,
                   count: int) -> np.ndarray:
    """Mean of ``y y'`` over the rows y that ``projected`` makes of the vectors."""
    def products(batches):
        total = np.zeros((columns, columns))
        for batch in batches:
            rows = projected(batch.column(0))
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(columns ** 2)), pa.array(total.ravel())], names=["cell", "total"])

    cells = vectors.select("vector").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total"))
    sums = np.array([total for _, total in sorted(cells.collect())])
    return sums.reshape(columns, columns) / count


def whiten(vectors: DataFrame, components: int = COMPONENTS, filler: int = 0) -> DataFrame:
    """Project centred vectors on their leading principal components, scaled to variance 1.

    vectors: vec_id and vector (longs).  Returns for each row and component (from 1, by falling variance) vec_id,
    component, n (rows fitted, all), deviation (sum over dimensions of (n * x - sum)**2, exact; null where it exceeds
    a long), whitened, explained (share of the total variance) and identity_error (largest entry of the whitened
    covariance minus the identity).

    A shorter vector counts as ending in ``filler``.  Repeated rows count each.  A component in which the vectors do
    not differ gives a null ``whitened`` and no error; where no component has variance, explained is null too.  An
    empty table gives an empty table.
    """
    spark = vectors.sparkSession
    columns = width(vectors)
    if not columns:
        return spark.createDataFrame([], _COLUMNS)
    dealt = stored(vectors.repartition(1 + vectors.count() // _VECTORS_PER_TASK))
    fitted = fitted_spectrum(dealt, columns, filler)
    n, sums, basis = fitted.count, fitted.sums, fitted.basis

    def centred(vectors: pa.ListArray) -> np.ndarray:
        return (n * matrix(vectors, columns, filler) - sums) / n

    variances, turned = np.linalg.eigh(_mean_products(dealt, lambda v: centred(v) @ basis, columns, n))
    leading = np.argsort(-variances, kind="stable")[:components]
    total = variances.sum()
    variances = variances[leading]
    axes = basis @ turned[:, leading]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(leading))])
    varied = variances > _LEAST_SHARE * total if total > 0 else np.zeros(len(leading), dtype=bool)
    scaled = axes[:, varied] / np.sqrt(variances[varied])

    within = int(varied.sum())
    covariance = _mean_products(dealt, lambda v: centred(v) @ scaled, within, n) if within else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(within)).max(initial=0.0))
    explained = variances / total if total > 0 else np.full(len(leading), np.nan)
    kept = len(leading)

    def run(batches):
        for batch in batches:
            rows = n * matrix(batch.column(1), columns, filler) - sums
            fits = (rows.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
            whitened = np.full((len(rows), kept), np.nan)
            whitened[:, varied] = rows / n @ scaled
            every = len(rows) * kept
            yield pa.record_batch([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), kept))),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(every, n)),
                pa.array(np.repeat((rows ** 2).sum(axis=1), kept), mask=np.repeat(~fits, kept)),
                pa.array(whitened.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(rows)), from_pandas=True),
                pa.array(np.full(every, error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return dealt.select("vec_id", "vector").mapInArrow(run, _COLUMNS)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings of ``folder`` with their eight leading components."""
    return whiten(whole_vectors(corpus_table(spark, folder, "embeddings"), OFFSET), filler=OFFSET)
