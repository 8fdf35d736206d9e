"""Vector tables (``vec_id``, ``embedding``) as whole numbers, and their rows as matrices within tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024


def whole_vectors(table: DataFrame, offset: int = 0, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): each component x as the long floor(scale * x) + offset.

    Vectors that are null or hold a null, NaN or infinite component are left out; other columns are ignored.
    """
    def unusable(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    vectors = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.filter(F.col("embedding").isNotNull() & ~F.exists("embedding", unusable)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale) + offset).alias("vector"))


def width(vectors: DataFrame) -> int:
    """The largest number of components of a vector, 0 for an empty table."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def matrix(vectors: pa.ListArray, columns: int, filler: int = 0) -> np.ndarray:
    """The vectors as rows of longs; shorter ones end in ``filler``."""
    values, sizes = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    if (sizes == columns).all():
        return values.reshape(len(sizes), columns)
    rows = np.full((len(sizes), columns), filler, dtype=np.int64)
    rows[np.arange(columns) < sizes[:, None]] = values
    return rows
