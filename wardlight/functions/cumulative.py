"""Running totals over an ordered key, computed in parallel slices.

A running sum over a whole table is usually written as a window with an ORDER BY
and no PARTITION BY, which funnels every row through one task.  Here the key
range is cut into slices at approximate quantiles, each slice is summed by its own
window task, and a small table of per-slice totals supplies each slice's offset.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICES = 256


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], slices: int = DEFAULT_SLICES,
                   suffix: str = "_cum") -> DataFrame:
    """Add ``{c}{suffix}`` = sum of ``c`` over rows whose ``order_col`` is <= this row's.

    ``df`` must hold one row per distinct non-null ``order_col`` (aggregate first).
    The cut points are found with one small aggregate (at most ``slices`` numbers
    reach the driver); the per-slice totals table has at most ``slices`` rows and
    is broadcast.
    """
    fractions = [i / slices for i in range(1, slices)]
    cuts_row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), fractions, 10000).alias("c")).first()
    cuts = sorted({float(c) for c in (cuts_row["c"] or []) if c is not None})
    splits = [float("-inf")] + cuts + [float("inf")]
    sliced = df.withColumn("_key", F.col(order_col).cast("double"))
    if len(splits) > 2:
        sliced = Bucketizer(splits=splits, inputCol="_key", outputCol="_slice").transform(sliced)
    else:
        sliced = sliced.withColumn("_slice", F.lit(0.0))
    within = Window.partitionBy("_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumns({f"_loc_{c}": F.sum(c).over(within) for c in value_cols})
    totals = sliced.groupBy("_slice").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                        for c in value_cols])
    out = local.join(F.broadcast(offsets), "_slice")
    return out.select(*df.columns, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"{c}{suffix}")
                                     for c in value_cols])
